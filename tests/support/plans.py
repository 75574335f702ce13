"""Helpers for inspecting a DataFrame's physical plan."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

from tests.support.session import changed_settings


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final AQE plan if the DataFrame was collected)."""
    untruncated_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with changed_settings(df.sparkSession, untruncated_conf):
        return _get_executed_plan_text(df).partition("== Initial Plan ==")[0]


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan has no operators that scale poorly.

    Rejects Cartesian products, nested loop joins, row-at-a-time Python UDFs and single-partition
    shuffles. A global aggregate may shuffle its partial results to a single partition, because
    each upstream task emits only one row.
    """
    plan = _get_executed_plan_text(df)
    assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", child_node)


@contextmanager
def every_stored_plan_scalable() -> Iterator[None]:
    """Run :func:`assert_scalable` on every DataFrame written or checkpointed in the block."""
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint

    def with_plan_check(method):
        def wrapper(df):
            assert_scalable(df)
            return method(df)

        return wrapper

    with patch.multiple(
        DataFrame,
        write=property(with_plan_check(write)),
        checkpoint=with_plan_check(checkpoint),
    ):
        yield


def _get_executed_plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
