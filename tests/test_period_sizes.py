"""Test that joins to periods too large to broadcast do not concentrate events in a few tasks."""

import pytest

from gridsheaf.operators.periods import with_effective_period
from gridsheaf.plans.joins import hint_hash_join, estimate_size_bytes
from gridsheaf.plans.partitioning import TASK_BYTES_SETTING
from tests.support.session import NO_BROADCAST_CONF, changed_settings
from tests.support.work import SMALL_TASK_CONF, watched_work


@pytest.mark.parametrize("most_to_list", [1, 2], ids=["swept", "listed"])
def test_no_task_sorts_all_events(spark, most_to_list):
    events_df = spark.range(500_000).selectExpr(
        "id % 100 AS k", "timestamp_seconds(id + 1) AS at"
    )
    periods_df = spark.range(200).selectExpr(
        "id % 100 AS k",
        "timestamp_seconds(id div 100 * 200000) AS opens",
        "timestamp_seconds(id div 100 * 200000 + 250000) AS closes",
        "id div 100 AS number",
    )
    conf = SMALL_TASK_CONF | NO_BROADCAST_CONF | {TASK_BYTES_SETTING: "2000000"}
    with changed_settings(spark, conf), watched_work(spark) as metrics:
        result_df = with_effective_period(
            events_df, periods_df, "k", "at", "opens", "closes", most_to_list
        )
        counts = dict(result_df.groupBy("number").count().collect())
    assert counts == {0: 200_000, 1: 250_000, None: 50_000}
    assert metrics.most_bytes < 12 << 20


def test_hash_join_uses_more_partitions_for_large_build_side(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100_000)
    with changed_settings(spark, SMALL_TASK_CONF | NO_BROADCAST_CONF), watched_work(
        spark
    ) as metrics:
        assert (
            df.join(
                hint_hash_join(lookup_df, estimate_size_bytes(lookup_df), "id"), "id"
            ).count()
            == 1000
        )
    assert metrics.most_rows < 30_000
