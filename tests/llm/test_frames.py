"""Tests that a DataFrame is repartitioned only when its rows fall into too few partitions."""

import pytest
from pyspark.sql import functions as F

from gridsheaf.llm.frames import repartition_if_skewed
from gridsheaf.plans.partitioning import n_cores
from gridsheaf.plans.scratch import write_scratch_table
from tests.support.session import changed_settings


def write_doc_ids(spark, n_files):
    return write_scratch_table(
        spark.range(20_000, numPartitions=n_files).toDF("doc_id"), "ids"
    )


def test_single_row_group_is_repartitioned_regardless_of_split_count(spark):
    if n_cores(spark) < 2:
        pytest.skip("there is only one core")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        partition_counts = (
            repartition_if_skewed(write_doc_ids(spark, 1))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) == n_cores(spark)
        and sum(n for _, n in partition_counts) == 20_000
    )


def test_table_with_one_file_per_core_is_not_shuffled(spark):
    df = write_doc_ids(spark, n_cores(spark))
    assert repartition_if_skewed(df) is df
