"""Physical plan tests for predicate pushdown, pruning, broadcast joins and skew handling."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from gridsheaf import Landing, Table, current_rows, get_report, open_files, read_chunks
from gridsheaf.plans import joins, scratch
from gridsheaf.reports.model import UNIT_SOLUTION
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.files import make_report_lines, write_files
from tests.support.plans import every_stored_plan_scalable, get_physical_plan
from tests.support.session import NO_BROADCAST_CONF, changed_settings, get_data_folder

SINGLE_ROW_FILE = make_report_lines("I,T,S,1,X", "D,T,S,1,1")
VALUE_SPLIT_PLAN_FRAGMENT = "slice(CASE WHEN"


@pytest.fixture(scope="module")
def landing(spark):
    return Landing(spark, get_data_folder("sf0.001"))


def test_report_is_flattened_without_shuffle(landing):
    plan = get_physical_plan(
        get_report(landing.plain_files(), "MARKET_NOTICE", "MARKETNOTICEDATA", 1)
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert (
        "StringStartsWith(line,D,)" in plan
        and "GreaterThanOrEqual(path,notices/" in plan
    )


def test_index_too_large_to_broadcast_is_joined_by_block(spark, landing):
    with changed_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            get_report(landing.plain_files(), "TRADING", "PRICE", 2)
        )
    (shuffled_join,) = (
        line for line in plan.splitlines() if "ShuffledHashJoin" in line
    )
    (broadcast_join,) = (
        line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )
    assert "block" in shuffled_join and "_word" in broadcast_join


def test_duplicate_keys_are_dropped_before_single_shuffle(landing):
    plan = get_physical_plan(
        current_rows(landing.plain_files(), UNIT_SOLUTION, "totalcleared")
    )
    _, below_shuffle = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in below_shuffle


def test_header_filters_run_before_archives_are_unpacked(landing):
    plan = get_physical_plan(landing.archives().having(report_id="UNIT_ARCHIVE").rows())
    assert "UNIT_ARCHIVE" in plan.partition("MapInArrow")[2]


def test_report_filters_are_pushed_down_to_stored_chunk_scan(landing):
    plan = get_physical_plan(
        get_report(landing.table("report_chunks"), "OFFER", "BIDDAYOFFER", 2)
    )
    assert "EqualTo(report_subtype,BIDDAYOFFER)" in plan
    assert "report_from" not in plan.partition("ReadSchema")[2]


def test_rows_are_fetched_and_parsed_only_when_chunk_data_is_selected(spark, tmp_path):
    chunks_df = read_chunks(
        spark, fileName=write_files(tmp_path, {"a.CSV": SINGLE_ROW_FILE})
    )
    metadata_plan = get_physical_plan(chunks_df.select("report_id", "report_type"))
    assert (
        VALUE_SPLIT_PLAN_FRAGMENT not in metadata_plan and "fetch_" not in metadata_plan
    )
    above_fetch, below_fetch = get_physical_plan(
        chunks_df.where("report_type = 'WANTED'")
    ).split("fetch_rows")
    assert (
        VALUE_SPLIT_PLAN_FRAGMENT in above_fetch
        and "Exchange" not in above_fetch
        and "WANTED" in below_fetch
    )


def test_archive_table_with_many_splits_is_scanned_once_without_shuffle(
    landing, tmp_path
):
    archives_df = landing.table("report_zips")
    archives_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/report_zips.parquet"
    )
    with changed_settings(
        archives_df.sparkSession, {"spark.sql.files.maxPartitionBytes": "1000"}
    ):
        plan = get_physical_plan(
            Landing(archives_df.sparkSession, tmp_path).archives().rows()
        )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_row_numbering_shuffles_text_at_most_once(spark, landing):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        landing.plain_files().numbered_lines()
    )
    with changed_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(landing.plain_files().numbered_lines())
    assert (
        plan.count("FileScan") == plan.count("ShuffledHashJoin") == 1
        and "Window" not in plan
    )


def test_cross_join_in_load_is_detected(spark, tmp_path):
    with every_stored_plan_scalable(), pytest.raises(AssertionError):
        Table(spark, str(tmp_path)).replace(
            spark.range(3).crossJoin(spark.range(3).toDF("other"))
        )


def test_scratch_scope_deletes_tables_unless_retained(spark):
    with scratch.scratch_scope(spark) as scope:
        scratch_df = scratch.write_scratch_table(spark.range(3), "inner")
        retained_df = scope.keep(scratch_df, "kept")
    assert (
        not Path(urlsplit(scratch_df.inputFiles()[0]).path).exists()
        and retained_df.count() == 3
    )


def test_files_excluded_by_pattern_are_not_opened(spark, tmp_path):
    source = open_files(
        spark,
        "*",
        write_files(tmp_path, {"a.CSV": SINGLE_ROW_FILE, "b.CSV": SINGLE_ROW_FILE}),
    )
    (tmp_path / "b.CSV").unlink()
    assert_rows_equal(source.matching("a.*").rows().select("path"), [("a.CSV",)])


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(5).selectExpr("id", "repeat('x', 1000) AS text")
    for threshold, expected in [
        ("6000", "BroadcastHashJoin"),
        ("5000", "SortMergeJoin"),
    ]:
        with changed_settings(spark, {joins.BROADCAST_LIMIT_SETTING: threshold}):
            assert expected in get_physical_plan(
                df.join(joins.materialize_lookup(lookup_df), "id")
            )


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    with changed_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "64000"}):
        candidates = joins.prefilter_by_bitmap(
            spark.range(100_000), spark.range(0, 100_000, 100), "id"
        )
    candidates = {key for (key,) in collect_rows(candidates)}
    assert candidates >= set(range(0, 100_000, 100)) and len(candidates) < 4000


def test_skewed_partition_is_split_when_joining_to_group_totals(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k", "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with changed_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = skewed_df.join(
            joins.prepare_for_skew_join(skewed_df.groupBy("k").count()), "k"
        )
        assert len(joined_df.toArrow()) == 200_000
        assert "skew=true" in get_physical_plan(joined_df)


def make_fake_cluster_session(conf):
    """Return a fake cluster session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_session_requires_and_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_cluster_session(
        {scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert (
        [scratch.get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_cluster_session({})[0])
