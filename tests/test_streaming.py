"""Tests for streaming queries across multiple micro-batches, restarts and replays."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from gridsheaf import (
    RowSource,
    announce_files,
    get_report,
    watch_announced,
    watch_files,
)
from gridsheaf.definitions import get_query_definition, discover_queries
from gridsheaf.plans import partitioning
from gridsheaf.sources.byte_ranges import Store
from gridsheaf.sources.landing import Landing
from gridsheaf.sources.lines import LINE_SCHEMA
from gridsheaf.streaming import ingest
from tests.support.compare import assert_rows_equal, assert_frames_equal
from tests.support.database import run_sql
from tests.support.files import make_dataframe, make_report_lines, write_files
from tests.support.messy_market import N_PARTS, write_landing
from tests.support.session import changed_settings

STREAMING_QUERIES = {
    name: query for name, query in discover_queries().items() if "stream" in name
}


def remove_last_batch_commit(target_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = target_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_result_after_restarts_and_replays(
    spark, messy_landing, tmp_path, name
):
    landing_dir = tmp_path / "landing"
    target_dir = tmp_path / "target"
    for part in range(N_PARTS):
        for table_dir in Path(messy_landing).iterdir():
            (landing_dir / table_dir.name).mkdir(parents=True, exist_ok=True)
            shutil.copy(table_dir / f"{part}.parquet", landing_dir / table_dir.name)
        if part == N_PARTS - 1:
            remove_last_batch_commit(target_dir)
        result_df = STREAMING_QUERIES[name](spark, str(landing_dir), str(target_dir))
    assert_frames_equal(
        result_df, run_sql(messy_landing, get_query_definition(STREAMING_QUERIES[name]))
    )


def test_late_line_upserts_status_for_its_file_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "BATCHES_PER_COMPACTION", 3)
    batches = [
        ([("a", 9, "C,END,2")], [("a", "no_footer")]),
        (
            [("a", 5, "C,HEAD"), ("b", 1, "junk")],
            [("a", "complete"), ("b", "no_header")],
        ),
        ([("a", 2, "D,EARLY")], [("a", "no_header"), ("b", "no_header")]),
        (
            [("b", n, "C,X,4") for n in (4, 3, 2)],
            [("a", "no_header"), ("b", "complete")],
        ),
    ]
    landing = Landing(spark, str(tmp_path))
    for lines, expected in batches:
        make_dataframe(spark, lines, LINE_SCHEMA).write.parquet(
            f"{tmp_path}/report_lines.parquet", "append"
        )
        stream = ingest.track_completion(
            landing.stream("report_lines"), f"{tmp_path}/target"
        )
        assert_rows_equal(stream.finish().select("path", "status"), expected)
    for version, paths in [(3, "a"), (4, "ab")]:
        written_df = spark.read.parquet(
            f"{tmp_path}/target/file_status/table_version={version}"
        )
        assert_rows_equal(written_df.select("path"), [(path,) for path in paths])
    assert (
        "rocksdbSstFileSize"
        in stream.query.lastProgress.stateOperators[0].customMetrics
    )


def test_spike_alerts_process_backlog_in_bounded_stateless_batches(
    spark, messy_landing, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "BYTES_PER_BATCH", 1)
    alerts_query = STREAMING_QUERIES["stream_spike_alerts"]
    result_df = alerts_query(spark, messy_landing, str(tmp_path))
    assert_frames_equal(
        result_df, run_sql(messy_landing, get_query_definition(alerts_query))
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == N_PARTS
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_watch_files_supports_any_extension_and_files_over_binary_max_length(
    spark, tmp_path
):
    files = dict.fromkeys(
        ["a.csv", "b.zip", "c"], make_report_lines("I,T,S,1,X", *["D,T,S,1,1"] * 99)
    )
    source = watch_files(spark, write_files(tmp_path / "in", files)).having(
        report_id="FEED"
    )
    with changed_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        rows_df = ingest.ingest_archives(source, str(tmp_path / "target")).finish()
    assert_rows_equal(rows_df.groupBy("path").count(), [(path, 99) for path in files])


def test_announced_files_are_ingested_once_regardless_of_name(spark, tmp_path):
    input_dir = tmp_path / "in [1]"
    ledger_dir = str(tmp_path / "ledger [1]")
    target_dir = tmp_path / "target"
    lines, expected_paths = make_report_lines("I,T,S,1,X", "D,T,S,1,1"), []
    for names in (["a.CSV", "_b.CSV", ".c.zip"], ["_d/e.csv"], []):
        write_files(input_dir, dict.fromkeys(names, lines))
        assert announce_files(spark, str(input_dir), ledger_dir, batch_bytes=1) == len(
            names
        )
        source = watch_announced(spark, str(input_dir), ledger_dir)
        rows_df = ingest.ingest_archives(source, str(target_dir)).finish()
        expected_paths += names
        assert_rows_equal(
            rows_df.select("path", "datarow"),
            [(path, ["1"]) for path in expected_paths],
        )
    with pytest.raises(ValueError, match="outside"):
        announce_files(spark, str(input_dir), str(input_dir / "_ledger"))


def test_many_empty_files_are_announced_in_bounded_batches(spark, tmp_path):
    input_dir = tmp_path / "download"
    ledger_dir = str(tmp_path / "ledger")
    input_dir.mkdir()
    for i in range(1000):
        (input_dir / f"{i}.CSV").touch()
    assert (
        announce_files(spark, str(input_dir), ledger_dir, batch_bytes=1 << 20) == 1000
    )
    batch_sizes = (
        spark.read.parquet(ledger_dir).groupBy("_metadata.file_name").count().collect()
    )
    assert (
        max(n for _, n in batch_sizes) <= 64 and sum(n for _, n in batch_sizes) == 1000
    )


def test_announce_files_lists_directories_on_executors_only(
    spark, tmp_path, monkeypatch
):
    driver_pid = os.getpid()
    original_entries = Store.entries

    def list_entries_on_executor(store, subfolder):
        assert os.getpid() != driver_pid and subfolder != "other/"
        return original_entries(store, subfolder)

    matching_files = {"a/_b.CSV": b"12", "a/.c/d/é [1].CSV": b""}
    input_dir = write_files(
        tmp_path / "download", {**matching_files, "a/e.txt": b"1", "other/f.CSV": b"1"}
    )
    monkeypatch.setattr(Store, "entries", list_entries_on_executor)
    assert announce_files(spark, input_dir, f"{tmp_path}/ledger", "{a,b}/**.CSV") == 2
    expected = [(path, len(content)) for path, content in matching_files.items()]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/ledger"), expected)


def test_announce_files_deduplicates_paths_across_glob_patterns(spark, tmp_path):
    input_dir = write_files(tmp_path / "download", {"daily/a.CSV": b"1"})
    ledger_dir = f"{tmp_path}/ledger"
    patterns = ["none/*", "daily/*", "daily/a.CSV", "daily", "**"]
    assert [
        announce_files(spark, input_dir, ledger_dir, pattern) for pattern in patterns
    ] == [0, 1, 0, 0, 0]
    assert_rows_equal(spark.read.parquet(ledger_dir), [("daily/a.CSV", 1)])


def test_late_arrival_merges_two_bursts_across_midnight(spark, tmp_path):
    times = [
        datetime(2025, 3, 1, 23, 45),
        datetime(2025, 3, 2, 0, 15),
        datetime(2025, 3, 2),
    ]
    arrival_events = [(i, "feed/file", time) for i, time in enumerate(times)]
    landing = Landing(spark, write_landing(tmp_path, {"file_arrivals": arrival_events}))
    arrivals_df = landing.stream("file_arrivals", maxFilesPerTrigger="1")
    bursts_df = ingest.track_bursts(arrivals_df, str(tmp_path / "target")).finish()
    assert_rows_equal(bursts_df, [("feed", times[0], times[1], 3)])


def test_running_stream_ingests_new_reports_and_skips_corrupt_archives(spark, tmp_path):
    input_dir = tmp_path / "down [load]"
    write_files(input_dir, {"a.zip": make_report_lines("I,T,S,1,X", "D,T,S,1,1")})
    stream = ingest.ingest_archives(
        watch_files(spark, str(input_dir)),
        str(tmp_path / "target"),
        every="100 milliseconds",
    )
    try:
        stream.query.processAllAvailable()
        assert_rows_equal(stream.read().select("path", "datarow"), [("a.zip", ["1"])])
        new_files = {
            "broken.zip": b"made up",
            "b +.zip": make_report_lines("I,NEW,S,7,Y", "D,NEW,S,7,2"),
        }
        Path(write_files(tmp_path / "incoming", new_files)).rename(input_dir / "later")
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    report_df = get_report(RowSource(stream.read()), "NEW", "S", 7, lineage=["path"])
    assert_rows_equal(report_df, [("later/b +.zip", "2")])
