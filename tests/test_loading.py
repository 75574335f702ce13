"""Tests for load output, failure recovery and idempotency."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gridsheaf import ChunkLimits, ChunkSource, RowSource, Table, get_report, open_files
from gridsheaf.filesystem import Folder
from gridsheaf.loading import conversion, queries, screening, splitting
from gridsheaf.loading.incremental import IncrementalLoad
from gridsheaf.loading.registrations import merge_snapshots
from gridsheaf.loading.tables import VersionLog
from gridsheaf.loading.unit_output import UnitOutputTable
from gridsheaf.reports.cells import explode_cells
from gridsheaf.sources.binary import CONTENT_SCHEMA
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.files import (
    encode_lines,
    make_dataframe,
    make_line_source,
    make_report_lines,
    write_files,
    make_zip_archive,
)
from tests.support.session import get_data_folder


def make_unit_source(spark, *rows):
    """Build a unit output source from (DUID, day in March, MW, last-changed day in April) tuples."""
    lines = (
        f"D,TRADING,UNIT_SOLUTION,2,{duid},2025/03/0{day} 12:00:00,{mw},2025/04/0{changed_day} 00:00:00"
        for duid, day, mw, changed_day in rows
    )
    column_header = (
        "I,TRADING,UNIT_SOLUTION,2,DUID,SETTLEMENTDATE,TOTALCLEARED,LASTCHANGED"
    )
    return make_line_source(
        spark, {"units.CSV": make_report_lines(column_header, *lines)}
    )


def read_stored_rows(output):
    return output.read().selectExpr(
        "duid", "day(trading_day)", "int(totalcleared)", "action"
    )


def list_written_partitions(table_dir, version):
    return sorted(
        path.name for path in table_dir.glob(f"table_version={version}/trading_day=*")
    )


@pytest.fixture
def output(spark, tmp_path):
    table = UnitOutputTable(spark, str(tmp_path / "units"))
    rows = [
        ("A", 1, 9, 1),
        ("A", 1, 10, 2),
        ("B", 1, 20, 2),
        ("A", 2, 30, 2),
        ("", 1, 0, 1),
    ]
    table.load(
        make_unit_source(spark, *rows, ("A", 0, 0, 1)),
        Table(spark, str(tmp_path / "rejected")),
    )
    return table


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t [1]"), partition_by="part")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(4).selectExpr("id", "int(id % 2) AS part"))
    original_df = table.read()
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('stopped'), id) AS id", "1 AS part"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace_partitions(failing_df)
    assert_rows_equal(table.read(), [(0, 0), (1, 1), (2, 0), (3, 1)])
    table.replace_partitions(spark.range(7, 8).selectExpr("id", "1 AS part"))
    assert_rows_equal(table.read(), [(0, 0), (2, 0), (7, 1)])
    table.replace(original_df.limit(0))
    assert (table.read().count(), original_df.count()) == (0, 4)
    assert f"file:{tmp_path}/t [1]/table_version=1" in table.unused_folders()


def test_open_table_sees_new_commits_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    writer.replace(spark.range(1), batch_id=0)
    assert writer.exists() and reader.exists()
    uncommitted_version = VersionLog(spark, str(tmp_path)).claim()
    monkeypatch.setattr(
        Folder, "names", lambda folder: pytest.fail(f"listed {folder.path}")
    )
    for batch_id in (1, 2):
        writer.replace(spark.range(batch_id + 1), batch_id)
    assert reader.has_batch(2) and reader.read().count() == 3
    assert not (tmp_path / f"table_version={uncommitted_version}").exists()


def test_load_partitions_by_day_and_rejects_rows_with_missing_keys(
    spark, output, tmp_path
):
    rows = [("A", 1, 10), ("B", 1, 20), ("A", 2, 30)]
    assert_rows_equal(read_stored_rows(output), [(*row, "inserted") for row in rows])
    expected_partitions = ["trading_day=2025-03-01", "trading_day=2025-03-02"]
    assert list_written_partitions(tmp_path / "units", 1) == expected_partitions
    assert_rows_equal(
        Table(spark, str(tmp_path / "rejected")).read().drop("datarow"),
        [("units.CSV", 7, "no_duid"), ("units.CSV", 8, "no_settlementdate")],
    )


def test_upsert_applies_only_newer_changes_and_rewrites_only_affected_partitions(
    spark, output, tmp_path
):
    updates = make_unit_source(spark, ("A", 1, 11, 3), ("B", 1, 21, 2), ("C", 1, 40, 1))
    output.upsert(updates)
    expected = [("A", 1, 11, "updated"), ("B", 1, 20, "kept"), ("C", 1, 40, "inserted")]
    assert_rows_equal(read_stored_rows(output), [*expected, ("A", 2, 30, "inserted")])
    assert list_written_partitions(tmp_path / "units", 2) == ["trading_day=2025-03-01"]
    merged_rows = collect_rows(output.read().drop("action"))
    output.upsert(updates)
    assert_rows_equal(output.read().drop("action"), merged_rows)


def test_backfill_overwrites_day_partitions_and_is_idempotent(spark, output, tmp_path):
    for version in (2, 3):
        output.backfill(make_unit_source(spark, ("A", 1, 5, 1)))
        assert_rows_equal(
            read_stored_rows(output).drop("action"), [("A", 1, 5), ("A", 2, 30)]
        )
        assert list_written_partitions(tmp_path / "units", version) == [
            "trading_day=2025-03-01"
        ]


@pytest.mark.parametrize("order", ["ab", "baa"])
def test_snapshot_merge_is_order_independent(spark, tmp_path, order):
    column_header = "I,PARTICIPANT_REGISTRATION,DUDETAILSUMMARY,4,DUID,START_DATE,END_DATE,LASTCHANGED"
    day = "2025/03/0{} 00:00:00".format
    snapshots = {
        "a": [f"D,,,,U,{day(1)},,{day(1)}", f"D,,,,U,{day(6)},,{day(1)}"],
        "b": [
            f"D,,,,U,{day(1)},{day(2)},{day(2)}",
            f"D,,,,U,{day(3)},{day(9)},{day(2)}",
        ],
    }
    history = Table(spark, str(tmp_path))
    for name in order:
        merge_snapshots(
            make_line_source(
                spark, {name: make_report_lines(column_header, *snapshots[name])}
            ),
            history,
        )
    assert_rows_equal(
        history.read().selectExpr("day(valid_from)", "day(valid_to)", "link"),
        [(1, 2, "gap"), (3, 6, "overlap"), (6, None, "last")],
    )


def test_interrupted_incremental_load_recovers_without_data_loss_or_duplicates(
    spark, tmp_path
):
    def make_archives(**values):
        lines_by_path = {
            f"{name}.zip": ["I,T,S,1,X", f"D,T,S,1,{x}"] for name, x in values.items()
        }
        contents = [
            (path, make_zip_archive(path, lines))
            for path, lines in lines_by_path.items()
        ]
        return make_dataframe(
            spark, [*contents, ("broken.zip", b"made up")], CONTENT_SCHEMA
        )

    load = IncrementalLoad(spark, str(tmp_path))
    assert load.run(make_archives(a="first"), 1)
    load.stage(make_archives(a="first", b="stopped"), 2)
    assert_rows_equal(load.summary(), [("a.zip", 1, 1), ("broken.zip", 1, 0)])

    restarted = IncrementalLoad(spark, str(tmp_path))
    assert restarted.run(make_archives(a="not read again", b="second"), 2)
    assert not restarted.run(make_archives(a="first", b="second"), 3)
    assert_rows_equal(
        restarted.summary(), [("a.zip", 1, 1), ("broken.zip", 1, 0), ("b.zip", 2, 1)]
    )
    assert_rows_equal(
        get_report(RowSource(restarted.rows()), "T", "S", 1), [("first",), ("second",)]
    )


def test_lines_are_accepted_or_quarantined_with_first_failure_reason(spark, tmp_path):
    # The input deliberately includes malformed lines.
    cases = [
        ("D,T,S,1,early", "orphan"),
        ("I,T,S,1,X,Y", None),
        ('D,T,S,1,"a,b",c,,', "accepted"),
        ("D,T,S,1", "accepted"),
        ("D,T,S,1,a,b,c", "too_long"),
        ("D,T,S,01,a,b,c", "mislabelled"),
        ("D,T,S,11,a", "mislabelled"),
        ('D,T,S,1,"a', "open_quote"),
        ("  ", "blank"),
        ('\t"', "unknown_kind"),
        ("C,END", None),
        ("", "after_footer"),
        ("D,T,S,1,late", "after_footer"),
    ]
    source = make_line_source(spark, {"f": [line for line, _ in cases]})
    accepted_df, quarantined_df = screening.validate_and_load_lines(
        source, str(tmp_path)
    )
    accepted_status_df = accepted_df.selectExpr("line_no", "'accepted'")
    result_df = quarantined_df.select("line_no", "reason").union(accepted_status_df)
    assert_rows_equal(
        result_df,
        [(line_no, reason) for line_no, (_, reason) in enumerate(cases, 1) if reason],
    )


def test_incomplete_files_are_quarantined_entirely(spark, tmp_path):
    valid_lines = make_report_lines("I,T,S,1,X", "D,T,S,1,a", "D,T,S,1,b")
    invalid_files = {
        "no_header": valid_lines[1:],
        "no_footer": valid_lines[:-1],
        "bad_count": [*valid_lines[:-1], "C,END,five"],
        "short": [*valid_lines[:2], *valid_lines[3:]],
        "long": [*valid_lines, ""],
    }
    source = make_line_source(spark, {"whole": valid_lines, **invalid_files})
    accepted_df, quarantined_df = screening.validate_and_load_files(
        source, str(tmp_path)
    )
    assert_rows_equal(
        accepted_df.select("path", "datarow"), [("whole", ["a"]), ("whole", ["b"])]
    )
    assert_rows_equal(
        quarantined_df.select("path", "reason"),
        [(reason, reason) for reason in invalid_files],
    )


def test_conversion_overwrites_tables_and_prevents_path_traversal(spark, tmp_path):
    for value in ("old", "new"):
        lines = make_report_lines(
            "I,T,S,1,X,A B", f"D,T,S,1,{value}", "I,../up,*,1,source_path"
        )
        tables = conversion.convert_reports(
            make_line_source(spark, {"f": lines}), f"{tmp_path}/out"
        )
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")) == [
        "out/-2e--2e--2f-up_-2a-_1",
        "out/T_S_1",
    ]
    assert tables["../up", "*", 1].columns == [
        *conversion.LINEAGE_COLUMNS,
        "source_path_2",
    ]
    assert_rows_equal(
        Table(spark, f"{tmp_path}/out/T_S_1").read(), [("f", 3, "new", None)]
    )


def test_export_writes_standard_csv(spark, tmp_path):
    values = ['a, "b"', " padded ", "back\\slash\\", "é😀", "#hash", "x" * 100_000, ""]
    rows = [f'D,T,S,1,"{value.replace(chr(34), chr(34) * 2)}"' for value in values]
    report_df = get_report(
        make_line_source(spark, {"f": make_report_lines("I,T,S,1,TEXT", *rows)}),
        "T",
        "S",
        1,
    )
    exported_df = conversion.export_csv(report_df.coalesce(1), f"{tmp_path}/out")
    assert_rows_equal(exported_df, [(value or None,) for value in values])
    (csv_path,) = tmp_path.glob("out/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert sorted(row["TEXT"] for row in csv.DictReader(csv_file)) == sorted(values)


def test_merge_reads_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day")
    days = [(date(2025, 3, 1),), (date(2025, 3, 2),)]
    table.replace(make_dataframe(spark, days, "day date").selectExpr("*", "1 AS n"))

    def merge_rows(existing_df, updates_df):
        assert_rows_equal(existing_df.select("day"), days[1:])
        return updates_df

    table.merge(
        make_dataframe(spark, days[1:], "day date").selectExpr("*", "2 AS n"),
        merge_rows,
        batch_id=4,
    )
    assert_rows_equal(table.read(), [(*days[0], 1), (*days[1], 2)])
    assert (table.has_batch(4), table.has_batch(5)) == (True, False)


def test_stored_chunk_ids_are_unique_and_increasing_within_each_file(spark, tmp_path):
    lines = make_report_lines(
        "I,T,S,1,X", *(f"D,T,S,1,{n}" for n in range(5)), "I,T,U,1,X", "D,T,U,1,5"
    )
    source = open_files(
        spark, "*", write_files(tmp_path / "in", dict.fromkeys("abc", lines))
    )
    table = Table(spark, str(tmp_path / "chunks"))
    conversion.store_chunks(source, table, ChunkLimits(max_rows=2, min_split_size=0))
    assert (
        table.read().select("chunk_id").distinct().count() == table.read().count() == 12
    )
    cells_df = explode_cells(ChunkSource(table.read())).select(
        "section_line", "line_no", "raw_value"
    )
    assert (
        "".join(value for _, _, value in sorted(collect_rows(cells_df))) == "012345" * 3
    )


def test_origin_and_action_reflect_latest_job_on_target(spark, tmp_path):
    data_dir = get_data_folder("sf0.001")
    target = str(tmp_path)
    queries.upsert_unit_solution(spark, data_dir, target)
    baseline_df, backfilled_df = (
        queries.backfill_archive_days(spark, data_dir, dest) for dest in (None, target)
    )
    assert_rows_equal(
        backfilled_df.where("origin = 'archive'"),
        collect_rows(baseline_df.where("origin = 'archive'")),
    )

    UnitOutputTable(spark, f"{target}/unit_output").upsert(
        make_unit_source(spark, ("EARLIER", 1, 1, 1))
    )
    merged_df = queries.upsert_unit_solution(spark, data_dir, target)
    assert_rows_equal(merged_df.where("duid = 'EARLIER'").select("action"), [("kept",)])


def test_incremental_load_does_not_reread_content_of_loaded_archives(spark, tmp_path):
    load = IncrementalLoad(spark, str(tmp_path / "target"))
    table_dir = tmp_path / "archives [1]"
    for run_no, path in enumerate(["old.zip", "new.zip"]):
        content = make_zip_archive(path, make_report_lines("I,T,S,1,X", "D,T,S,1,1"))
        make_dataframe(spark, [(path, content)], CONTENT_SCHEMA).write.parquet(
            str(table_dir), "append"
        )
        assert load.run(spark.read.parquet(f"{tmp_path}/archives*"), run_no)
        # Corrupt the stored content of loaded archives so that rereading it would fail.
        for file in table_dir.glob("*.parquet"):
            content_column = pq.ParquetFile(file).metadata.row_group(0).column(1)
            with file.open("r+b") as handle:
                handle.seek(content_column.data_page_offset)
                handle.write(b"\xff" * 40)
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert load.run(
        open_files(spark, "*", write_files(tmp_path / "in", {"_x": ["I,T", "D,T"]})), 2
    )
    assert_rows_equal(
        load.summary(), [("old.zip", 0, 1), ("new.zip", 1, 1), ("_x", 2, 1)]
    )


def test_split_writes_complete_files_and_reports_unreadable_archives(spark, tmp_path):
    rows = [f'D,T,S,1,"é,{number}",,' for number in range(3)]
    lines = make_report_lines(
        "I,T,S,1,X", *rows, "junk", "I,T,EMPTY,1", "I,T,U,1,Y", "D,T,U,1,1"
    )
    input_dir = write_files(
        tmp_path / "in", {"_a b.zip": lines, "broken.zip": b"made up"}
    )
    status_df = splitting.split_files(
        spark, "*", f"{tmp_path}/out", 2, base_path=input_dir
    )
    assert_rows_equal(
        status_df.drop("source"), [("_a b.zip", "read"), ("broken.zip", "unreadable")]
    )
    assert [
        file.read_bytes() for file in sorted(tmp_path.glob("out/pieces/*/*/part-*"))
    ] == [
        encode_lines(make_report_lines("I,T,S,1,X", *rows[:2])),
        encode_lines(make_report_lines("I,T,S,1,X", rows[2])),
        encode_lines(make_report_lines("I,T,U,1,Y", "D,T,U,1,1")),
    ]
