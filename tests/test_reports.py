"""Tests for reading reports as flat tables, views and typed, deduplicated rows."""

from datetime import datetime

import pytest

from gridsheaf import (
    ChunkLimits,
    ChunkSource,
    FileSource,
    ReportNotFound,
    RowSource,
    current_rows,
    get_report,
    register_reports,
    to_chunks,
)
from gridsheaf.reports import flatten, queries
from gridsheaf.reports.model import PRICE
from gridsheaf.sources.rows import ROW_METADATA_EXPRS
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.files import (
    make_binary_source,
    make_line_source,
    make_report_lines,
    make_zip_archive,
)

AT = '"2025/03/01 00:30:00"'
EARLY = "2025/03/01 01:00:00"
LATE = "2025/03/02 01:00:00"
PRICE_HEADER = "I,TRADING,PRICE,2,SETTLEMENTDATE,REGIONID,RRP,LASTCHANGED"
FILES = {
    "a": make_report_lines(
        *["I,T,S,1,ID,TEXT,END", 'D,T,S,1,1,"x, y",', "D,WRONG,LABEL,9,2,,z,surplus"],
        *["I,T,S,2,ID,NEW", "D,T,S,2,3,n"],
        *["I,T,ODD,1,datarow,A.B,C D,N,N,n,path", "D,T,ODD,1,1,2,3,4,5,6,7"],
        PRICE_HEADER,
        f"D,TRADING,PRICE,2,{AT},BY_TIME,1,{LATE}",
        f"D,TRADING,PRICE,2,{AT},BY_PATH,2,{EARLY}",
        f"D,TRADING,PRICE,2,{AT},,3,{EARLY}",
    ),
    "b": make_report_lines(
        *[
            "I,T,S,1,END,ID,MORE",
            "D,T,S,1,e,4,m",
            "I,T,S,vX,ID",
            "D,T,S,vX,5",
            "I,T,,1,ID",
        ],
        PRICE_HEADER,
        f"D,TRADING,PRICE,2,{AT},BY_TIME,4,{EARLY}",
        f"D,TRADING,PRICE,2,{AT},BY_TIME,5",
        f'D,TRADING,PRICE,2,{AT},"BY_PATH",n/a,{EARLY}',
        f"D,TRADING,PRICE,2,{AT},BY_LINE,6",
        f"D,TRADING,PRICE,2,{AT},BY_LINE,7",
    ),
}


@pytest.fixture(scope="module", params=["lines", "archives", "chunks", "rows"])
def source(request, spark):
    line_source = make_line_source(spark, FILES)
    if request.param == "archives":
        contents = {
            f"{name}.zip": make_zip_archive(f"{name}.zip", lines)
            for name, lines in FILES.items()
        }
        return make_binary_source(spark, contents)
    if request.param == "chunks":
        return ChunkSource(
            to_chunks(line_source, ChunkLimits(2, 0), numbered=True).checkpoint()
        )
    if request.param == "rows":
        return RowSource(line_source.rows(*ROW_METADATA_EXPRS).checkpoint())
    return line_source


def test_get_report_unions_sections_by_column_name_within_version(source):
    report_df = get_report(source, "T", "S", 1)
    assert sorted(report_df.columns) == ["END", "ID", "MORE", "TEXT"]
    assert_rows_equal(
        report_df.select("ID", "TEXT", "END", "MORE"),
        [("1", '"x, y"', None, None), ("2", "", "z", None), ("4", None, "e", "m")],
    )


def test_get_report_unions_all_versions_when_version_is_omitted(source):
    report_df = get_report(source, "T", "S", lineage=["report_version"])
    assert_rows_equal(
        report_df.select("report_version", "ID", "NEW"),
        [
            (1, "1", None),
            (1, "2", None),
            (2, "3", "n"),
            (1, "4", None),
            (None, "5", None),
        ],
    )


def test_get_report_handles_special_and_colliding_column_names(source):
    report_df = get_report(source, "T", "ODD", 1, lineage=["path"]).drop("path")
    assert report_df.columns == ["datarow", "A.B", "C D", "N", "n_2", "path_2"]
    assert_rows_equal(report_df, [("1", "2", "3", "5", "6", "7")])


def test_missing_report_raises_unless_missing_ok(source):
    with pytest.raises(ReportNotFound, match="T/S/7"):
        get_report(source, "T", "S", 7)
    assert get_report(source, "T", "S", 7, missing_ok=True).count() == 0


def test_current_rows_returns_entire_latest_record_per_key(source):
    assert_rows_equal(
        current_rows(source, PRICE, "rrp").select("regionid", "rrp", "lastchanged"),
        [
            ("BY_TIME", 1.0, datetime(2025, 3, 2, 1)),
            ("BY_PATH", None, datetime(2025, 3, 1, 1)),
            ("BY_LINE", 7.0, None),
        ],
    )


def test_register_reports_creates_one_view_per_report(spark, source):
    # Chunk and row sources do not preserve empty sections.
    expected_counts = {"T__1": 0} if isinstance(source, FileSource) else {}
    expected_counts |= {"T_ODD_1": 1, "T_S_1": 3, "T_S_2": 1, "TRADING_PRICE_2": 8}
    assert [view.name for view in register_reports(source)] == list(expected_counts)
    table_names = {row.tableName.upper() for row in spark.sql("SHOW TABLES").collect()}
    assert table_names >= set(expected_counts)
    assert {
        name: spark.table(name.lower()).count() for name in expected_counts
    } == expected_counts


def test_colliding_view_names_get_unique_suffixes(spark, caplog):
    lines = make_report_lines(
        "I,A_B,C,1,X", "D,,,,1", "I,A,B_C,1,X", "D,,,,2", "I,a,b_c,1,X", "D,,,,3"
    )
    views = register_reports(make_line_source(spark, {"f": lines}))
    rows_by_view = {view.name: collect_rows(spark.table(view.name)) for view in views}
    assert rows_by_view == {
        "A_B_C_1": [("2",)],
        "A_B_C_1_dup2": [("1",)],
        "a_b_c_1_dup3": [("3",)],
    }
    assert "its view is a_b_c_1_dup3" in caplog.text


def test_exceeding_column_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(flatten, "MOST_DISCOVERED_COLUMNS", 3)
    with pytest.raises(ValueError, match="more than 3 report columns"):
        get_report(make_line_source(spark, FILES), "T", "S", 1)


def test_partition_row_counts_sum_to_report_row_count(spark, messy_landing):
    row_counts = dict(collect_rows(queries.rows_per_partition(spark, messy_landing)))
    assert len(row_counts) > 1
    assert (
        sum(row_counts.values())
        == queries.get_report_unit_solution(spark, messy_landing).count()
    )
