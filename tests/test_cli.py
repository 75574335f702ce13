"""Test the CLI using the shared test Spark session."""

import pytest

from gridsheaf.cli import main
from tests.support.compare import assert_rows_equal
from tests.support.files import make_report_lines, write_files
from tests.support.session import changed_settings, get_data_folder

LINES = make_report_lines(
    "I,T,S,1,X", "D,T,S,1,1", "D,T,S,1,2", "I,T,U,1,Y", "D,T,U,1,3"
)


@pytest.fixture(autouse=True)
def keep_time_zone(spark):
    with changed_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "download", {"a.CSV": LINES, "b.zip": LINES[:-1]})


@pytest.mark.parametrize(
    ("command", "columns", "expected"),
    [
        (["files"], "path has_footer", [("a.CSV", True), ("b.zip", False)]),
        (["validate"], "path ok", [("a.CSV", True), ("b.zip", False)]),
        (["audit"], "path status", [("a.CSV", "ok"), ("b.zip", "no_footer")]),
        (["split", "{scratch}/pieces", "--rows=1"], "count(*)", [(2,)]),
        (
            ["reports", "--where", "report_subtype = 'U'"],
            "report_subtype n_files",
            [("U", 2)],
        ),
        (["chunks", "--max-rows=1", "--min-split-size=0"], "size(data)", [(1,)] * 6),
        (["report", "T", "U", "1"], "Y", [("3",), ("3",)]),
        (["sql", "SELECT sum(as_integer(X)) AS total FROM t_s_1"], "total", [(6,)]),
        (["convert", "{scratch}/tables"], "sum(n_rows)", [(6,)]),
        (["report", "T", "S", "--csv", "{scratch}/csv"], "count(X)", [(4,)]),
    ],
)
def test_command_writes_expected_output(
    spark, folder, tmp_path, command, columns, expected
):
    subcommand, *args = (arg.format(scratch=tmp_path) for arg in command)
    output_path = str(tmp_path / "result")
    assert (
        main([subcommand, "*", *args, "--base-path", folder, "--output", output_path])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path).selectExpr(*columns.split()), expected
    )


def test_load_ingests_new_files_and_skips_loaded_files(spark, folder, tmp_path):
    def run_load(output_name):
        command = ["load", "**", str(tmp_path / "table"), "--base-path", folder]
        assert main([*command, "--output", str(tmp_path / output_name)]) == 0
        return spark.read.parquet(str(tmp_path / output_name)).select(
            "path", "run_no", "n_rows"
        )

    first_run_rows = [("a.CSV", 1, 3), ("b.zip", 1, 3)]
    assert_rows_equal(run_load("first"), first_run_rows)
    assert_rows_equal(run_load("idle"), first_run_rows)
    write_files(tmp_path / "download", {"a.CSV": LINES[:3], "_late/.c.csv": LINES[:3]})
    assert_rows_equal(run_load("second"), [*first_run_rows, ("_late/.c.csv", 2, 1)])


def test_follow_ingests_each_file_exactly_once(spark, folder, tmp_path):
    def run_follow(output_name, *options):
        command = ["follow", folder, str(tmp_path / "table"), *options]
        assert main([*command, "--output", str(tmp_path / output_name)]) == 0
        return spark.read.parquet(str(tmp_path / output_name)).groupBy("path").count()

    assert_rows_equal(run_follow("none", "--pattern=*.txt"), [])
    assert_rows_equal(run_follow("archives", "--pattern=*.zip"), [("b.zip", 3)])
    write_files(tmp_path / "download", {"_late/.c.csv": LINES[:3]})
    assert_rows_equal(
        run_follow("all"), [("a.CSV", 3), ("b.zip", 3), ("_late/.c.csv", 1)]
    )


def test_run_prints_builtin_query_result(capsys):
    assert main(["run", "list_reports", get_data_folder("sf0.001")]) == 0
    assert "UNIT_SOLUTION" in capsys.readouterr().out


def test_missing_report_fails_with_error_message(folder, capsys):
    assert main(["report", folder, "T", "NONE", "1"]) == 1
    assert "found no section of report T/NONE/1" in capsys.readouterr().err
