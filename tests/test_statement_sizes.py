"""Tests that user SQL queries are partitioned based on input size. All files are synthetic."""

import pytest

from gridsheaf import Landing, query_files, query_reports
from gridsheaf.plans.partitioning import TASK_BYTES_SETTING
from tests.support.compare import assert_rows_equal
from tests.support.files import write_files, make_zip_archive
from tests.support.messy_market import write_landing
from tests.support.session import changed_settings
from tests.support.work import (
    SMALL_TASK_CONF,
    make_line_rows,
    make_unit_file,
    watched_work,
)

INTERVAL_COUNT_SQL = "SELECT DUID, count(DISTINCT SETTLEMENTDATE) FROM trading_unit_solution_2 GROUP BY DUID"


@pytest.mark.parametrize("kind", ["folder", "plain_files", "archives"])
def test_sql_aggregation_is_distributed_across_tasks(spark, tmp_path, kind):
    file_lines = make_unit_file(range(1000))
    with changed_settings(spark, SMALL_TASK_CONF), watched_work(spark) as metrics:
        if kind == "folder":
            result_df = query_files(
                spark, write_files(tmp_path, {"a.CSV": file_lines}), INTERVAL_COUNT_SQL
            )
        else:
            line_rows = make_line_rows("a.CSV", file_lines)
            archives = [("a.zip", make_zip_archive("a.zip", file_lines))]
            landing_dir = write_landing(
                tmp_path, {"report_lines": line_rows, "report_zips": archives}
            )
            result_df = query_reports(
                getattr(Landing(spark, landing_dir), kind)(), INTERVAL_COUNT_SQL
            )
        assert_rows_equal(result_df, [(f"U{n}", 48) for n in range(1000)])
    assert metrics.most_rows < 12_000


def test_auto_partitioned_query_inherits_conf_and_leaves_session_unchanged(
    spark, tmp_path
):
    statement = """
        SELECT DISTINCT as_number(TOTALCLEARED) AS mw, DUID AS unit, CAST(DUID AS INT) AS unit
        FROM trading_unit_solution_2 ORDER BY mw DESC
    """
    input_dir = write_files(tmp_path, {"a.CSV": make_unit_file(range(100))})
    conf = SMALL_TASK_CONF | {
        TASK_BYTES_SETTING: "100000",
        "spark.sql.ansi.enabled": "false",
    }
    with changed_settings(spark, conf):
        original_conf = spark.conf.getAll
        result_df = query_files(spark, input_dir, statement)
        assert result_df.sparkSession.conf.get("spark.sql.ansi.enabled") == "false"
        assert result_df.columns == ["mw", "unit", "unit"]
        assert result_df.collect() == [
            (float(n), f"U{n}", None) for n in reversed(range(100))
        ]
        assert spark.conf.getAll == original_conf
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'gridsheaf*'").collect()
