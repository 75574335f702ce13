"""The typed unit output table: initial load, upserts of revised rows, and backfills.

The table is partitioned by trading day, and updates rewrite only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.functions.market_time import trading_day
from gridsheaf.loading.tables import Table
from gridsheaf.plans.concurrency import run_concurrently
from gridsheaf.plans.scratch import write_scratch_table
from gridsheaf.reports.model import (
    UNIT_SOLUTION,
    current_rows,
    get_latest_revisions,
    read_typed_rows,
)
from gridsheaf.sources.base import ReportSource

KEY_COLUMNS = ("duid", "settlementdate")
VALUE_COLUMNS = ("initialmw", "totalcleared", "availability", "lastchanged")


class UnitOutputTable:
    """A unit output table with one row per unit and interval.

    In addition to ``KEY_COLUMNS``, ``VALUE_COLUMNS`` and ``trading_day``, each row records its
    ``source_path`` and the ``action`` applied by the last write to its partition: ``inserted``,
    ``updated`` or ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = Table(spark, path, partition_by="trading_day")

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self.table.read()

    def adopt(self, df: DataFrame) -> None:
        """Initialise the table with a copy of typed rows that were loaded elsewhere."""
        self.table.replace(_to_table_schema(df, "CAST(NULL AS STRING)", "kept"))

    def load(self, source: ReportSource, quarantine_table: Table) -> None:
        """Overwrite the table with the source's latest rows, quarantining rows with null keys."""
        typed_df = write_scratch_table(
            read_typed_rows(source, UNIT_SOLUTION, *VALUE_COLUMNS).selectExpr(
                "* EXCEPT (datarow)",
                f"IF({UNIT_SOLUTION.has_key}, NULL, datarow) AS datarow",
            ),
            "typed",
        )
        latest_df = get_latest_revisions(
            typed_df.where(UNIT_SOLUTION.has_key), UNIT_SOLUTION
        )
        rejected_df = typed_df.where(f"NOT ({UNIT_SOLUTION.has_key})").selectExpr(
            "path",
            "line_no",
            "IF(duid IS NULL, 'no_duid', 'no_settlementdate') AS reason",
            "datarow",
        )
        run_concurrently(
            self._spark,
            [
                lambda: self.table.replace(_to_table_schema(latest_df)),
                lambda: quarantine_table.replace(rejected_df),
            ],
        )

    def upsert(self, source: ReportSource) -> None:
        """Upsert the source's latest rows, updating a row only if ``lastchanged`` is newer."""
        self.table.merge(
            _to_table_schema(current_rows(source, UNIT_SOLUTION, *VALUE_COLUMNS)),
            _merge_latest,
        )

    def backfill(self, source: ReportSource) -> None:
        """Overwrite each trading day present in the source, even if the stored rows are newer."""
        self.table.replace_partitions(
            _to_table_schema(current_rows(source, UNIT_SOLUTION, *VALUE_COLUMNS))
        )


def _to_table_schema(
    df: DataFrame, source_path_expr: str = "path", action: str = "inserted"
) -> DataFrame:
    return df.selectExpr(
        *KEY_COLUMNS,
        *VALUE_COLUMNS,
        f"{source_path_expr} AS source_path",
        f"'{action}' AS action",
        f"{trading_day()} AS trading_day",
    )


def _merge_latest(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    if stored is None:
        return incoming
    payload_expr = f"struct({', '.join(VALUE_COLUMNS)}, source_path)"
    action_expr = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN coalesce(new.lastchanged > old.lastchanged, new.lastchanged IS NOT NULL) THEN 'updated'
        ELSE 'kept' END"""
    return (
        stored.selectExpr(*KEY_COLUMNS, f"{payload_expr} AS old")
        .join(
            incoming.selectExpr(*KEY_COLUMNS, f"{payload_expr} AS new"),
            list(KEY_COLUMNS),
            "full",
        )
        .selectExpr("*", f"{action_expr} AS action")
        .selectExpr(*KEY_COLUMNS, "IF(action = 'kept', old, new) AS winner", "action")
        .selectExpr(
            *KEY_COLUMNS, "winner.*", "action", f"{trading_day()} AS trading_day"
        )
    )
