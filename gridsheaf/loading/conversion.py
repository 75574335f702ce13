"""Convert reports to formats other tools can read: per-report tables, a chunk table or CSV."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gridsheaf import globs
from gridsheaf.functions.values import as_text, string_literal
from gridsheaf.loading.tables import Table
from gridsheaf.plans.concurrency import run_concurrently
from gridsheaf.plans.projections import create_local_df, named
from gridsheaf.plans.scratch import WIDE_ROW_OPTIONS
from gridsheaf.reports.flatten import (
    ReportKey,
    discover_reports,
    disambiguate_column_names,
    flatten,
)
from gridsheaf.reports.sorting import partition_by_report
from gridsheaf.sources.base import REPORT_KEY, FileSource
from gridsheaf.sources.chunks import ChunkLimits, to_chunks, with_chunk_ids

LINEAGE_COLUMNS = ("source_path", "source_line_no")

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_VOLUME_SCHEMA = (
    "report_type string, report_subtype string, report_version int, path string, "
    "n_values int, n_chars int"
)


def convert_reports(source: FileSource, target: str) -> dict[ReportKey, DataFrame]:
    """Write each report to a table at ``<target>/TYPE_SUBTYPE_VERSION`` and return the tables.

    Each table contains ``LINEAGE_COLUMNS`` followed by the report's raw string columns.
    Rerunning overwrites it.
    """
    source = source.identified().reusable()
    reports = discover_reports(source)
    partitions = partition_by_report(source, list(reports))

    def write_report(report: ReportKey, name: str) -> DataFrame:
        columns = reports[report]
        flat_df = flatten(partitions[report], columns, ["path", "line_no"])
        table = Table(source.spark, f"{target}/{name}")
        table.replace(
            flat_df.toDF(
                *LINEAGE_COLUMNS, *disambiguate_column_names(columns, LINEAGE_COLUMNS)
            )
        )
        return table.read()

    table_names = disambiguate_column_names(
        [_safe_folder_name(report) for report in reports]
    )
    jobs = [
        partial(write_report, report, name)
        for report, name in zip(reports, table_names)
    ]
    return dict(zip(reports, run_concurrently(source.spark, jobs)))


def _safe_folder_name(report: ReportKey) -> str:
    """Escape the report name, which comes from input data, for use as a single path segment."""
    return "".join(
        (
            char
            if char.isascii() and (char.isalnum() or char == "_" and index)
            else f"-{ord(char):x}-"
        )
        for index, char in enumerate(report.name)
    )


def summarise_converted_tables(
    spark: SparkSession, tables: dict[ReportKey, DataFrame]
) -> DataFrame:
    """Count rows, non-null values and characters per converted table and source file."""

    def compute_row_metrics(report: ReportKey, df: DataFrame) -> DataFrame:
        value_columns = [
            f"value_{index}" for index in range(len(df.columns) - len(LINEAGE_COLUMNS))
        ]
        values_expr = f"CAST(array({', '.join(value_columns)}) AS ARRAY<STRING>)"
        return df.toDF("path", "line_no", *value_columns).selectExpr(
            string_literal(report.report_type),
            string_literal(report.report_subtype),
            str(report.report_version),
            "path",
            f"size(array_compact({values_expr}))",
            f"length(array_join({values_expr}, ''))",
        )

    report_metrics = [compute_row_metrics(report, df) for report, df in tables.items()]
    metrics_df = reduce(
        DataFrame.union, report_metrics, create_local_df(spark, [], _VOLUME_SCHEMA)
    )
    return metrics_df.groupBy(*REPORT_KEY, "path").agg(
        *named(n_rows="count(*)", n_values="sum(n_values)", n_chars="sum(n_chars)")
    )


def store_chunks(
    source: FileSource, table: Table, limits: ChunkLimits = ChunkLimits()
) -> None:
    """Overwrite a table with the source's chunks, adding ``chunk_id`` and ``n_rows``."""
    chunks_df = with_chunk_ids(to_chunks(source, limits, numbered=True), source.paths())
    table.replace(
        chunks_df.selectExpr("*", "bigint(size(data)) AS n_rows"), **WIDE_ROW_OPTIONS
    )


def summarise_stored_chunks(chunks_df: DataFrame) -> DataFrame:
    """Count files, chunks and rows per report in a table written by :func:`store_chunks`."""
    return chunks_df.groupBy(*REPORT_KEY).agg(
        *named(
            n_files="count(DISTINCT original_filename)",
            n_chunks="count(*)",
            n_rows="sum(n_rows)",
            max_chunk_rows="max(n_rows)",
        )
    )


def export_csv(report_df: DataFrame, target: str) -> DataFrame:
    """Write a report's values as plain text to CSV files in a new folder, and read them back."""
    columns = report_df.columns
    value_columns = [f"value_{index}" for index in range(len(columns))]
    text_df = (
        report_df.toDF(*value_columns)
        .selectExpr(*map(as_text, value_columns))
        .toDF(*columns)
    )
    # With a single column, an unquoted null would be a blank line, which readers skip.
    text_df.write.options(**CSV_OPTIONS, quoteAll=len(columns) == 1).csv(target)
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = report_df.sparkSession.read.schema(schema).options(
        **CSV_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(globs.escape(target))
