"""Query report files with SQL through one temporary view per report."""

import logging
from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.functions.values import CONVERSIONS, identifier
from gridsheaf.plans.concurrency import run_concurrently
from gridsheaf.plans.partitioning import with_sized_shuffles
from gridsheaf.reports.flatten import ReportKey, discover_reports, flatten
from gridsheaf.sources.base import ReportSource
from gridsheaf.sources.chunks import as_source
from gridsheaf.sources.files import ReaderOptions, open_files

_log = logging.getLogger(__name__)

# Memory footprint of rows in a hash table or sort, as a multiple of their raw text size.
_MEMORY_FACTOR = 2


class ReportView(NamedTuple):
    """A registered view and the report it exposes."""

    report: ReportKey
    name: str
    columns: list[str]


def register_reports(data: ReportSource | DataFrame) -> list[ReportView]:
    """Create or replace a view ``TYPE_SUBTYPE_VERSION`` of raw strings for every report found.

    Files are indexed and decompressed once for all views. Querying a view parses only the rows
    of its own report. If names collide (ignoring case), the first report by type and subtype
    keeps its name. The rest get suffixes ``_dup2``, ``_dup3`` and so on, and a warning is logged.
    """
    source = as_source(data).identified().reusable()
    columns_by_report = discover_reports(source)
    views, name_counts = [], Counter()
    for report in sorted(columns_by_report):
        name_counts[report.name.lower()] += 1
        suffix = (
            f"_dup{count}" if (count := name_counts[report.name.lower()]) > 1 else ""
        )
        views.append(
            ReportView(report, report.name + suffix, columns_by_report[report])
        )

    def register_view(view: ReportView) -> None:
        if view.name != view.report.name:
            _log.warning(
                "the name of %s is taken; its view is %s", view.report, view.name
            )
        report_df = flatten(source.where(view.report.is_section), view.columns)
        report_df.createOrReplaceTempView(identifier(view.name))

    run_concurrently(source.spark, [partial(register_view, view) for view in views])
    return views


def register_typing_functions(spark: SparkSession) -> None:
    """Register ``as_text``, ``as_number``, ``as_integer`` and ``as_time`` as SQL functions."""
    for value_type, convert in CONVERSIONS.items():
        signature = f"as_{value_type}(raw STRING)"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {convert('raw')}"
        )


def query_reports(data: ReportSource | DataFrame, statement: str) -> DataFrame:
    """Register the report views and type conversion functions, then run a SQL statement.

    Temporary views from earlier calls remain registered until they are replaced or dropped.
    Shuffle partitions for the statement's aggregations, joins and sorts scale with the input size.
    """
    source = as_source(data)
    register_reports(source)
    register_typing_functions(source.spark)
    return with_sized_shuffles(
        source.spark.sql(statement), _MEMORY_FACTOR * source.text_bytes()
    )


def query_files(
    spark: SparkSession, path: str, statement: str, **options: str | int
) -> DataFrame:
    """Read the files at a path or glob, register their reports, and run a SQL statement.

    Accepts the same ``options`` as ``read_chunks``. Views parse lines directly into rows, so the
    two chunk limits are validated but do not affect the result.
    """
    reader_options = ReaderOptions.parse({**options, "fileName": path})
    return query_reports(
        open_files(spark, reader_options.file_name, reader_options.base_path), statement
    )
