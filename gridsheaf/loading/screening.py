"""Validate and load raw rows, quarantining invalid input at line or file level."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from gridsheaf.functions.records import fields, record_payload
from gridsheaf.loading.tables import Table
from gridsheaf.plans.joins import materialize_lookup
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.quality.files import COMPLETENESS_STATUS_EXPR, classify_lines
from gridsheaf.sources.base import REPORT_KEY, FileSource, split_lines
from gridsheaf.sources.lines import LineSource, as_line_source
from gridsheaf.sources.rows import ROW_METADATA_EXPRS


class ValidationResult(NamedTuple):
    """The accepted and quarantined outputs of a validated load."""

    accepted: DataFrame
    set_aside: DataFrame


def validate_and_load_lines(source: FileSource, target: str) -> ValidationResult:
    """Write invalid lines to ``<target>/quarantine`` and valid rows to ``<target>/accepted``.

    A line's ``reason`` is its ``verdict`` from ``classify_lines``, or ``too_long`` for a row with
    more values than its section has columns. Short rows are valid because trailing empty fields
    may be omitted.
    """
    line_source = as_line_source(source)
    column_count_expr = "size(column_headers) AS n_names"
    lines_df = classify_lines(
        line_source, "section_line", *ROW_METADATA_EXPRS, column_count_expr
    )
    rows_df = split_lines(lines_df.where("verdict = 'row'").drop("verdict"))
    accepted_table = Table(source.spark, f"{target}/accepted")
    accepted_table.replace(rows_df.where("size(datarow) <= n_names").drop("n_names"))

    candidates_df = classify_lines(
        _files_with_unaccounted_lines(line_source, accepted_table.read()),
        column_count_expr,
    )
    has_extra_commas = (
        "octet_length(line) - octet_length(replace(line, ',')) > n_names + 3"
    )
    has_extra_fields = f"IF({has_extra_commas}, size({record_payload(fields('line'))}) > n_names, false)"
    invalid_df = candidates_df.where(
        f"IF(verdict = 'row', {has_extra_fields}, verdict NOT IN ('section', 'header_or_footer'))"
    ).selectExpr(
        "path", "line_no", "IF(verdict = 'row', 'too_long', verdict) AS reason", "line"
    )
    quarantine_table = Table(source.spark, f"{target}/quarantine")
    quarantine_table.replace(invalid_df)
    return ValidationResult(accepted_table.read(), quarantine_table.read())


def _files_with_unaccounted_lines(
    source: LineSource, accepted_df: DataFrame
) -> LineSource:
    """Return files with more lines than their accepted rows, sections, header and footer combined.

    Only these files can contain invalid lines, so the rest need not be joined and classified again.
    """
    counts_df = (
        source.files()
        .selectExpr("path", "n_lines - int(has_header) - int(has_footer) AS n")
        .union(
            source.index()
            .where("is_section AND NOT continued")
            .selectExpr("path", "-1L")
        )
        .union(accepted_df.selectExpr("path", "-1L"))
    )
    mismatched_df = counts_df.groupBy("path").agg(*named(n="sum(n)")).where("n != 0")
    return LineSource(
        source.lines(),
        checkpoint(source.index().join(mismatched_df, "path", "left_semi")),
    )


def validate_and_load_files(source: FileSource, target: str) -> ValidationResult:
    """Write rows from complete files to ``<target>/rows``; list other files in ``<target>/held``.

    A file is complete if it has a header, a footer and exactly the line count the footer declares.
    """
    status_df = source.files().selectExpr(
        "path", f"{COMPLETENESS_STATUS_EXPR} AS reason", "n_lines", "declared_lines"
    )
    quarantine_table = Table(source.spark, f"{target}/held")
    quarantine_table.replace(status_df.where("reason != 'complete'"))
    quarantined_paths_df = materialize_lookup(quarantine_table.read().select("path"))
    accepted_table = Table(source.spark, f"{target}/rows")
    valid_source = source.select_sections(
        lambda df: df.join(quarantined_paths_df, "path", "left_anti")
    )
    accepted_table.replace(valid_source.rows(*ROW_METADATA_EXPRS))
    return ValidationResult(accepted_table.read(), quarantine_table.read())


def summarise_validated_files(
    source: FileSource, result: ValidationResult
) -> DataFrame:
    """Count files and rows per report loaded or quarantined by :func:`validate_and_load_files`."""
    source = source.identified()
    quarantined_paths_df = materialize_lookup(
        result.set_aside.selectExpr("path", "true AS held")
    )
    file_counts_df = (
        source.sections()
        .select(*REPORT_KEY, "path")
        .distinct()
        .join(quarantined_paths_df, "path", "left")
        .groupBy(*REPORT_KEY)
        .agg(
            *named(n_files_loaded="count_if(held IS NULL)", n_files_held="count(held)")
        )
    )
    quarantined_source = source.select_sections(
        lambda df: df.join(quarantined_paths_df, "path", "left_semi")
    )
    quarantined_rows_df = quarantined_source.data_lines(*REPORT_KEY).selectExpr(
        *REPORT_KEY, "true AS held"
    )
    row_counts_df = (
        result.accepted.selectExpr(*REPORT_KEY, "false AS held")
        .unionByName(quarantined_rows_df)
        .groupBy(*REPORT_KEY)
        .agg(*named(n_rows_loaded="count_if(NOT held)", n_rows_held="count_if(held)"))
    )
    return file_counts_df.join(row_counts_df, list(REPORT_KEY), "left").fillna(
        0, ["n_rows_loaded", "n_rows_held"]
    )
