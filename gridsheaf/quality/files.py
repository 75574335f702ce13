"""Validation of files against the record grammar and their own footers."""

from pyspark.sql import DataFrame

from gridsheaf.functions import records
from gridsheaf.plans.projections import select_with_pushdown_barrier, named
from gridsheaf.sources.base import FileSource
from gridsheaf.sources.lines import LineSource, as_line_source

# File completeness status, derived from the columns of ``FileSource.files``.
COMPLETENESS_STATUS_EXPR = """CASE
    WHEN NOT has_header THEN 'no_header'
    WHEN NOT has_footer THEN 'no_footer'
    WHEN declared_lines IS NULL THEN 'bad_count'
    WHEN n_lines < declared_lines THEN 'short'
    WHEN n_lines > declared_lines THEN 'long'
    ELSE 'complete' END"""

# Fast path: nearly all rows start with their section's label and can be checked without splitting.
_ROW_PREFIX_EXPR = (
    "IF(get(section_label, 2) != '', concat_ws(',', 'D', section_label, ''), NULL)"
)
_VERDICT_EXPR = f"""CASE
    WHEN line_no > footer_line THEN 'after_footer'
    WHEN NOT {records.has_record_prefix("line")} THEN IF(trim(line) = '', 'blank', 'unknown_kind')
    WHEN NOT {records.has_balanced_quotes("line")} THEN 'open_quote'
    WHEN startswith(line, 'C') THEN 'header_or_footer'
    WHEN startswith(line, 'I') THEN 'section'
    WHEN NOT is_section THEN 'orphan'
    WHEN startswith(line, row_start) THEN 'row'
    WHEN {records.record_label(records.fields("line"))} = section_label THEN 'row'
    ELSE 'mislabelled' END"""


def classify_lines(source: LineSource, *columns: str) -> DataFrame:
    """Return every line with a ``verdict`` and the section-level SQL expressions ``columns``.

    Valid lines are ``header_or_footer``, ``section`` or ``row``. Invalid lines get the first
    match among ``after_footer``, ``blank``, ``unknown_kind``, ``open_quote``, ``orphan`` (a D
    record before any section) and ``mislabelled`` (one whose report differs from its section's).
    """
    context_cols = ["footer_line", "is_section", "section_label"]
    lines_df = source.lines_in_context(
        *context_cols, f"{_ROW_PREFIX_EXPR} AS row_start", *columns
    )
    return select_with_pushdown_barrier(lines_df, ["*"], verdict=_VERDICT_EXPR).drop(
        *context_cols, "row_start"
    )


def check_files(source: FileSource) -> DataFrame:
    """Return line counts by category and an ``ok`` flag per file, even if empty or corrupt."""
    source = source if isinstance(source, LineSource) else source.reusable()
    count_conditions = {
        "n_sections": "verdict = 'section'",
        "n_bad_versions": "verdict = 'section' AND report_version IS NULL",
        "n_data_rows": "verdict IN ('row', 'mislabelled')",
        "n_mislabelled": "verdict = 'mislabelled'",
        "n_orphans": "verdict = 'orphan'",
        "n_skipped": "verdict IN ('blank', 'unknown_kind', 'open_quote')",
        "n_after_footer": "verdict = 'after_footer'",
    }
    counts_df = (
        classify_lines(as_line_source(source), "report_version")
        .groupBy("path")
        .agg(
            *named(
                **{
                    name: f"count_if({condition})"
                    for name, condition in count_conditions.items()
                }
            )
        )
    )
    error_count_expr = (
        "n_bad_versions + n_mislabelled + n_orphans + n_skipped + n_after_footer"
    )
    return (
        source.files()
        .join(counts_df, "path", "left")
        .fillna(0, list(count_conditions))
        .selectExpr(
            "path",
            "n_lines",
            "has_header",
            "has_footer",
            "has_header AND publish_datetime IS NULL AS bad_publish_time",
            "declared_lines",
            *count_conditions,
        )
        .selectExpr(
            "*",
            f"{COMPLETENESS_STATUS_EXPR} = 'complete' AND NOT bad_publish_time AND {error_count_expr} = 0 AS ok",
        )
    )


def check_archives(source: FileSource) -> DataFrame:
    """Classify each archive as ``unreadable``, ``no_entry``, ``empty``, ``incomplete`` or ``ok``."""
    content_status_expr = (
        f"IF({COMPLETENESS_STATUS_EXPR} = 'complete', 'ok', 'incomplete')"
    )
    return (
        source.inspect()
        .where("is_zip")
        .selectExpr(
            "path",
            f"IF(status = 'read', {content_status_expr}, status) AS status",
            "n_entries",
            "n_lines",
            "declared_lines",
        )
    )


def audit_files(source: FileSource) -> DataFrame:
    """Return one row per file, regardless of name or state, to identify files to download again.

    The ``status`` is the first match among ``zero_bytes``, ``unreadable``, ``no_entry``,
    ``no_header``, ``no_footer`` and ``wrong_count``, or ``ok`` if none applies.
    """
    source = source.reusable()
    row_counts_df = (
        source.counted_sections().groupBy("path").agg(*named(n_rows="sum(n_rows)"))
    )
    status_expr = """CASE
        WHEN size_bytes = 0 THEN 'zero_bytes'
        WHEN status IN ('unreadable', 'no_entry') THEN status
        WHEN NOT has_header THEN 'no_header'
        WHEN NOT has_footer THEN 'no_footer'
        WHEN declared_lines = n_lines THEN 'ok'
        ELSE 'wrong_count' END"""
    metadata_cols = [
        "path",
        "is_zip",
        "size_bytes",
        "report_id",
        "declared_lines",
        "n_lines",
    ]
    return (
        source.inspect()
        .join(row_counts_df, "path", "left")
        .selectExpr(
            *metadata_cols, "coalesce(n_rows, 0) AS n_rows", f"{status_expr} AS status"
        )
    )
