"""Inventory of the reports, sections and rows in a download, counted without parsing rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridsheaf import globs
from gridsheaf.functions.values import string_literal
from gridsheaf.operators.ordered import top_n_per_key
from gridsheaf.plans.joins import materialize_lookup
from gridsheaf.plans.projections import named
from gridsheaf.sources.base import (
    REPORT_KEY,
    FileSource,
    ReportSource,
    split_lines,
    with_row_counts,
)


def summarize_reports(source: ReportSource) -> DataFrame:
    """Return ``n_files`` and ``n_sections`` for each report, including empty sections."""
    return (
        source.identified()
        .sections()
        .groupBy(*REPORT_KEY)
        .agg(*named(n_files="count(DISTINCT path)", n_sections="count(*)"))
    )


def get_numbered_rows(source: FileSource, *columns: str) -> DataFrame:
    """Return the data rows with ``row_no``, a 1-based row number per file that spans sections."""
    return split_lines(source.numbered_lines(*columns))


def preview(source: FileSource, n_rows: int = 10) -> DataFrame:
    """Return the first ``n_rows`` rows of each report by path and line, numbered in ``row_no``.

    These rows must be in the first ``n_rows`` files with data for the report, so only those files
    are sorted.
    """
    source = source.identified().reusable()
    join_keys = [*REPORT_KEY, "path"]
    non_empty_files_df = (
        source.counted_sections().where("n_rows > 0").select(*join_keys).distinct()
    )
    first_files_df = materialize_lookup(
        top_n_per_key(non_empty_files_df, REPORT_KEY, ["path"], n_rows, "file_no")
    )
    filtered_source = source.select_sections(
        lambda df: df.join(first_files_df, join_keys, "left_semi")
    )
    candidates_df = filtered_source.data_lines(*REPORT_KEY, "column_headers")
    return split_lines(
        top_n_per_key(candidates_df, REPORT_KEY, ["path", "line_no"], n_rows, "row_no")
    )


def match_files_by_filter(
    source: FileSource, filters: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return one row per filter and matching file, with the file's ``n_rows``, in a single pass.

    ``filters`` maps names, which are output in ``label_col``, to SQL conditions on the path, size
    and header values. Lines from files that match no filter are dropped at read time.
    """
    filtered_source = source.where(
        " OR ".join(f"({condition})" for condition in filters.values())
    )
    return with_row_counts(
        _explode_matching_conditions(source.files(), filters, label_col),
        filtered_source.data_lines(),
        "path",
    )


def match_files_by_pattern(source: FileSource, *patterns: str) -> DataFrame:
    """Return one row per glob ``pattern`` and matching ``path``. Other files are not opened."""
    conditions = {
        pattern: f"path RLIKE {string_literal(globs.to_regex(pattern))}"
        for pattern in patterns
    }
    matches_df = _explode_matching_conditions(source.paths(), conditions, "pattern")
    return with_row_counts(matches_df, source.matching(*patterns).data_lines(), "path")


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each non-empty partition, to check for data skew."""
    by_partition = df.groupBy(*named(partition_id="spark_partition_id()"))
    return by_partition.agg(*named(n_rows="count(*)")).orderBy("partition_id")


def _explode_matching_conditions(
    files_df: DataFrame, conditions: Mapping[str, str], label_col: str
) -> DataFrame:
    match_exprs = ", ".join(
        f"IF({condition}, {string_literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return files_df.selectExpr(
        f"explode(array_compact(array({match_exprs}))) AS {label_col}", "*"
    )
