"""Partition a source by report, for jobs that read each report separately.

A download can contain hundreds of reports. Filtering it once per report would scan it hundreds
of times, whereas writing one partition directory per report takes a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.plans.joins import (
    broadcast_if_small,
    fits_broadcast,
    estimate_size_bytes,
)
from gridsheaf.plans.scratch import checkpoint, write_partitioned_scratch_table
from gridsheaf.reports.flatten import ReportKey
from gridsheaf.sources.base import (
    SECTION_LOCATION,
    FileSource,
    Filter,
    ReportSource,
    split_lines,
)

_MAX_OPEN_FILES = 128
# Total write buffer budget across all open files in one task.
_BUFFER_BYTES = 128 << 20


def partition_by_report(
    source: FileSource, reports: Sequence[ReportKey]
) -> dict[ReportKey, ReportSource]:
    """Partition the given reports' data lines on disk in one pass and return a source for each."""
    if not reports:
        return {}
    when_clauses = (
        f"WHEN {report.is_section} THEN {index}" for index, report in enumerate(reports)
    )
    report_no_expr = f"CASE {' '.join(when_clauses)} END"
    source = source.where(f"{report_no_expr} IS NOT NULL")
    lines_df = _write_partitioned_lines(
        source.data_lines(f"{report_no_expr} AS report_no"), len(reports)
    )
    sections_df = checkpoint(
        source.sections().selectExpr("*", f"{report_no_expr} AS report_no")
    )
    section_bytes = estimate_size_bytes(sections_df)
    return {
        report: _StoredReport(
            lines_df.where(f"report_no = {index}").drop("report_no"),
            sections_df.where(f"report_no = {index}").drop("report_no"),
            section_bytes,
        )
        for index, report in enumerate(reports)
    }


def _write_partitioned_lines(lines_df: DataFrame, n_reports: int) -> DataFrame:
    """Write lines partitioned by ``report_no``, with one open file per report up to the limit."""
    n_open_files = min(n_reports, _MAX_OPEN_FILES)
    options = {"parquet.block.size": str(_BUFFER_BYTES // n_open_files)}
    return write_partitioned_scratch_table(
        lines_df, "reports", "report_no", n_open_files, **options
    )


class _StoredReport(ReportSource):
    """A source backed by section metadata and stored data lines already keyed by section."""

    def __init__(self, lines_df: DataFrame, sections_df: DataFrame, section_bytes: int):
        self._lines = lines_df
        self._sections = sections_df
        self._section_bytes = section_bytes

    @property
    def spark(self) -> SparkSession:
        return self._lines.sparkSession

    def select_sections(self, filter_fn: Filter) -> _StoredReport:
        return _StoredReport(
            self._lines, filter_fn(self._sections), self._section_bytes
        )

    def sections(self) -> DataFrame:
        return self._sections

    def rows(self, *columns: str) -> DataFrame:
        metadata_df = self._sections.selectExpr(*SECTION_LOCATION, *columns)
        can_broadcast_all = fits_broadcast(metadata_df, self._section_bytes)
        n_bytes = (
            self._section_bytes
            if can_broadcast_all
            else estimate_size_bytes(metadata_df)
        )
        # A hash join streams the lines; a sort-merge join would sort a whole section in one task.
        lookup_df = broadcast_if_small(metadata_df, n_bytes, "shuffle_hash")
        return split_lines(self._lines.join(lookup_df, list(SECTION_LOCATION)))
