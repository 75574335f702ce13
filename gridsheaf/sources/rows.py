"""Source for stored data rows: one table for all reports, appended to by loads and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.functions.records import fields
from gridsheaf.plans.joins import materialize_lookup
from gridsheaf.sources.base import (
    REPORT_KEY,
    ROW_LOCATION,
    SECTION_LOCATION,
    Filter,
    ReportSource,
)

ROW_SCHEMA = (
    "path string, section_line bigint, line_no bigint, publish_datetime timestamp, "
    "report_type string, report_subtype string, report_version int, column_names string, "
    "datarow array<string>"
)
# Section metadata is denormalized onto each row so it can be read without the source file. Column
# names stay one string, as in the I record, because Parquet writes that much faster than an array.
ROW_METADATA_EXPRS = (
    "publish_datetime",
    *REPORT_KEY,
    "array_join(column_headers, ',') AS column_names",
)
_COLUMN_HEADERS = (
    f"IF(column_names = '', array(), {fields('column_names')}) AS column_headers"
)


class RowSource(ReportSource):
    """Reads reports from a ``ROW_SCHEMA`` table. Publish time is the only header field available."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    @property
    def spark(self) -> SparkSession:
        return self._rows.sparkSession

    def select_sections(self, filter_fn: Filter) -> RowSource:
        return RowSource(
            filter_fn(self._rows.selectExpr("*", _COLUMN_HEADERS)).drop(
                "column_headers"
            )
        )

    def sections(self) -> DataFrame:
        metadata_cols = [*SECTION_LOCATION, "publish_datetime", *REPORT_KEY]
        sections = self._rows.select(*metadata_cols, "column_names").distinct()
        return sections.selectExpr(*metadata_cols, _COLUMN_HEADERS)

    def rows(self, *columns: str) -> DataFrame:
        sections = materialize_lookup(
            self.sections().selectExpr(*SECTION_LOCATION, *columns)
        )
        return self._rows.select(*ROW_LOCATION, "datarow").join(
            sections, list(SECTION_LOCATION)
        )
