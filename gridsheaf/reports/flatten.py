"""Flatten a report's sections into one table, with column names taken from the section headers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridsheaf.functions.records import column_index
from gridsheaf.functions.values import string_literal
from gridsheaf.plans.projections import collect_at_most, named
from gridsheaf.sources.base import REPORT_KEY, ROW_LOCATION, ReportSource
from gridsheaf.sources.chunks import as_source

_log = logging.getLogger(__name__)

# Column names are collected to the driver to build schemas. A count far above this limit
# indicates corrupt input.
MOST_DISCOVERED_COLUMNS = 500_000


class ReportKey(NamedTuple):
    """The type, subtype and version that identify a report."""

    report_type: str
    report_subtype: str
    report_version: int

    @property
    def name(self) -> str:
        """``TYPE_SUBTYPE_VERSION``, the name of the report's view or table."""
        return "_".join(map(str, self))

    @property
    def is_section(self) -> str:
        """A SQL predicate on section columns that matches this report's sections."""
        return (
            f"(report_type = {string_literal(self.report_type)}"
            f" AND report_subtype = {string_literal(self.report_subtype)}"
            f" AND report_version = {self.report_version:d})"
        )


class ReportNotFound(LookupError):
    """Raised when the source has no section of the requested report."""


def get_report(
    data: ReportSource | DataFrame,
    report_type: str,
    report_subtype: str,
    report_version: int | None = None,
    *,
    lineage: Sequence[str] = (),
    missing_ok: bool = False,
) -> DataFrame:
    """Read a report's data rows as raw strings from a source or a DataFrame of chunk rows.

    The result has the union of the columns in the report's sections. Values are resolved by name
    within each section, so sections may reorder, add or omit columns.

    Args:
        report_version: Version to read. None unions all versions, including non-numeric ones.
        lineage: Section columns, or ``line_no``, to prepend to the report's own columns.
        missing_ok: If the report is missing, log a warning and return no rows instead of raising.
    """
    source, names = find_report(
        data, report_type, report_subtype, report_version, missing_ok
    )
    return flatten(source, names, lineage)


def find_report(
    data: ReportSource | DataFrame,
    report_type: str,
    report_subtype: str,
    report_version: int | None,
    missing_ok: bool,
) -> tuple[ReportSource, list[str]]:
    """Return a source filtered to one report, and its column names. See :func:`get_report`."""
    filters = {"report_type": report_type, "report_subtype": report_subtype}
    if report_version is not None:
        filters["report_version"] = report_version
    source = as_source(data).having(**filters).reusable()
    columns_by_version = discover_reports(source)
    if not columns_by_version:
        message = f"found no section of report {'/'.join(map(str, filters.values()))}"
        if not missing_ok:
            raise ReportNotFound(message)
        _log.warning(message)
    names = dict.fromkeys(
        name for columns in columns_by_version.values() for name in columns
    )
    return source, list(names)


def discover_reports(source: ReportSource) -> dict[ReportKey, list[str]]:
    """Return each report's distinct column names, ordered by average header position."""
    columns_df = (
        source.sections()
        .selectExpr(*REPORT_KEY, "posexplode_outer(column_headers) AS (position, name)")
        .groupBy(*REPORT_KEY, "name")
        .agg(*named(position="avg(position)"))
        .orderBy(*REPORT_KEY, "position", "name")
    )
    columns_by_report: dict[ReportKey, list[str]] = {}
    for *key, name, _ in collect_at_most(
        columns_df, MOST_DISCOVERED_COLUMNS, "report columns"
    ):
        columns = columns_by_report.setdefault(ReportKey(*key), [])
        if name is not None:
            columns.append(name)
    return columns_by_report


def flatten(
    source: ReportSource, names: Sequence[str], lineage: Sequence[str] = ()
) -> DataFrame:
    """Select the raw values of the named columns, with null where a section or row lacks them."""
    section_cols = [column for column in lineage if column not in ROW_LOCATION]
    rows_df, value_exprs = resolve_columns_by_name(source, names, *section_cols)
    return rows_df.selectExpr(*lineage, *value_exprs).toDF(
        *lineage, *disambiguate_column_names(names, lineage)
    )


def resolve_columns_by_name(
    source: ReportSource, names: Sequence[str], *columns: str
) -> tuple[DataFrame, list[str]]:
    """Return the source's rows and a SQL expression for the raw value of each named column.

    Names are resolved to positions once per section, so each row only needs index lookups.
    """
    names_expr = (
        f"CAST(array({', '.join(map(string_literal, names))}) AS ARRAY<STRING>)"
    )
    positions_expr = (
        f"transform({names_expr}, name -> {column_index('name')}) AS _positions"
    )
    value_exprs = [
        f"get(datarow, get(_positions, {index}))" for index in range(len(names))
    ]
    return source.rows(*columns, positions_expr), value_exprs


def disambiguate_column_names(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to column names that collide with each other or with ``reserved``.

    Spark is case-insensitive. Among colliding names, the first in code point order is left
    unchanged unless it is reserved.
    """
    seen_names = {name.lower() for name in reserved}
    used_names = seen_names | {name.lower() for name in names}
    unique_names = list(names)
    for name, index in sorted(zip(names, count())):
        if name.lower() in seen_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            unique_names[index] = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        seen_names.add(name.lower())
        used_names.add(unique_names[index].lower())
    return unique_names


def conform_to_layout(report_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select a fixed list of columns from a report, filling missing columns with nulls."""
    existing_cols = set(report_df.columns)
    return report_df.selectExpr(
        *(
            (
                f"`{name}`"
                if name in existing_cols
                else f"CAST(NULL AS STRING) AS `{name}`"
            )
            for name in names
        )
    )
