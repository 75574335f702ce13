"""Read any report as a table with column types defined by a data model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridsheaf.functions.values import CONVERSIONS, as_text
from gridsheaf.plans.projections import collect_at_most
from gridsheaf.reports.flatten import MOST_DISCOVERED_COLUMNS, find_report, flatten
from gridsheaf.sources.base import ReportSource


def get_typed_report(
    data: ReportSource | DataFrame,
    model_df: DataFrame,
    report_type: str,
    report_subtype: str,
    report_version: int | None = None,
    *,
    lineage: Sequence[str] = (),
    layout: Sequence[str] | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Like ``get_report``, but with typed columns. Invalid values become null; no row is dropped.

    Args:
        model_df: a table of ``report_type``, ``report_subtype``, ``column_name`` and
            ``value_type``. Columns are text unless listed as ``number``, ``integer`` or ``time``.
        layout: the columns to return. Defaults to all columns discovered in the files.
    """
    source, discovered_cols = find_report(
        data, report_type, report_subtype, report_version, missing_ok
    )
    names = discovered_cols if layout is None else layout
    matches_report = (model_df.report_type == report_type) & (
        model_df.report_subtype == report_subtype
    )
    types_df = model_df.where(matches_report).select("column_name", "value_type")
    types = dict(
        collect_at_most(types_df, MOST_DISCOVERED_COLUMNS, "columns in the data model")
    )

    raw_df = flatten(source, names, lineage)
    aliases = [f"value_{index}" for index in range(len(names))]
    cast_exprs = (
        CONVERSIONS.get(types.get(name), as_text)(alias)
        for name, alias in zip(names, aliases)
    )
    return (
        raw_df.toDF(*lineage, *aliases)
        .selectExpr(*lineage, *cast_exprs)
        .toDF(*raw_df.columns)
    )
