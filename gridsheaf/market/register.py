"""Unit registration history: point-in-time ownership lookups and portfolio grouping."""

from pyspark.sql import DataFrame

from gridsheaf.operators.graphs import connected_components
from gridsheaf.operators.groups import with_group_totals
from gridsheaf.operators.periods import with_effective_period
from gridsheaf.reports.model import REGISTRATION, UNIT_SOLUTION, current_rows
from gridsheaf.sources.base import ReportSource

REGISTRATION_DETAILS = (
    "regionid",
    "stationid",
    "participantid",
    "dispatchtype",
    "transmissionlossfactor",
)


def read_registrations(source: ReportSource) -> DataFrame:
    """Read the current periods for each ``duid``, with ``start_date``, ``end_date`` and details."""
    periods_df = current_rows(source, REGISTRATION, "end_date", *REGISTRATION_DETAILS)
    return periods_df.selectExpr(
        "duid", "start_date", "end_date", *REGISTRATION_DETAILS
    )


def with_registration(
    df: DataFrame, periods_df: DataFrame, interval_end_col: str
) -> DataFrame:
    """Add the effective registration for each row's unit and interval, or nulls if none matches."""
    return with_effective_period(
        df, periods_df, "duid", interval_end_col, "start_date", "end_date"
    )


def get_output_with_registration(source: ReportSource) -> DataFrame:
    """Return the current ``totalcleared`` per unit and interval with its effective registration."""
    output_df = current_rows(source, UNIT_SOLUTION, "totalcleared")
    output_df = output_df.selectExpr("duid", "settlementdate", "totalcleared")
    return with_registration(output_df, read_registrations(source), "settlementdate")


def group_units_into_portfolios(periods_df: DataFrame) -> DataFrame:
    """Group units that are transitively connected by ever having shared a station or an owner.

    Edges connect units to their stations and owners rather than to each other, so the edge count
    is linear, not quadratic, in an owner's units. The first character of a node ID encodes its
    type. Units sort first, so a component's minimum node is always its minimum unit.
    """
    neighbours_expr = (
        "array_compact(array('1' || duid, '2' || stationid, '3' || participantid))"
    )
    components_df = connected_components(
        periods_df.selectExpr("'1' || duid", f"explode({neighbours_expr})")
    )
    with_counts_df = with_group_totals(
        components_df,
        ["component"],
        "node",
        n_units=("sum", "int(startswith(node, '1'))"),
        n_participants=("sum", "int(startswith(node, '3'))"),
    )
    return with_counts_df.where("startswith(node, '1')").selectExpr(
        "substring(node, 2) AS duid",
        "substring(component, 2) AS group_id",
        "n_units",
        "n_participants",
    )
