"""Build the unit registration history by merging repeated registration snapshots."""

from pyspark.sql import DataFrame

from gridsheaf.functions.market_time import DAY_SECONDS, time_bucket
from gridsheaf.loading.tables import Table
from gridsheaf.market.register import REGISTRATION_DETAILS
from gridsheaf.operators.ordered import with_next
from gridsheaf.reports.model import REGISTRATION, get_latest_revisions, read_revisions
from gridsheaf.sources.base import ReportSource

_LINK_TYPE_SQL = """CASE
    WHEN next IS NULL THEN 'last'
    WHEN end_date < next.start_date THEN 'gap'
    WHEN end_date = next.start_date THEN 'joined'
    ELSE 'overlap' END"""


def merge_snapshots(source: ReportSource, history: Table) -> None:
    """Merge the source's registration snapshots into a new or existing history table.

    Each period retains its published dates and revision ordering columns, so the merge is
    idempotent and independent of snapshot order.
    """
    periods_df = read_revisions(source, REGISTRATION, "end_date", *REGISTRATION_DETAILS)
    if history.exists():
        periods_df = periods_df.unionByName(history.read().select(*periods_df.columns))
    history.replace(close_periods(get_latest_revisions(periods_df, REGISTRATION)))


def close_periods(registrations_df: DataFrame) -> DataFrame:
    """Cap each period's end at the start of the unit's next period, and classify the boundary.

    Adds ``valid_from``, ``valid_to`` and ``link``: ``gap``, ``joined``, ``overlap`` or ``last``.
    """
    month_bucket = time_bucket("start_date", 30 * DAY_SECONDS)
    return with_next(
        registrations_df, ["duid"], ["start_date"], month_bucket, ["start_date"]
    ).selectExpr(
        "* EXCEPT (next)",
        "start_date AS valid_from",
        "least(end_date, next.start_date) AS valid_to",
        f"{_LINK_TYPE_SQL} AS link",
    )
