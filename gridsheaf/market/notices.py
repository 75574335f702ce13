"""Market notice analysis: post-notice prices and threads of notice updates."""

from pyspark.sql import DataFrame

from gridsheaf.functions.market_time import plus_seconds, time_bucket
from gridsheaf.operators.graphs import find_roots
from gridsheaf.operators.groups import with_group_totals
from gridsheaf.plans.joins import prepare_for_skew_join
from gridsheaf.plans.projections import named

POST_NOTICE_SECONDS = 2 * 3600


def join_post_notice_prices(
    notices_df: DataFrame,
    types_df: DataFrame,
    prices_df: DataFrame,
    window_seconds: int = POST_NOTICE_SECONDS,
) -> DataFrame:
    """Enrich each notice with its type description and post-notice regional price statistics.

    The range join uses time buckets of ``window_seconds``. Each notice joins only to its own
    bucket and the next, rather than to its region's full price history.
    """
    notice_columns = ["noticeid", "effectivedate", "typeid", "regionid"]
    notice_bucket = time_bucket("effectivedate", window_seconds)
    bucketed_prices_df = prices_df.where("rrp IS NOT NULL").selectExpr(
        "regionid",
        f"{time_bucket('settlementdate', window_seconds)} AS bucket",
        "settlementdate",
        "rrp",
    )
    window_filter = (
        "FILTER (WHERE settlementdate > effectivedate"
        f" AND settlementdate <= {plus_seconds('effectivedate', window_seconds)})"
    )
    return (
        notices_df.selectExpr(
            *notice_columns,
            f"explode(array({notice_bucket}, {notice_bucket} + 1)) AS bucket",
        )
        .join(bucketed_prices_df, ["regionid", "bucket"], "left")
        .groupBy(*notice_columns)
        .agg(
            *named(
                n_prices=f"count(rrp) {window_filter}",
                max_rrp=f"max(rrp) {window_filter}",
            )
        )
        .join(
            prepare_for_skew_join(types_df.select("typeid", "description")),
            "typeid",
            "left",
        )
        .selectExpr(
            *notice_columns, "description AS type_description", "n_prices", "max_rrp"
        )
    )


def threads(notices_df: DataFrame) -> DataFrame:
    """Return each notice with the root of its update thread, its depth and the thread size.

    A notice is treated as an update only if the referenced notice exists and has a smaller id.
    """
    roots_df = find_roots(notices_df.select("noticeid", "refersto"))
    return with_group_totals(
        roots_df, ["root"], "node", thread_size=("sum", "1")
    ).selectExpr(
        "node AS noticeid",
        "root AS root_id",
        "CAST(depth AS INT) AS depth",
        "thread_size",
    )
