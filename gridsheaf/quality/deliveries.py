"""Delivery checks for duplicate, late, unannounced and missing files."""

from pyspark.sql import DataFrame

from gridsheaf.functions.market_time import utc_date
from gridsheaf.operators.groups import with_group_totals
from gridsheaf.operators.ordered import exact_median, with_rank
from gridsheaf.plans.joins import materialize_lookup
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.sources.base import FileSource, is_archive

LATE_AFTER_SECONDS = 3600
# The feed name is the top-level directory of the file path.
FEED = "substring_index(path, '/', 1)"


def find_duplicate_files(source: FileSource) -> DataFrame:
    """Find files, plain or zipped, that have the same lines in the same order as another file.

    Files are never compared pairwise or collected onto one node. A first pass rules out most files
    by summing line hashes, which is order-independent and so shuffles no lines. The remaining
    candidates get a 240-bit digest: the sum of SHA-256 over each line and its rank in the file.
    """
    lines_df = source.lines()
    checksums_df = lines_df.groupBy("path").agg(
        *named(n_lines="count(*)", digest=_decimal_sum_expr("xxhash64(line)"))
    )
    candidates_df = materialize_lookup(
        _filter_duplicate_digests(checksums_df).select("path")
    )

    hash_words = [
        f"conv(substring(sha, {1 + 15 * index}, 15), 16, 10)" for index in range(4)
    ]
    digests_df = (
        with_rank(
            source.only_files(candidates_df).lines(), ["path"], "line_no", "row_no"
        )
        .selectExpr("path", "sha2(row_no || ':' || line, 256) AS sha")
        .groupBy("path")
        .agg(
            *named(
                n_lines="count(*)",
                digest=f"array({', '.join(map(_decimal_sum_expr, hash_words))})",
            )
        )
    )
    return _filter_duplicate_digests(digests_df).selectExpr(
        "path", f"{is_archive('path')} AS is_zip", "n_lines", "n_copies", "first_path"
    )


def _decimal_sum_expr(word: str) -> str:
    return f"sum(CAST({word} AS DECIMAL(28, 0)))"


def _filter_duplicate_digests(digests_df: DataFrame) -> DataFrame:
    aggregates = {"n_copies": ("sum", "1"), "first_path": ("min", "path")}
    totals_df = with_group_totals(
        checkpoint(digests_df), ["n_lines", "digest"], "path", **aggregates
    )
    return totals_df.where("n_copies > 1")


def get_first_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Return the earliest known ``arrived_at`` for each announced ``path``."""
    return arrivals_df.groupBy("path").agg(*named(arrived_at="min(arrived_at)"))


def find_arrival_discrepancies(source: FileSource, arrivals_df: DataFrame) -> DataFrame:
    """Return paths whose ``finding`` is ``not_landed``, ``unannounced`` or ``announced_again``."""
    announced_df = arrivals_df.groupBy("path").agg(
        *named(n="count(DISTINCT arrival_id)", first_arrival="min(arrived_at)")
    )
    finding_expr = """CASE
        WHEN has_landed IS NULL THEN 'not_landed'
        WHEN n IS NULL THEN 'unannounced'
        WHEN n > 1 THEN 'announced_again' END"""
    return (
        source.paths()
        .selectExpr("path", "true AS has_landed")
        .join(announced_df, "path", "full")
        .selectExpr(
            "path",
            f"{finding_expr} AS finding",
            "coalesce(n, 0) AS n_notices",
            "first_arrival",
        )
        .where("finding IS NOT NULL")
    )


def compute_delivery_lag(
    source: FileSource,
    arrivals_df: DataFrame,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Summarize the lag from publication to arrival, in seconds, per feed and publication day."""
    group_keys = ["report_id", "publish_day"]
    lags_df = checkpoint(
        source.files()
        .where("report_id IS NOT NULL AND publish_datetime IS NOT NULL")
        .join(get_first_arrivals(arrivals_df), "path", "left")
        .selectExpr(
            "report_id",
            f"{utc_date('publish_datetime')} AS publish_day",
            "(unix_micros(arrived_at) - unix_micros(publish_datetime)) / 1e6 AS lag_s",
        )
    )
    return (
        lags_df.groupBy(*group_keys)
        .agg(
            *named(
                n_files="count(*)",
                n_unannounced="count_if(lag_s IS NULL)",
                n_late=f"count_if(lag_s > {late_after_seconds:d})",
                max_lag_s="max(lag_s)",
            )
        )
        .join(
            exact_median(lags_df, group_keys, "lag_s", bucket="floor(lag_s / 10)"),
            group_keys,
            "left",
        )
        .selectExpr(
            "* EXCEPT (median, max_lag_s)", "median AS median_lag_s", "max_lag_s"
        )
    )
