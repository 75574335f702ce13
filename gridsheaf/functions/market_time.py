"""Market calendar expressions for half-hour intervals, identified by their end timestamp in UTC.

Dates are derived from epoch seconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime

INTERVAL_SECONDS = 1800
INTERVALS_PER_DAY = 48
DAY_SECONDS = INTERVAL_SECONDS * INTERVALS_PER_DAY
WEEK_SECONDS = 7 * DAY_SECONDS


def time_literal(time: datetime) -> str:
    """Format a datetime as a SQL timestamp literal. Naive datetimes are treated as UTC."""
    utc_time = time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)
    return f"TIMESTAMP '{utc_time.isoformat()}'"


def time_bucket(time: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return f"floor(unix_seconds({time}) / {bucket_seconds})"


def plus_seconds(time: str, seconds: int | str) -> str:
    """Add ``seconds`` to a timestamp."""
    return f"timestamp_micros(unix_micros({time}) + ({seconds}) * 1000000L)"


def utc_date(time: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({time_bucket(time, DAY_SECONDS)} AS INT))"


def trading_day(interval_end: str = "settlementdate") -> str:
    """Return an interval's trading day. Intervals ending at midnight belong to the previous day."""
    return utc_date(plus_seconds(interval_end, -INTERVAL_SECONDS))


def slot_of_day(time: str) -> str:
    """Return the half-hour slot of the day (0 to 47) containing a timestamp."""
    return (
        f"CAST(pmod({time_bucket(time, INTERVAL_SECONDS)}, {INTERVALS_PER_DAY}) AS INT)"
    )


def is_weekend(interval_end: str = "settlementdate") -> str:
    """Check whether an interval's trading day is a Saturday or a Sunday."""
    return f"(weekday({trading_day(interval_end)}) >= 5)"
