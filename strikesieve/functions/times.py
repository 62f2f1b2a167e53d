"""Time arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from strikesieve.functions.text import ColumnOrName, date_text


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system's local time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def is_in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls in the inclusive date range, using a filter that allows predicate pushdown."""
    start, end = (
        timestamp_ntz_literal(datetime.combine(day, time.min))
        for day in (start_date, end_date + timedelta(days=1))
    )
    value = F.col(timestamp_col)
    return (value >= start) & (value < end)


def _interval_since_epoch_sql(timestamp_col: str) -> str:
    return f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01')"


def time_bucket(timestamp_col: str, seconds: int) -> Column:
    """Return the index of the fixed-width bucket, `seconds` long, that contains the timestamp."""
    return F.expr(
        f"floor(bigint({_interval_since_epoch_sql(timestamp_col)}) / {seconds})"
    )


def ntz_to_utc_timestamp(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to TIMESTAMP, interpreting it as UTC."""
    return F.expr(
        f"timestamp_seconds(CAST({_interval_since_epoch_sql(timestamp_col)} AS DECIMAL(18, 6)))"
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * 86400)


def expiry_to_utc(text: ColumnOrName) -> Column:
    """Parse a date string as a timestamp at midnight UTC."""
    return utc_midnight(date_text(text))


def freshness_cutoff(as_of: Column) -> Column:
    """Return the timestamp before which cached fundamentals are stale for a run at `as_of`."""
    return as_of - F.expr("INTERVAL 24 HOURS")


def oldest_fresh_date(as_of: Column) -> Column:
    """Return the first date starting at or after the cutoff: the run date, unless the run is exactly at midnight."""
    return F.date_add(
        F.to_date(freshness_cutoff(as_of) - F.expr("INTERVAL 1 MICROSECOND")), 1
    )
