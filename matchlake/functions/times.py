"""UTC date and time helpers that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    month,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400


def timestamp(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def epoch_seconds(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to fractional seconds since the Unix epoch."""
    return (ts - timestamp(datetime(1970, 1, 1))).cast("decimal(18,6)")


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_month(seconds: Column) -> Column:
    """Convert epoch seconds to the first day of their UTC month."""
    return trunc(utc_day(seconds), "month")


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)
