"""Size and time helpers. Timestamps are TIMESTAMP_NTZ; results ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def total(values: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def bytes_to_gib(size_bytes: Column) -> Column:
    """Convert bytes to GiB, rounded half-even to two places. Decimal math keeps ties exact."""
    return F.bround(size_bytes.cast("decimal(25,6)") / 1024**3, 2).cast("double")


def micros(timestamp: Column | str) -> Column:
    """Return the microseconds since the Unix epoch."""
    value = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    seconds = (value - F.expr(_EPOCH)).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to the UTC TIMESTAMP_NTZ that the tables use."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    fields = (extract(timestamp) for extract in (F.year, F.month, F.dayofmonth, F.hour))
    return F.make_timestamp_ntz(*fields, F.lit(0), F.lit(0))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp, as a date."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(timestamp), "month")
