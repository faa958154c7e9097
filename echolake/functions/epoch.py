"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Inclusive bounds of the supported range, years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_UNIX_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds are in range. Some probes send milliseconds or invalid values."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return the number of whole periods since the Unix epoch, negative for earlier times."""
    return F.floor(seconds / period_seconds)


def to_timestamp(seconds: Column) -> Column:
    """Convert in-range epoch seconds to a TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds, F.expr(_UNIX_EPOCH_SQL))


def as_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr(_UNIX_EPOCH_SQL)
    )


def to_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, rounding down."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + F.hour(timestamp) * SECONDS_PER_HOUR
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def hour_start(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return to_timestamp(epoch_hour * SECONDS_PER_HOUR)


def format_epoch_day(epoch_day: Column) -> Column:
    """Format days since the Unix epoch as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(epoch_day.cast("int")).cast("string")


def format_date(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd``, or return null if out of range."""
    return F.when(
        is_valid_epoch(seconds),
        format_epoch_day(period_number(seconds, SECONDS_PER_DAY)),
    )


def format_hour(seconds: Column) -> Column:
    """Format epoch seconds as sortable ``yyyy-MM-ddTHH``, or return null if out of range."""
    return F.concat(
        format_date(seconds), F.lit("T"), F.lpad(hour_of_day(seconds), 2, "0")
    )


def hour_of_day(seconds: Column) -> Column:
    """Extract the hour (0 to 23) from epoch seconds, or return null if out of range."""
    return F.when(
        is_valid_epoch(seconds),
        period_number(F.pmod(seconds, SECONDS_PER_DAY), SECONDS_PER_HOUR).cast("int"),
    )
