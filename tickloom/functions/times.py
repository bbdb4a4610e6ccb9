"""Helpers for timestamps, local hours and hourly partition paths.

Absolute times use `timestamp` and local (wall-clock) times use `timestamp_ntz`. Spark's
`date_trunc`, `date_format` and casts between the two depend on the session time zone. These
helpers do not, so results are the same in every session.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.binding import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PLAIN_TIME_PATTERN = rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z"
_ISO_TIME_PATTERN = (
    rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[-+]\d\d(?::?\d\d)?)\z"
)


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def micros_into_period(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the microseconds elapsed since the start of the timestamp's UTC period."""
    return F.pmod(F.unix_micros(timestamp), F.lit(period_micros))


def floor_time(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Round a timestamp down to the start of its UTC period of length `period_micros`."""
    return add_micros(timestamp, -micros_into_period(timestamp, period_micros))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return floor_time(timestamp, HOUR)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return F.floor(F.unix_seconds(timestamp) / (HOUR // SECOND))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return wall_literal(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def from_utc_ntz(wall: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to a `timestamp`."""
    seconds = (as_column(wall) - wall_literal(_EPOCH)).cast("decimal(18, 6)")
    return F.timestamp_seconds(seconds)


def local_epoch_hour(timestamp: ColumnOrName, zone: str) -> Column:
    """Return `local_hour` as local hours since 1970, which is cheaper to compute and group by."""
    return epoch_hour(F.from_utc_timestamp(timestamp, zone))


def from_local_epoch_hour(hours: ColumnOrName) -> Column:
    return add_local_hours(wall_literal(_EPOCH), as_column(hours))


def local_hour(timestamp: ColumnOrName, zone: str) -> Column:
    """Truncate to the local hour in `zone`. The hour repeated when DST ends maps to one value."""
    return from_local_epoch_hour(local_epoch_hour(timestamp, zone))


def offset_minutes(timestamp: ColumnOrName, zone: str) -> Column:
    """Return the UTC offset of `zone` at the timestamp, in minutes."""
    return (
        micros_between(timestamp, F.from_utc_timestamp(timestamp, zone)) / MINUTE
    ).cast("int")


def add_local_hours(wall: ColumnOrName, hours: Column | int) -> Column:
    return as_column(wall) + F.lit(hours) * F.expr("INTERVAL 1 HOUR")


def local_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole hours between two local times, treating every day as 24 hours."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("long")


def is_in_dst_gap(wall: ColumnOrName, zone: str) -> Column:
    """Check whether a local time is skipped by the spring DST transition in `zone`."""
    utc_time = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time) != as_column(wall)


def hour_parts(wall: ColumnOrName) -> dict[str, Column]:
    return {
        "year": F.year(wall),
        "month": F.month(wall),
        "day": F.dayofmonth(wall),
        "hour": F.hour(wall),
    }


def hour_partition_path(wall: ColumnOrName) -> Column:
    """Format a local time as an unpadded year/month/day/hour partition path, e.g. 2024/1/5/7."""
    parts = (part.cast("string") for part in hour_parts(wall).values())
    return F.concat_ws("/", *parts)


def parse_partition_hour(path: ColumnOrName) -> Column:
    """Parse a year/month/day/hour partition path into a local hour."""
    return F.to_timestamp_ntz(path, F.lit("y/M/d/H"))


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format; null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_PLAIN_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with Z or an offset to microsecond precision; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def wall_literal(wall: datetime) -> Column:
    return F.lit(wall.isoformat()).cast("timestamp_ntz")


def instant_literal(moment: datetime) -> Column:
    """Return `moment` as a `timestamp` literal, treating a naive datetime as UTC."""
    return F.lit(moment.isoformat() + ("" if moment.tzinfo else "Z")).cast("timestamp")


def local_now(zone: str) -> datetime:
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def start_of_hour(wall: datetime) -> datetime:
    return wall.replace(minute=0, second=0, microsecond=0)
