"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // MICROSECOND


def instant(moment: datetime | Column | None) -> Column:
    """Convert `moment` to a timestamp column. None means now; naive datetimes are assumed UTC."""
    if moment is None:
        return current_timestamp()
    if isinstance(moment, Column):
        return moment
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - EPOCH)))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Compute exact integer division, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta = HOUR) -> Column:
    """Truncate `timestamp` to the start of its tumbling window (the UTC hour by default)."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(duration))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24))


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift `timestamp` by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def from_epoch_millis(value: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    min_millis = (datetime.min.replace(tzinfo=UTC) - EPOCH) // MILLISECOND
    max_millis = (datetime.max.replace(tzinfo=UTC) - EPOCH) // MILLISECOND
    return timestamp_millis(when(value.between(min_millis, max_millis), value))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks, windows and triggers."""
    return f"{duration // MILLISECOND} milliseconds"
