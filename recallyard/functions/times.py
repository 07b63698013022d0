"""UTC arithmetic that is independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)


def to_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (moment - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def period_number(moment: Column, duration: timedelta) -> Column:
    """Count whole periods of the given duration between the epoch and a timestamp."""
    micros = unix_micros(moment)
    period_micros = lit(duration // MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index. See `period_number`."""
    return timestamp_micros(index.cast("bigint") * (duration // MICROSECOND))


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(moment, DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at which a date begins in UTC."""
    return period_start(unix_date(day), DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncating any fractional part."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))
