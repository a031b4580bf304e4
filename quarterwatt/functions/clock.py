"""UTC time arithmetic with microsecond precision.

All calculations use microseconds since the epoch, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_diff,
    timestamp_micros,
    unix_date,
    unix_micros,
    weekday,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
BLOCK = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_current(step: timedelta) -> datetime:
    """Return the start of the current block, hour or UTC day."""
    return EPOCH + (datetime.now(UTC) - EPOCH) // step * step


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def ntz_to_utc(timestamp: Column | str) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC."""
    return timestamp_micros(
        timestamp_diff("MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)
    )


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def micros_into(timestamp: Column | str, step: timedelta) -> Column:
    """Return the offset of ``timestamp`` from the start of its block, hour or day, in microseconds."""
    return pmod(unix_micros(timestamp), lit(to_micros(step)))


def floor_time(timestamp: Column | str, step: timedelta = BLOCK) -> Column:
    """Round ``timestamp`` down to the start of its block. Blocks are start-inclusive and aligned to the epoch."""
    if step < MICROSECOND:
        raise ValueError(f"A block must have a positive length, not {step}")
    return timestamp_micros(unix_micros(timestamp) - micros_into(timestamp, step))


def time_steps(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return an array of epoch microseconds from ``start`` to ``end`` inclusive, in increments of ``step``."""
    return sequence(unix_micros(start), unix_micros(end), lit(to_micros(step)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def in_units(microseconds: Column, unit: timedelta = SECOND) -> Column:
    """Convert microseconds to a fractional number of ``unit``."""
    return microseconds / to_micros(unit)


def whole_units(microseconds: Column, unit: timedelta) -> Column:
    """Convert microseconds to a whole number of ``unit`` using integer division."""
    return call_function("div", microseconds, lit(to_micros(unit)))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        whole_units(unix_micros(floor_time(timestamp, DAY)), DAY).cast("int")
    )


def midnight(date: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on ``date``."""
    return timestamp_micros(unix_date(date).cast("long") * to_micros(DAY))


def slot_of_day(timestamp: Column | str, step: timedelta) -> Column:
    """Return the zero-based hour or block index of ``timestamp`` within its UTC day."""
    return whole_units(micros_into(timestamp, DAY), step).cast("int")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1
