"""Arithmetic on ``timestamp_ntz`` columns that hold UTC.

These functions are independent of the session time zone. ``date_trunc``, ``date_format`` and ``timestampdiff`` are
not: they first cast to a zoned timestamp, which shifts values that fall in the session time zone's DST gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_add,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
    window,
)

from roadloom.domain import SEGMENT_MINUTES, STUDY_END, STUDY_START
from roadloom.functions.columns import ColumnOrName, as_column, floor_div

EPOCH = datetime(1970, 1, 1)

# Durations in minutes.
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def timestamp_literal(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def minutes_to_interval(minutes: int | Column) -> Column:
    """Convert minutes to an interval that can be added to a timestamp."""
    return expr("INTERVAL 1 MINUTE") * minutes


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), ts)


def epoch_millis(ts: ColumnOrName) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(ts), 1000)


def segment_start(ts: ColumnOrName, minutes: int = SEGMENT_MINUTES) -> Column:
    """Return the start of the segment containing ``ts``. Segments are aligned to the Unix epoch, not the hour.

    Uses Spark's tumbling window, the cheapest way to bucket raw readings. It drops rows with a null timestamp and
    allows only one window duration per ``select`` or ``groupBy``. ``floor_timestamp`` has neither restriction.
    """
    return window(ts, f"{minutes} minutes")["start"]


def segment_number(ts: ColumnOrName, minutes: int | Column = SEGMENT_MINUTES) -> Column:
    """Return the index of the segment containing ``ts``. Segment 0 starts at the Unix epoch."""
    return floor_div(epoch_micros(ts), lit(minutes).cast("long") * MICROS_PER_MINUTE)


def start_of_segment(
    segment_index: ColumnOrName, minutes: int | Column = SEGMENT_MINUTES
) -> Column:
    """Convert a segment index to its start timestamp; the inverse of ``segment_number``."""
    return timestamp_literal(EPOCH) + minutes_to_interval(
        as_column(segment_index).cast("long") * minutes
    )


def floor_timestamp(ts: ColumnOrName, minutes: int | Column) -> Column:
    """Floor ``ts`` to its segment start. Unlike ``segment_start``, this preserves nulls and allows per-row lengths."""
    return start_of_segment(segment_number(ts, minutes), minutes)


def next_segment_start(
    start: ColumnOrName, minutes: int | Column = SEGMENT_MINUTES
) -> Column:
    """Return the start of the next segment, given the current segment's ``start``."""
    return as_column(start) + minutes_to_interval(minutes)


def hour_key(ts: ColumnOrName) -> Column:
    """Format the hour of ``ts`` as ``yyyy-MM-dd HH``."""
    return substring_index(as_column(ts).cast("string"), ":", 1)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return as_column(ts).cast("date")


def day_type(ts: ColumnOrName) -> Column:
    """Return ``weekend`` for Saturdays and Sundays, otherwise ``workday``."""
    return when(weekday(utc_date(ts)) >= 5, "weekend").otherwise("workday")


def slot_of_day(ts: ColumnOrName, minutes: int = SEGMENT_MINUTES) -> Column:
    """Return the segment's zero-based index within its day. ``minutes`` must divide a day evenly."""
    return pmod(segment_number(ts, minutes), lit(MINUTES_PER_DAY // minutes)).cast(
        "int"
    )


def in_period(
    ts: ColumnOrName, start: datetime = STUDY_START, end: datetime = STUDY_END
) -> Column:
    """Check whether ``start <= ts < end``."""
    return (as_column(ts) >= timestamp_literal(start)) & (
        as_column(ts) < timestamp_literal(end)
    )


def local_time(ts: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return timestamp_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * _local_micros(
        ts, zone
    )


def local_day(ts: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    return date_from_unix_date(
        floor_div(_local_micros(ts, zone), MINUTES_PER_DAY * MICROS_PER_MINUTE).cast(
            "int"
        )
    )


def local_day_minutes(day: ColumnOrName, zone: str) -> Column:
    """Return the length in minutes of a calendar day in ``zone``, which differs from 1440 on DST transitions."""

    def local_midnight_to_utc(local_date: Column) -> Column:
        return convert_timezone(lit(zone), lit("UTC"), local_date.cast("timestamp_ntz"))

    day = as_column(day)
    return floor_div(
        micros_between(
            local_midnight_to_utc(day), local_midnight_to_utc(date_add(day, 1))
        ),
        MICROS_PER_MINUTE,
    ).cast("int")


def _local_micros(ts: ColumnOrName, zone: str) -> Column:
    # ``convert_timezone`` would be shorter, but it repeats both time zone lookups for every row.
    return unix_micros(from_utc_timestamp(timestamp_micros(epoch_micros(ts)), zone))
