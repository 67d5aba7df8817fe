"""Traffic measures.

Means are kept as a sum and a count until the final step. These partial aggregates can be merged in any order, so
batch runs, roll-ups and incremental loads produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    try_divide,
    when,
)

from roadloom.functions.columns import ColumnOrName, as_column, single_bit_mask
from roadloom.functions.time import segment_number

TOTAL_COLUMNS = ("readings", "registration", "speed_sum", "speed_count")


def measured_speed() -> Column:
    """Return a reading's velocity, replacing 0 (no vehicle) and negative error codes with null."""
    return when(col("velocity") > 0, col("velocity"))


def measured_flow() -> Column:
    """Return a reading's vehicle count, replacing negative error codes with null."""
    return when(col("registration") >= 0, col("registration"))


def speed_agg_exprs() -> list[Column]:
    """Return aggregate expressions for the sum and count of measured speeds."""
    return [
        F.sum(measured_speed()).alias("speed_sum"),
        count(measured_speed()).alias("speed_count"),
    ]


def reading_agg_exprs() -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from readings."""
    return [
        count("*").alias("readings"),
        F.sum("registration").alias("registration"),
        *speed_agg_exprs(),
    ]


def count_distinct_minutes(minutes: int) -> Column:
    """Count the distinct minutes that have a reading within a segment.

    Uses a bitmap with one bit per minute to avoid the extra shuffle that ``count_distinct`` would need.
    """
    return bit_count(
        bit_or(single_bit_mask(pmod(segment_number("ts", 1), lit(minutes))))
    )


def sum_agg_exprs(cols: Sequence[str] = TOTAL_COLUMNS) -> list[Column]:
    """Return aggregate expressions that sum each column and preserve its name."""
    return [F.sum(name).alias(name) for name in cols]


def mean_speed(
    speed_sum: ColumnOrName = "speed_sum", speed_count: ColumnOrName = "speed_count"
) -> Column:
    """Return the mean measured speed, or 0.0 if there are no measurements."""
    return coalesce(try_divide(speed_sum, speed_count), lit(0.0))


def completeness(reading_count: ColumnOrName, minutes: int | Column) -> Column:
    """Return the integer percentage of expected readings (one per minute), rounded half up. It can exceed 100."""
    # Dividing before multiplying is part of the definition: 23 readings in 40 minutes give 57, not 58.
    return floor(as_column(reading_count) / minutes * 100 + 0.5)


def is_jammed(velocity: ColumnOrName, jam_threshold: float | Column) -> Column:
    """Check whether the speed is a valid measurement below ``jam_threshold``."""
    return (as_column(velocity) > 0) & (as_column(velocity) < jam_threshold)
