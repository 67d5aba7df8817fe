"""Per-sensor time series features over 15-minute segments: lags, targets, rolling totals, gap filling and smoothing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.columns import ColumnOrName
from roadloom.functions.measures import mean_speed
from roadloom.functions.time import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    MINUTES_PER_WEEK,
    minutes_to_interval,
)
from roadloom.operators.segments import (
    ATTRIBUTABLE_SQL,
    MEAN_SPEED_SQL,
    PZS_SPEEDS_SQL,
    QUARTER_HOUR_SQL,
    with_segment_number,
    aggregate_segment_speeds,
    aggregate_segment_totals,
    segment_range_window,
    segment_window,
    value_at_offset,
)
from roadloom.sources.tables import Tables

LAGS = {
    "15m": SEGMENT_MINUTES,
    "1h": MINUTES_PER_HOUR,
    "1d": MINUTES_PER_DAY,
    "7d": MINUTES_PER_WEEK,
}
ROLLING_SPANS = {"1h": MINUTES_PER_HOUR, "24h": MINUTES_PER_DAY}

# This weight is negligible at double precision, while its inverse is still far from overflowing.
_MIN_SMOOTHING_WEIGHT = 1e-120


def add_lags_and_targets(totals_df: DataFrame) -> DataFrame:
    """Add lagged speeds for ``LAGS`` and next-segment targets, with nulls where the referenced segment is missing."""
    segments_df = with_segment_number(totals_df).withColumn("velocity", mean_speed())
    return segments_df.select(
        "sensor_id",
        "segment_start",
        "registration",
        "velocity",
        *(
            value_at_offset("velocity", -minutes).alias(f"velocity_{name}_ago")
            for name, minutes in LAGS.items()
        ),
        *(
            value_at_offset(column, SEGMENT_MINUTES).alias(f"next_{column}")
            for column in ("velocity", "registration")
        ),
    )


def add_rolling_totals(totals_df: DataFrame) -> DataFrame:
    """Compute reading count, vehicle count and mean speed over the ``ROLLING_SPANS`` ending with each segment."""
    columns = []
    for name, minutes in ROLLING_SPANS.items():
        speed_sum = F.sum("speed_sum").over(
            segment_range_window(SEGMENT_MINUTES - minutes, 0)
        )
        has_counts = (
            _rolling_sum(col("registration").isNotNull().cast("int"), minutes) > 0
        )
        columns += [
            _rolling_sum("readings", minutes).alias(f"readings_{name}"),
            when(has_counts, _rolling_sum("registration", minutes)).alias(
                f"registration_{name}"
            ),
            mean_speed(speed_sum, _rolling_sum("speed_count", minutes)).alias(
                f"velocity_{name}"
            ),
        ]
    return with_segment_number(totals_df).select("sensor_id", "segment_start", *columns)


def interpolate_gaps(speeds_df: DataFrame, max_missing: int = 8) -> DataFrame:
    """Linearly interpolate only gaps of up to ``max_missing`` segments, flagging the new rows as ``filled``."""
    steps_to_next = lead("segment_no").over(segment_window()) - col("segment_no")
    deltas_df = with_segment_number(speeds_df).withColumns(
        {
            "steps": when(steps_to_next <= max_missing + 1, steps_to_next).otherwise(1),
            "rise": coalesce(
                lead("velocity").over(segment_window()) - col("velocity"), lit(0.0)
            ),
        }
    )
    return deltas_df.withColumn(
        "step", explode(sequence(lit(0), col("steps") - 1))
    ).select(
        "sensor_id",
        (
            col("segment_start") + minutes_to_interval(col("step") * SEGMENT_MINUTES)
        ).alias("segment_start"),
        (col("velocity") + col("rise") * col("step") / col("steps")).alias("velocity"),
        (col("step") > 0).alias("filled"),
    )


def smooth_exponentially(
    speeds_df: DataFrame,
    alpha: float = 0.3,
    max_gap_minutes: int = 2 * MINUTES_PER_HOUR,
) -> DataFrame:
    """Add ``smoothed = alpha * velocity + (1 - alpha) * forecast``, where ``forecast`` is the previous ``smoothed``.

    After a gap longer than ``max_gap_minutes``, smoothing resets to the current velocity. The recurrence unrolls into
    a cumulative sum whose weights grow by ``1 / (1 - alpha)`` per row, so a window function can compute it. Weights
    reset in each block of rows to avoid overflow, and each block is seeded with the last value of the previous one.
    Blocks are long enough that older contributions are negligible at double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha!r}")
    decay = lit(1 - alpha)
    block_size = math.ceil(math.log(_MIN_SMOOTHING_WEIGHT) / math.log(1 - alpha))

    gap_minutes = (
        col("segment_no") - lag("segment_no").over(segment_window())
    ) * SEGMENT_MINUTES
    df = with_segment_number(speeds_df).withColumns(
        {
            "row": row_number().over(segment_window()),
            "fresh": coalesce(gap_minutes > max_gap_minutes, lit(True)),
        }
    )
    df = df.withColumn(
        "age", col("row") - F.max(when(col("fresh"), col("row"))).over(segment_window())
    )
    df = df.withColumn("step", col("age") % block_size).withColumn(
        "block", col("row") - col("step")
    )

    block_window = Window.partitionBy("sensor_id", "block").orderBy("segment_no")
    # Same row order as ``segment_window``, but including ``block`` lets Spark share one sort with ``block_window``.
    sensor_window = Window.partitionBy("sensor_id").orderBy("block", "segment_no")
    weighted_speed = when(col("fresh"), 1.0).otherwise(alpha) * col("velocity")
    df = df.withColumn(
        "own",
        F.pow(decay, "step")
        * F.sum(weighted_speed / F.pow(decay, "step")).over(block_window),
    )
    df = df.withColumn(
        "before", when(col("fresh"), 0.0).otherwise(lag("own").over(sensor_window))
    )
    df = df.withColumn(
        "smoothed",
        col("own") + F.pow(decay, col("step") + 1) * first("before").over(block_window),
    )
    forecast = when(~col("fresh"), lag("smoothed").over(sensor_window))
    return df.select(
        "sensor_id", "segment_start", "velocity", forecast.alias("forecast"), "smoothed"
    )


def next_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-step forecast training data with lag features and targets for each counting sensor and segment."""
    return add_lags_and_targets(aggregate_segment_totals(Tables(spark, data_dir).pzs))


def rolling_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour traffic statistics per counting sensor, up to the end of each segment."""
    return add_rolling_totals(aggregate_segment_totals(Tables(spark, data_dir).pzs))


def filled_segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to two hours in counting sensor speeds, for models that need evenly spaced data."""
    return interpolate_gaps(aggregate_segment_speeds(Tables(spark, data_dir).pzs))


def smoothed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially smoothed counting sensor speeds, which also serve as a rolling one-step forecast."""
    return smooth_exponentially(aggregate_segment_speeds(Tables(spark, data_dir).pzs))


def _rolling_sum(column: ColumnOrName, minutes: int) -> Column:
    """Sum an integer column over the ``minutes`` up to the segment's end, as the difference of two cumulative sums.

    This avoids a sliding window frame, which is re-aggregated for every row. Doubles still need a sliding frame,
    because a single extreme outlier would degrade the precision of all later rows.
    """
    preceding_window = segment_window().rangeBetween(
        Window.unboundedPreceding, -minutes // SEGMENT_MINUTES
    )
    cumulative_sum, preceding_sum = (
        coalesce(F.sum(column).over(window), lit(0))
        for window in (segment_window(), preceding_window)
    )
    return cumulative_sum - preceding_sum


NEXT_SEGMENT_FEATURES_SQL = f"""
WITH s AS (
    SELECT sensor_id, {QUARTER_HOUR_SQL} AS segment_start, sum(registration)::BIGINT AS registration,
           {MEAN_SPEED_SQL} AS velocity
    FROM pzs_readings WHERE {ATTRIBUTABLE_SQL} GROUP BY ALL
)
SELECT s.*, q.velocity AS velocity_15m_ago, h.velocity AS velocity_1h_ago, d.velocity AS velocity_1d_ago,
       w.velocity AS velocity_7d_ago, n.velocity AS next_velocity, n.registration AS next_registration
FROM s
LEFT JOIN s q ON q.sensor_id = s.sensor_id AND q.segment_start = s.segment_start - INTERVAL 15 MINUTE
LEFT JOIN s h ON h.sensor_id = s.sensor_id AND h.segment_start = s.segment_start - INTERVAL 1 HOUR
LEFT JOIN s d ON d.sensor_id = s.sensor_id AND d.segment_start = s.segment_start - INTERVAL 1 DAY
LEFT JOIN s w ON w.sensor_id = s.sensor_id AND w.segment_start = s.segment_start - INTERVAL 7 DAY
LEFT JOIN s n ON n.sensor_id = s.sensor_id AND n.segment_start = s.segment_start + INTERVAL 15 MINUTE
"""

ROLLING_SEGMENT_STATS_SQL = f"""
WITH served AS (
    SELECT sensor_id, registration, velocity, age, {QUARTER_HOUR_SQL} + to_minutes(15 * age) AS segment_start
    FROM (SELECT *, unnest(range(96)) AS age FROM pzs_readings WHERE {ATTRIBUTABLE_SQL})
)
SELECT sensor_id, segment_start,
       count(*) FILTER (age < 4) AS readings_1h, (sum(registration) FILTER (age < 4))::BIGINT AS registration_1h,
       coalesce(avg(velocity) FILTER (age < 4 AND velocity > 0), 0.0) AS velocity_1h,
       count(*) AS readings_24h, sum(registration)::BIGINT AS registration_24h, {MEAN_SPEED_SQL} AS velocity_24h
FROM served GROUP BY ALL HAVING min(age) = 0
"""

FILLED_SEGMENT_SERIES_SQL = f"""
WITH s AS (
    SELECT *, date_diff('minute', segment_start, lead(segment_start) OVER w) // 15 AS steps,
           lead(velocity) OVER w AS next_velocity
    FROM {PZS_SPEEDS_SQL} WINDOW w AS (PARTITION BY sensor_id ORDER BY segment_start)
)
SELECT sensor_id, segment_start, velocity, false AS filled FROM s
UNION ALL
SELECT sensor_id, segment_start + to_minutes(15 * i), (velocity * (steps - i) + next_velocity * i) / steps, true
FROM (SELECT *, unnest(range(1, steps)) AS i FROM s WHERE steps BETWEEN 2 AND 9)
"""
