"""Per-sensor time-of-day baselines and anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    median,
    row_number,
    when,
)

from roadloom.functions.time import day_type, slot_of_day
from roadloom.operators.segments import (
    ABA_SPEEDS_SQL,
    ATTRIBUTABLE_SQL,
    aggregate_segment_means,
    aggregate_segment_speeds,
)
from roadloom.sources.tables import Tables

# A peer group has at most one segment per date, so exact medians over it are cheap.
_PEER_KEY = ("sensor_id", "day_type", "slot")


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute median speed and mean flow per sensor, day type and 15-minute slot, weighting all dates equally."""
    segments = _with_time_of_day(aggregate_segment_means(readings))
    peer_groups = segments.withColumn(
        "middle", _value_if_median_rank("velocity")
    ).groupBy(*_PEER_KEY)
    return peer_groups.agg(
        count("*").alias("days"),
        avg("middle").alias("median_speed"),
        avg("flow").alias("mean_flow"),
    )


def find_slowdowns(
    speeds: DataFrame, threshold_ratio: float = 0.5, min_peers: int = 4
) -> DataFrame:
    """Return segments slower than ``threshold_ratio`` times their peer group's median speed.

    Peers share a sensor, time slot and day type. Groups with fewer than ``min_peers`` segments are skipped.
    """
    peer_window = Window.partitionBy(*_PEER_KEY)
    with_baseline = _with_time_of_day(speeds).select(
        *speeds.columns,
        median("velocity").over(peer_window).alias("usual_velocity"),
        count("*").over(peer_window).alias("peers"),
    )
    is_slow = col("velocity") < threshold_ratio * col("usual_velocity")
    return with_baseline.filter(is_slow & (col("peers") >= min_peers))


def typical_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical workday and weekend profile of each counting sensor."""
    return build_daily_profiles(Tables(spark, data_dir).pzs)


def unusual_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents at speed-only sensors: slowdowns not explained by regular rush-hour traffic."""
    return find_slowdowns(aggregate_segment_speeds(Tables(spark, data_dir).aba))


def _with_time_of_day(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {"day_type": day_type("segment_start"), "slot": slot_of_day("segment_start")}
    )


def _value_if_median_rank(column: str) -> Column:
    """Keep the one or two middle values of each peer group, whose mean is the median, and null out the rest.

    Spark's ``median`` aggregate keeps an object per group, which is slow with many small groups.
    """
    ordered_window = Window.partitionBy(*_PEER_KEY).orderBy(asc_nulls_last(column))
    value_count = count(column).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return when(
        (2 * row_number().over(ordered_window)).between(value_count, value_count + 2),
        col(column),
    )


TYPICAL_DAY_PROFILE_SQL = f"""
SELECT sensor_id, if(isodow(day) > 5, 'weekend', 'workday') AS day_type, slot, count(*) AS days,
       median(speed) AS median_speed, avg(flow) AS mean_flow
FROM (SELECT sensor_id, ts::DATE AS day, (hour(ts) * 4 + minute(ts) // 15)::INTEGER AS slot,
             avg(velocity) FILTER (velocity > 0) AS speed, avg(registration) FILTER (registration >= 0) AS flow
      FROM pzs_readings WHERE {ATTRIBUTABLE_SQL} GROUP BY ALL)
GROUP BY ALL
"""

UNUSUAL_SLOWDOWNS_SQL = f"""
SELECT *, median(velocity) OVER w AS usual_velocity, count(*) OVER w AS peers
FROM {ABA_SPEEDS_SQL}
WINDOW w AS (PARTITION BY sensor_id, segment_start::TIME, isodow(segment_start) > 5)
QUALIFY peers >= 4 AND velocity < usual_velocity / 2
"""
