"""Congestion metrics: vehicle delay and travel time reliability.

Both compare each 15-minute segment with the sensor's free-flow speed, the 85th percentile of its segment speeds.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, hour, lit, percentile, when

from roadloom.domain import (
    JAM_SPEED_THRESHOLD,
    LOCAL_TIMEZONE,
    SEGMENT_MINUTES,
    validate_jam_limit,
)
from roadloom.functions.columns import first_matching_case
from roadloom.functions.measures import is_jammed
from roadloom.functions.time import utc_date, day_type, local_time
from roadloom.operators.segments import (
    ATTRIBUTABLE_SQL,
    POOLED_SPEEDS_SQL,
    QUARTER_HOUR_SQL,
    aggregate_segment_means,
    aggregate_segment_speeds,
)
from roadloom.sources.tables import Tables

FREE_FLOW_QUANTILE = 0.85
# First and last local hour (inclusive) of each weekday peak period.
PEAK_HOURS = {"morning_peak": (6, 9), "evening_peak": (15, 18)}


def measure_reliability(speeds: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Compute travel time as a multiple of free-flow travel time, per sensor and ``period`` of the week.

    ``travel_time_index`` is the mean ratio across segments and ``planning_time_index`` is the 95th percentile.
    ``buffer_index`` is the fraction by which the 95th percentile exceeds the mean.
    """
    peak_conditions = {
        name: hour("clock").between(*hours) for name, hours in PEAK_HOURS.items()
    }
    period = first_matching_case(
        {"weekend": day_type("clock") == "weekend"} | peak_conditions,
        otherwise="off_peak",
    )
    travel_time_ratio = greatest(col("free_flow_velocity") / col("velocity"), lit(1.0))
    period_stats = (
        speeds.withColumns(
            {
                "free_flow_velocity": _free_flow_velocity(),
                "clock": local_time("segment_start", zone),
            }
        )
        .groupBy("sensor_id", period.alias("period"), "free_flow_velocity")
        .agg(
            count("*").alias("segments"),
            avg(travel_time_ratio).alias("travel_time_index"),
            percentile(travel_time_ratio, 0.95).alias("planning_time_index"),
        )
    )
    return period_stats.withColumn(
        "buffer_index", col("planning_time_index") / col("travel_time_index") - 1
    )


def measure_congestion_delay(
    segment_means: DataFrame, jam_limit: float = JAM_SPEED_THRESHOLD
) -> DataFrame:
    """Compute total delay and jam delay, in vehicle-hours per kilometre, for each sensor and day.

    Uses the segments from ``aggregate_segment_means`` that have both a speed and a flow. ``vehicles`` is extrapolated
    from the mean flow, so traffic is not undercounted when a sensor reports only every five minutes.
    """
    validate_jam_limit(jam_limit)
    vehicles = col("flow") * SEGMENT_MINUTES
    delay_hours = vehicles * greatest(
        1 / col("velocity") - 1 / col("free_flow_velocity"), lit(0.0)
    )
    return (
        segment_means.withColumn("free_flow_velocity", _free_flow_velocity())
        .dropna(subset=["flow", "velocity"])
        .groupBy("sensor_id", utc_date("segment_start").alias("day"))
        .agg(
            count("*").alias("segments"),
            F.sum(vehicles).alias("vehicles"),
            F.sum(delay_hours).alias("delay_hours"),
            F.sum(
                when(is_jammed("velocity", jam_limit), delay_hours).otherwise(0.0)
            ).alias("jam_delay_hours"),
        )
    )


def travel_time_reliability(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute peak, off-peak and weekend travel time reliability per site, pooling both sensor types by id."""
    return measure_reliability(
        aggregate_segment_speeds(Tables(spark, data_dir).readings), zone
    )


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vehicle-hours of delay per counting sensor, which weights each jam by its traffic volume."""
    return measure_congestion_delay(
        aggregate_segment_means(Tables(spark, data_dir).pzs)
    )


def _free_flow_velocity() -> Column:
    return percentile("velocity", FREE_FLOW_QUANTILE).over(
        Window.partitionBy("sensor_id")
    )


TRAVEL_TIME_RELIABILITY_SQL = f"""
WITH s AS (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', segment_start)) AS clock,
           quantile_cont(velocity, 0.85) OVER (PARTITION BY sensor_id) AS free_flow_velocity
    FROM {POOLED_SPEEDS_SQL}
),
periods AS (
    SELECT sensor_id,
           CASE WHEN isodow(clock) > 5 THEN 'weekend' WHEN hour(clock) BETWEEN 6 AND 9 THEN 'morning_peak'
                WHEN hour(clock) BETWEEN 15 AND 18 THEN 'evening_peak' ELSE 'off_peak' END AS period,
           free_flow_velocity, count(*) AS segments,
           avg(greatest(free_flow_velocity / velocity, 1)) AS travel_time_index,
           quantile_cont(greatest(free_flow_velocity / velocity, 1), 0.95) AS planning_time_index
    FROM s GROUP BY ALL
)
SELECT *, (planning_time_index - travel_time_index) / travel_time_index AS buffer_index FROM periods
"""

CONGESTION_DELAY_SQL = f"""
WITH s AS (
    SELECT sensor_id, {QUARTER_HOUR_SQL} AS segment_start, avg(velocity) FILTER (velocity > 0) AS v,
           15 * avg(registration) FILTER (registration >= 0) AS n
    FROM pzs_readings WHERE {ATTRIBUTABLE_SQL} GROUP BY ALL
)
SELECT sensor_id, segment_start::DATE AS day, count(*) AS segments, sum(n) AS vehicles,
       sum(if(v < free, n / v - n / free, 0)) AS delay_hours,
       sum(if(v < least(free, 30), n / v - n / free, 0)) AS jam_delay_hours
FROM s JOIN (SELECT sensor_id, quantile_cont(v, 0.85) AS free FROM s GROUP BY ALL) USING (sensor_id)
WHERE v IS NOT NULL AND n IS NOT NULL GROUP BY ALL
"""
