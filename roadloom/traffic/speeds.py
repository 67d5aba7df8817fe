"""Traffic speed metrics: percentiles, the effect of rain, and agreement between the two sensor types."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, when

from roadloom.domain import COUNTING_SENSOR_TYPE, SPEED_ONLY_SENSOR_TYPE
from roadloom.functions.columns import first_matching_case
from roadloom.functions.time import MINUTES_PER_HOUR, segment_start
from roadloom.operators.percentiles import build_histogram, compute_percentiles
from roadloom.operators.segments import (
    ABA_SPEEDS_SQL,
    PZS_SPEEDS_SQL,
    READINGS_SQL,
    filter_attributable,
    aggregate_segment_speeds,
)
from roadloom.operators.weather import HOURLY_MAXIMA_SQL, join_hourly
from roadloom.sources.tables import Tables

# Minimum rainfall classified as heavy, in mm per hour.
HEAVY_RAIN = 2.5


def measure_speed_percentiles(readings: DataFrame) -> DataFrame:
    """Compute each sensor's slow (``v15``), median (``v50``) and free-flow (``v85``) speed, without interpolation."""
    group_keys = ["sensor_type", "sensor_id"]
    valid_readings = readings.filter(
        col("sensor_id").isNotNull() & (col("velocity") > 0)
    )
    percentiles = compute_percentiles(
        build_histogram(valid_readings, group_keys, "velocity"),
        group_keys,
        {"v15": 15, "v50": 50, "v85": 85},
    )
    return percentiles.withColumnRenamed("total", "readings")


def measure_rain_effect(speeds: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Compute mean segment speed per sensor and hourly ``rain_class``, and its ratio to the dry-weather mean."""
    hourly_rain = rainfall.groupBy(
        segment_start("datum", MINUTES_PER_HOUR).alias("hour")
    ).agg(F.max("wert").alias("rain"))
    rain = col("rain")
    rain_classes = {
        "unknown": rain.isNull(),
        "dry": rain <= 0,
        "light": rain < HEAVY_RAIN,
    }
    by_class = (
        join_hourly(speeds, hourly_rain)
        .groupBy(
            "sensor_id",
            first_matching_case(rain_classes, otherwise="heavy").alias("rain_class"),
        )
        .agg(count("*").alias("segments"), avg("velocity").alias("mean_velocity"))
    )
    dry_speed = F.max(when(col("rain_class") == "dry", col("mean_velocity"))).over(
        Window.partitionBy("sensor_id")
    )
    return by_class.withColumn("ratio_to_dry", col("mean_velocity") / dry_speed)


def compare_sensor_types(readings: DataFrame) -> DataFrame:
    """For each sensor ID with speeds from both types, count the shared 15-minute segments and compare their speeds."""
    pzs = col(COUNTING_SENSOR_TYPE)
    aba = col(SPEED_ONLY_SENSOR_TYPE)
    pivoted_speeds = (
        filter_attributable(readings)
        .filter(col("velocity") > 0)
        .groupBy("sensor_id", segment_start("ts").alias("segment_start"))
        .agg(
            *(
                avg(when(col("sensor_type") == t, col("velocity"))).alias(t)
                for t in (COUNTING_SENSOR_TYPE, SPEED_ONLY_SENSOR_TYPE)
            )
        )
    )
    has_both_types = pzs.isNotNull() & aba.isNotNull()
    site_stats = pivoted_speeds.groupBy("sensor_id").agg(
        count_if(has_both_types).alias("shared_segments"),
        count_if(aba.isNull()).alias("pzs_only"),
        count_if(pzs.isNull()).alias("aba_only"),
        avg(when(has_both_types, pzs)).alias("pzs_velocity"),
        avg(when(has_both_types, aba)).alias("aba_velocity"),
        avg(F.abs(pzs - aba)).alias("mean_abs_difference"),
    )
    return site_stats.filter(col("shared_segments") + least("pzs_only", "aba_only") > 0)


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact speed percentiles for every sensor of either type."""
    return measure_speed_percentiles(Tables(spark, data_dir).readings)


def rain_speed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much light and heavy rain slow traffic at each counting sensor."""
    tables = Tables(spark, data_dir)
    return measure_rain_effect(
        aggregate_segment_speeds(tables.pzs), tables.load("rainfall_series")
    )


def sensor_type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two sensor types at sites with both. Pooling their data assumes they agree."""
    return compare_sensor_types(Tables(spark, data_dir).readings)


SPEED_PERCENTILES_SQL = f"""
SELECT sensor_type, sensor_id, len(v) AS readings, v[(len(v) * 15 + 99) // 100] AS v15,
       v[(len(v) * 50 + 99) // 100] AS v50, v[(len(v) * 85 + 99) // 100] AS v85
FROM (SELECT sensor_type, sensor_id, list(velocity ORDER BY velocity) AS v
      FROM {READINGS_SQL} WHERE sensor_id IS NOT NULL AND velocity > 0 GROUP BY ALL)
"""

RAIN_SPEED_EFFECT_SQL = f"""
WITH classes AS (
    SELECT sensor_id,
           CASE WHEN rainfall >= 2.5 THEN 'heavy' WHEN rainfall > 0 THEN 'light' WHEN rainfall <= 0 THEN 'dry'
                ELSE 'unknown' END AS rain_class,
           count(*) AS segments, avg(velocity) AS mean_velocity
    FROM {PZS_SPEEDS_SQL} LEFT JOIN {HOURLY_MAXIMA_SQL} ON hour = date_trunc('hour', segment_start) GROUP BY ALL
)
SELECT c.*, c.mean_velocity / dry.mean_velocity AS ratio_to_dry
FROM classes c LEFT JOIN classes dry ON dry.sensor_id = c.sensor_id AND dry.rain_class = 'dry'
"""

SENSOR_TYPE_AGREEMENT_SQL = f"""
SELECT sensor_id, count(p.velocity - a.velocity) AS shared_segments,
       count(*) FILTER (a.velocity IS NULL) AS pzs_only, count(*) FILTER (p.velocity IS NULL) AS aba_only,
       avg(p.velocity) FILTER (a.velocity IS NOT NULL) AS pzs_velocity,
       avg(a.velocity) FILTER (p.velocity IS NOT NULL) AS aba_velocity,
       avg(abs(p.velocity - a.velocity)) AS mean_abs_difference
FROM {PZS_SPEEDS_SQL} p FULL JOIN {ABA_SPEEDS_SQL} a USING (sensor_id, segment_start)
GROUP BY ALL HAVING count(p.velocity) > 0 AND count(a.velocity) > 0
"""
