"""Audit the position and weather tables and count the readings affected by their data quality issues."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
    year,
)

from roadloom.domain import (
    COUNTING_SENSOR_TYPE,
    SPEED_ONLY_SENSOR_TYPE,
    STUDY_END,
    STUDY_START,
)
from roadloom.features.time_grid import build_segment_grid
from roadloom.functions.columns import first_matching_case
from roadloom.functions.geo import make_geo_point
from roadloom.functions.time import (
    MINUTES_PER_HOUR,
    in_period,
    segment_number,
    segment_start,
    start_of_segment,
)
from roadloom.operators.weather import PAIRED_WEATHER_SQL, count_hourly_weather_pairs
from roadloom.sources.tables import Tables, Weather


def audit_positions(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count position rows, valid locations and readings by type per sensor in either table, and assign a ``status``."""
    position_counts = positions.groupBy("sensor_id").agg(
        count("*").alias("position_rows"),
        count_distinct(make_geo_point()).alias("places"),
    )
    reading_counts = readings.groupBy("sensor_id").agg(
        count_if(col("sensor_type") == COUNTING_SENSOR_TYPE).alias("pzs_rows"),
        count_if(col("sensor_type") == SPEED_ONLY_SENSOR_TYPE).alias("aba_rows"),
    )
    sensors = (
        position_counts.join(reading_counts, "sensor_id", "full")
        .filter(col("sensor_id").isNotNull())
        .fillna(0)
    )
    status_rules = {
        "missing": col("position_rows") == 0,
        "unusable": col("places") == 0,
        "conflicting": col("places") > 1,
        "repeated": col("position_rows") > 1,
        "unused": col("pzs_rows") + col("aba_rows") == 0,
    }
    return sensors.withColumn(
        "status", first_matching_case(status_rules, otherwise="ok")
    )


def audit_join_cardinality(
    readings: DataFrame, positions: DataFrame, weather: Weather
) -> DataFrame:
    """Count, per sensor, the readings enrichment would drop, leave without weather or duplicate, and its output rows.

    The result is derived from counts per sensor and hour, so it is cheap even when the join itself would explode.
    """
    hourly = (
        readings.filter(col("sensor_id").isNotNull())
        .groupBy("sensor_id", segment_number("ts", MINUTES_PER_HOUR).alias("hour_no"))
        .agg(count("*").alias("rows"))
        .withColumn("hour", start_of_segment("hour_no", MINUTES_PER_HOUR))
    )
    position_counts = positions.groupBy("sensor_id").agg(
        count("*").alias("position_rows")
    )
    weather_counts = (
        count_hourly_weather_pairs(weather)
        .groupBy("hour")
        .agg(F.sum("weather_copies").alias("weather_rows"))
    )
    joined = hourly.join(weather_counts, "hour", "left").join(
        position_counts, "sensor_id", "left"
    )

    has_time = col("hour").isNotNull()
    has_position = col("position_rows").isNotNull()
    fan_out = when(
        has_time & has_position, col("position_rows") * coalesce("weather_rows", lit(1))
    ).otherwise(0)
    conditions = {
        "readings": lit(True),
        "without_time": ~has_time,
        "without_position": has_time & ~has_position,
        "without_weather": has_time & has_position & col("weather_rows").isNull(),
        "multiplied": fan_out > 1,
    }
    return joined.groupBy("sensor_id").agg(
        *(
            F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(col("rows") * fan_out).alias("enriched_rows"),
    )


def find_weather_gaps(
    weather: Weather,
    readings: DataFrame,
    start: datetime = STUDY_START,
    end: datetime = STUDY_END,
) -> DataFrame:
    """Find runs of consecutive hours in the period with no paired weather observation, and count their readings."""
    covered = (
        count_hourly_weather_pairs(weather)
        .select("hour", lit(True).alias("covered"))
        .distinct()
    )
    grid = build_segment_grid(
        readings.sparkSession, MINUTES_PER_HOUR, start, end
    ).withColumnRenamed("segment_start", "hour")
    hours = grid.join(covered, "hour", "left").withColumn("year", year("hour"))

    # Key each gap by the last covered hour before it. Forward-fill that hour within each year and fall back to the
    # value carried over from earlier years, so that no window partition has to hold the whole period.
    covered_hour = when(col("covered"), col("hour"))
    carryover = (
        hours.groupBy("year")
        .agg(F.max(covered_hour).alias("last_covered"))
        .select(
            explode(sequence(col("year") + 1, lit(end.year + 1))).alias("year"),
            "last_covered",
        )
        .groupBy("year")
        .agg(F.max("last_covered").alias("last_covered"))
    )
    gap_key = coalesce(
        F.max(covered_hour).over(Window.partitionBy("year").orderBy("hour")),
        "last_covered",
    )
    uncovered = (
        hours.join(carryover, "year", "left")
        .withColumn("gap", gap_key)
        .filter(col("covered").isNull())
    )

    counts = (
        readings.filter(in_period("ts", start, end))
        .groupBy(segment_start("ts", MINUTES_PER_HOUR).alias("hour"))
        .count()
    )
    gaps = uncovered.join(counts, "hour", "left").groupBy("gap")
    return gaps.agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        count("*").alias("hours"),
        coalesce(F.sum("count"), lit(0)).alias("readings"),
    ).drop("gap")


def position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensor positions are missing, invalid, conflicting, duplicated or unused."""
    tables = Tables(spark, data_dir)
    return audit_positions(tables.positions, tables.readings)


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the enrichment joins change each counting sensor's row count."""
    tables = Tables(spark, data_dir)
    return audit_join_cardinality(tables.pzs, tables.positions, tables.weather)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the weather features over the study period, and how many counting-sensor readings they affect."""
    tables = Tables(spark, data_dir)
    return find_weather_gaps(tables.weather, tables.pzs)


POSITION_AUDIT_SQL = """
WITH tagged AS (
    SELECT sensor_id, 'position' AS source, latitude, longitude FROM sensor_positions
    UNION ALL SELECT sensor_id, 'pzs', NULL, NULL FROM pzs_readings
    UNION ALL SELECT sensor_id, 'aba', NULL, NULL FROM aba_readings
)
SELECT sensor_id, count(*) FILTER (source = 'position') AS position_rows,
       count(DISTINCT (latitude, longitude)) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS places,
       count(*) FILTER (source = 'pzs') AS pzs_rows, count(*) FILTER (source = 'aba') AS aba_rows,
       CASE WHEN position_rows = 0 THEN 'missing' WHEN places = 0 THEN 'unusable' WHEN places > 1 THEN 'conflicting'
            WHEN position_rows > 1 THEN 'repeated' WHEN pzs_rows + aba_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM tagged WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

JOIN_LOSS_REPORT_SQL = f"""
WITH matched AS (
    SELECT sensor_id, ts IS NOT NULL AS timed, coalesce(p, 0) AS p, coalesce(w, 0) AS w
    FROM pzs_readings
    LEFT JOIN (SELECT sensor_id, count(*) AS p FROM sensor_positions GROUP BY ALL) USING (sensor_id)
    LEFT JOIN (SELECT date_trunc('hour', weather_timestamp) AS hour, count(*) AS w
               FROM {PAIRED_WEATHER_SQL} GROUP BY ALL) ON hour = date_trunc('hour', ts)
    WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (NOT timed) AS without_time,
       count(*) FILTER (timed AND p = 0) AS without_position,
       count(*) FILTER (timed AND p > 0 AND w = 0) AS without_weather,
       count(*) FILTER (timed AND p * greatest(w, 1) > 1) AS multiplied,
       sum(if(timed, p * greatest(w, 1), 0))::BIGINT AS enriched_rows
FROM matched GROUP BY ALL
"""

WEATHER_GAPS_SQL = f"""
WITH uncovered AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS gap
    FROM range(TIMESTAMP '2009-01-01', TIMESTAMP '2015-01-01', INTERVAL 1 HOUR) grid(hour)
    ANTI JOIN {PAIRED_WEATHER_SQL} ON hour = date_trunc('hour', weather_timestamp)
)
SELECT min(hour) AS first_hour, max(hour) AS last_hour, count(DISTINCT hour) AS hours, count(ts) AS readings
FROM uncovered LEFT JOIN pzs_readings ON hour = date_trunc('hour', ts) GROUP BY gap
"""
