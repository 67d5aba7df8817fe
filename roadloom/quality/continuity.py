"""Daily completeness metrics and outage detection for sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, explode, lag

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.measures import count_distinct_minutes
from roadloom.functions.time import (
    MINUTES_PER_DAY,
    utc_date,
    minutes_to_interval,
    in_period,
    segment_number,
    segment_start,
)
from roadloom.operators.segments import (
    ATTRIBUTABLE_SQL,
    QUARTER_HOUR_SQL,
    READINGS_SQL,
    filter_attributable,
)
from roadloom.operators.skew import repartition_for_fan_out
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables

_SENSOR_KEY = ("sensor_type", "sensor_id")


def measure_daily_coverage(readings: DataFrame) -> DataFrame:
    """Count each sensor's readings, covered minutes and covered segments for every day on which any sensor reported."""
    segments = (
        filter_attributable(readings)
        .groupBy(*_SENSOR_KEY, segment_start("ts").alias("segment_start"))
        .agg(
            count("*").alias("readings"),
            count_distinct_minutes(SEGMENT_MINUTES).alias("minutes"),
        )
    )
    daily_counts = materialize(
        segments.groupBy(*_SENSOR_KEY, utc_date("segment_start").alias("day")).agg(
            F.sum("readings").alias("readings"),
            F.sum("minutes").alias("covered_minutes"),
            count("*").alias("covered_segments"),
            count_if(col("minutes") == SEGMENT_MINUTES).alias("full_segments"),
        )
    )
    # Collecting the distinct days into one array is safe: a century takes only 150 kilobytes.
    days = daily_counts.select("day").distinct().agg(collect_list("day")).scalar()
    expected = repartition_for_fan_out(
        daily_counts.select(*_SENSOR_KEY).distinct(), *_SENSOR_KEY
    ).withColumn("days", days)
    expected = expected.select(*_SENSOR_KEY, explode("days").alias("day"))
    zero_filled = expected.join(daily_counts, [*_SENSOR_KEY, "day"], "left").fillna(0)
    return zero_filled.withColumn("coverage", col("covered_minutes") / MINUTES_PER_DAY)


def find_outages(readings: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Find gaps longer than ``max_gap_minutes`` between a sensor's consecutive readings within the study period.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's min and max timestamps are sorted.
    """
    buckets = (
        filter_attributable(readings)
        .filter(in_period("ts"))
        .groupBy(*_SENSOR_KEY, segment_start("ts", max_gap_minutes).alias("stretch"))
        .agg(F.min("ts").alias("next_seen"), F.max("ts").alias("latest"))
    )
    last_seen = lag("latest").over(
        Window.partitionBy(*_SENSOR_KEY).orderBy("next_seen")
    )
    gaps = buckets.select(*_SENSOR_KEY, last_seen.alias("last_seen"), "next_seen")
    outages = gaps.filter(
        col("next_seen") - col("last_seen") > minutes_to_interval(max_gap_minutes)
    )
    return outages.withColumn(
        "missing_segments",
        segment_number("next_seen") - segment_number("last_seen") - 1,
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per sensor and day, including days on which the sensor has no readings."""
    return measure_daily_coverage(Tables(spark, data_dir).readings)


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages longer than 30 minutes for the maintenance crew."""
    return find_outages(Tables(spark, data_dir).readings)


DAILY_COMPLETENESS_SQL = f"""
WITH segments AS (
    SELECT sensor_type, sensor_id, ts::DATE AS day, {QUARTER_HOUR_SQL} AS segment_start, count(*) AS n,
           count(DISTINCT date_trunc('minute', ts)) AS minutes
    FROM {READINGS_SQL} WHERE {ATTRIBUTABLE_SQL} GROUP BY ALL
),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT day) FROM segments)) AS day
    FROM (SELECT DISTINCT sensor_type, sensor_id FROM segments)
)
SELECT sensor_type, sensor_id, day, coalesce(sum(n), 0)::BIGINT AS readings,
       coalesce(sum(minutes), 0)::BIGINT AS covered_minutes, count(n) AS covered_segments,
       count(*) FILTER (minutes = 15) AS full_segments, coalesce(sum(minutes), 0) / 1440 AS coverage
FROM expected LEFT JOIN segments USING (sensor_type, sensor_id, day) GROUP BY ALL
"""

SENSOR_OUTAGES_SQL = f"""
SELECT sensor_type, sensor_id, lag(ts) OVER (PARTITION BY sensor_type, sensor_id ORDER BY ts) AS last_seen,
       ts AS next_seen, epoch_us(ts) // 900000000 - epoch_us(last_seen) // 900000000 - 1 AS missing_segments
FROM {READINGS_SQL} WHERE sensor_id IS NOT NULL AND year(ts) BETWEEN 2009 AND 2014
QUALIFY ts > last_seen + INTERVAL 30 MINUTE
"""
