"""Time bucketing for readings: segment assignment, the segment calendar and local-day aggregation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from roadloom.domain import (
    LOCAL_TIMEZONE,
    SEGMENT_MINUTES,
    STUDY_END,
    STUDY_START,
    validate_interval,
)
from roadloom.features.table import with_measures
from roadloom.functions.measures import reading_agg_exprs
from roadloom.functions.time import (
    EPOCH,
    epoch_millis,
    hour_key,
    in_period,
    local_day,
    local_day_minutes,
    next_segment_start,
    segment_start,
    start_of_segment,
)
from roadloom.operators.segments import (
    ATTRIBUTABLE_SQL,
    MEAN_SPEED_SQL,
    QUARTER_HOUR_SQL,
    READINGS_SQL,
    filter_attributable,
)
from roadloom.sources.tables import Tables


def assign_segments(readings: DataFrame, minutes: int) -> DataFrame:
    """Derive the segment start, next segment start, weather hour key and epoch milliseconds per timestamped reading."""
    validate_interval(minutes)
    return readings.select(
        "sensor_id", "ts", segment_start("ts", minutes).alias("segment_start")
    ).withColumns(
        {
            "next_segment_start": next_segment_start("segment_start", minutes),
            "hour_key": hour_key("segment_start"),
            "epoch_ms": epoch_millis("ts"),
        }
    )


def align_to_segment_bounds(
    minutes: int, start: datetime = STUDY_START, end: datetime = STUDY_END
) -> tuple[datetime, datetime]:
    """Expand the period ``[start, end)`` to segment boundaries."""
    duration = timedelta(minutes=minutes)
    return start - (start - EPOCH) % duration, end + (EPOCH - end) % duration


def build_segment_grid(
    spark: SparkSession,
    minutes: int,
    start: datetime = STUDY_START,
    end: datetime = STUDY_END,
) -> DataFrame:
    """Generate a ``segment_start`` row for every segment that overlaps ``[start, end)``."""
    index_bounds = (
        (bound - EPOCH) // timedelta(minutes=minutes)
        for bound in align_to_segment_bounds(minutes, start, end)
    )
    return spark.range(*index_bounds).select(
        start_of_segment("id", minutes).alias("segment_start")
    )


def build_segment_calendar(
    readings: DataFrame,
    minutes: int = SEGMENT_MINUTES,
    start: datetime = STUDY_START,
    end: datetime = STUDY_END,
) -> DataFrame:
    """Count ``readings`` and distinct ``sensors`` for every segment in the period, including empty segments."""
    validate_interval(minutes)
    counts = (
        readings.filter(in_period("ts", *align_to_segment_bounds(minutes, start, end)))
        .groupBy(segment_start("ts", minutes).alias("segment_start"))
        .agg(count("*").alias("readings"), count_distinct("sensor_id").alias("sensors"))
    )
    grid = build_segment_grid(readings.sparkSession, minutes, start, end)
    grid = grid.withColumn(
        "next_segment_start", next_segment_start("segment_start", minutes)
    )
    return grid.join(counts, "segment_start", "left").fillna(0)


def aggregate_by_local_day(readings: DataFrame, zone: str) -> DataFrame:
    """Aggregate traffic per sensor and calendar day in ``zone``. Completeness uses the DST-adjusted day length."""
    daily_totals = (
        filter_attributable(readings)
        .groupBy("sensor_id", local_day("ts", zone).alias("local_day"))
        .agg(*reading_agg_exprs())
    )
    daily_totals = daily_totals.withColumn(
        "day_minutes", local_day_minutes("local_day", zone)
    )
    return with_measures(daily_totals, col("day_minutes")).select(
        "sensor_id",
        "local_day",
        "day_minutes",
        "readings",
        "registration",
        "velocity",
        "completeness",
    )


def segment_assignment(
    spark: SparkSession, data_dir: str, minutes: int = 7
) -> DataFrame:
    """Assign speed-only readings to segments. The default length does not divide an hour evenly."""
    return assign_segments(Tables(spark, data_dir).aba, minutes)


def segment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage across both sensor types for each 15-minute segment of the study period."""
    return build_segment_calendar(Tables(spark, data_dir).readings)


def local_day_totals(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute the counting sensors' daily totals in local time."""
    return aggregate_by_local_day(Tables(spark, data_dir).pzs, zone)


SEGMENT_ASSIGNMENT_SQL = """
SELECT sensor_id, ts, time_bucket(INTERVAL 7 MINUTE, ts, TIMESTAMP '1970-01-01') AS segment_start,
       segment_start + INTERVAL 7 MINUTE AS next_segment_start, strftime(segment_start, '%Y-%m-%d %H') AS hour_key,
       (epoch_us(ts) - (epoch_us(ts) % 1000 + 1000) % 1000) // 1000 AS epoch_ms
FROM aba_readings WHERE ts IS NOT NULL
"""

SEGMENT_CALENDAR_SQL = f"""
SELECT segment_start, segment_start + INTERVAL 15 MINUTE AS next_segment_start,
       count(ts) AS readings, count(DISTINCT sensor_id) AS sensors
FROM range(TIMESTAMP '2009-01-01', TIMESTAMP '2015-01-01', INTERVAL 15 MINUTE) grid(segment_start)
LEFT JOIN {READINGS_SQL} ON {QUARTER_HOUR_SQL} = segment_start
GROUP BY ALL
"""

LOCAL_DAY_TOTALS_SQL = f"""
WITH local AS (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', ts))::DATE AS local_day
    FROM pzs_readings WHERE {ATTRIBUTABLE_SQL}
)
SELECT sensor_id, local_day,
       ((epoch(timezone('Europe/Berlin', (local_day + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Berlin', local_day::TIMESTAMP))) / 60)::INTEGER AS day_minutes,
       count(*) AS readings, sum(registration)::BIGINT AS registration, {MEAN_SPEED_SQL} AS velocity,
       round(count(*)::DOUBLE / day_minutes * 100)::BIGINT AS completeness
FROM local GROUP BY sensor_id, local_day
"""
