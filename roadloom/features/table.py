"""The feature table: vehicle count, mean speed, weather, position and completeness per sensor and time segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod

from roadloom.domain import COUNTING_SENSOR_TYPE, SEGMENT_MINUTES, validate_interval
from roadloom.functions.measures import completeness, mean_speed, reading_agg_exprs
from roadloom.functions.time import segment_number, start_of_segment
from roadloom.operators.enrichment import Enrichment, enrich_readings
from roadloom.operators.segments import (
    MEAN_SPEED_SQL,
    QUARTER_HOUR_SQL,
    filter_attributable,
    aggregate_segment_totals,
)
from roadloom.operators.weather import PAIRED_WEATHER_SQL
from roadloom.sources.tables import Tables, Weather

# Feature table columns in output order, followed by the key columns in sort order.
FEATURE_COLUMNS = (
    "sensor_id",
    "timestamp",
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "latitude",
    "longitude",
    "completeness",
)
FEATURE_KEY = (
    "timestamp",
    "sensor_id",
    "rainfall",
    "temperature",
    "latitude",
    "longitude",
)

PREVIEW_ROWS = 200


def build_features(
    readings: DataFrame,
    positions: DataFrame,
    weather: Weather,
    minutes: int = SEGMENT_MINUTES,
    by_time: bool = False,
) -> DataFrame:
    """Build the feature table for all sensors in ``readings`` in one scan, shuffling only partial aggregates.

    ``registration`` sums the vehicle counts, ``velocity`` is the mean measured speed or 0.0, and ``completeness`` is
    the reading count as a percentage of the expected one per minute. See ``roadloom.operators.enrichment`` for how
    position and weather are joined.

    If ``by_time`` is set, the totals are range-partitioned by time and sensor before enrichment, so ordering the
    result by ``FEATURE_KEY`` does not shuffle the wider feature rows.
    """
    validate_interval(minutes)
    totals = aggregate_segment_totals(readings, minutes)
    if by_time:
        totals = totals.repartitionByRange("segment_start", "sensor_id")
    enriched = Enrichment.of(positions, weather).attach(totals)
    return with_measures(enriched, minutes).select(*FEATURE_COLUMNS)


def build_features_per_interval(
    readings: DataFrame,
    positions: DataFrame,
    weather: Weather,
    intervals: Sequence[int],
) -> DataFrame:
    """Build features for each segment length in a single scan, tagging rows with ``interval_minutes``."""
    if not intervals:
        raise ValueError("at least one interval is needed")
    for minutes in intervals:
        validate_interval(minutes)
    per_interval = with_epoch_minute(readings).withColumn(
        "interval_minutes", explode(lit(sorted(set(intervals))))
    )
    enriched = Enrichment.of(positions, weather).attach(
        aggregate_by_interval(per_interval)
    )
    return with_measures(enriched, col("interval_minutes")).select(
        "interval_minutes", *FEATURE_COLUMNS
    )


def with_epoch_minute(readings: DataFrame) -> DataFrame:
    """Filter to attributable readings and add the epoch ``minute``, from which any segment is cheap to derive."""
    return filter_attributable(readings).withColumn("minute", segment_number("ts", 1))


def aggregate_by_interval(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate like ``aggregate_segment_totals``, using each row's ``minute`` and ``interval_minutes`` columns."""
    first_minute = (col("minute") - pmod("minute", "interval_minutes")).alias(
        "first_minute"
    )
    totals = readings.groupBy(*by, "sensor_id", "interval_minutes", first_minute).agg(
        *reading_agg_exprs()
    )
    return totals.withColumn("segment_start", start_of_segment("first_minute", 1)).drop(
        "first_minute"
    )


def with_measures(
    totals: DataFrame, minutes: int | Column = SEGMENT_MINUTES
) -> DataFrame:
    """Add ``velocity`` and ``completeness`` to totals."""
    return totals.withColumns(
        {"velocity": mean_speed(), "completeness": completeness("readings", minutes)}
    )


def get_earliest_rows(features: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest feature rows. Each task keeps only its top ``limit`` rows, which avoids a full sort."""
    return features.orderBy(*FEATURE_KEY).limit(limit)


def segment_features(
    spark: SparkSession,
    data_dir: str,
    sensor_type: str = COUNTING_SENSOR_TYPE,
    minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Build the feature table for one sensor type. Defaults to counting sensors and 15-minute segments."""
    tables = Tables(spark, data_dir)
    return build_features(
        tables.of_type(sensor_type), tables.positions, tables.weather, minutes
    )


def feature_preview(
    spark: SparkSession,
    data_dir: str,
    sensor_type: str = COUNTING_SENSOR_TYPE,
    minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Return the first 200 rows of ``segment_features`` to preview the table before writing it."""
    return get_earliest_rows(segment_features(spark, data_dir, sensor_type, minutes))


def multi_interval_features(
    spark: SparkSession, data_dir: str, intervals: Sequence[int] = (7, 15, 40, 59)
) -> DataFrame:
    """Build the counting sensors' features at several segment lengths, for comparing forecast accuracy."""
    tables = Tables(spark, data_dir)
    return build_features_per_interval(
        tables.pzs, tables.positions, tables.weather, intervals
    )


def enriched_readings(
    spark: SparkSession,
    data_dir: str,
    sensor_type: str = COUNTING_SENSOR_TYPE,
    minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Enrich each reading of a sensor type with its segment, position and weather, without aggregating."""
    validate_interval(minutes)
    tables = Tables(spark, data_dir)
    return enrich_readings(
        tables.of_type(sensor_type), tables.positions, tables.weather, minutes
    )


# Joins before aggregating. ``readings`` must include ``interval_minutes``; ``keys`` are extra grouping columns.
FEATURES_SQL = f"""
SELECT {{keys}} sensor_id, timestamp, sum(registration)::{{count_type}} AS registration, {MEAN_SPEED_SQL} AS velocity,
       rainfall, temperature, latitude, longitude,
       round(count(*)::DOUBLE / any_value(interval_minutes) * 100)::BIGINT AS completeness
FROM (SELECT *, time_bucket(to_minutes(interval_minutes), ts, TIMESTAMP '1970-01-01') AS timestamp
      FROM ({{readings}}) WHERE ts IS NOT NULL)
JOIN sensor_positions USING (sensor_id)
LEFT JOIN {PAIRED_WEATHER_SQL} ON date_trunc('hour', weather_timestamp) = date_trunc('hour', timestamp)
GROUP BY ALL
"""

SEGMENT_FEATURES_SQL = FEATURES_SQL.format(
    keys="",
    count_type="BIGINT",
    readings="SELECT *, 15 AS interval_minutes FROM pzs_readings",
)

FEATURE_PREVIEW_SQL = f"""
{SEGMENT_FEATURES_SQL}
ORDER BY timestamp, sensor_id, rainfall NULLS FIRST, temperature NULLS FIRST,
         latitude NULLS FIRST, longitude NULLS FIRST
LIMIT 200
"""

MULTI_INTERVAL_FEATURES_SQL = FEATURES_SQL.format(
    keys="interval_minutes,",
    count_type="BIGINT",
    readings="SELECT *, unnest([7, 15, 40, 59]) AS interval_minutes FROM pzs_readings",
)

ENRICHED_READINGS_SQL = f"""
SELECT sensor_id, {QUARTER_HOUR_SQL} AS timestamp, registration, velocity, -1 AS completeness,
       latitude, longitude, temperature, rainfall
FROM pzs_readings
JOIN sensor_positions USING (sensor_id)
LEFT JOIN {PAIRED_WEATHER_SQL} ON date_trunc('hour', weather_timestamp) = date_trunc('hour', ts)
WHERE ts IS NOT NULL
"""
