"""Feature tables with exactly one row per sensor and segment, even when the input has duplicate or missing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, max_by, sequence, when

from roadloom.domain import SEGMENT_MINUTES, WEATHER_SERIES, validate_interval
from roadloom.features.table import FEATURE_COLUMNS
from roadloom.functions.columns import floor_div
from roadloom.functions.measures import (
    completeness,
    count_distinct_minutes,
    mean_speed,
    reading_agg_exprs,
)
from roadloom.functions.time import (
    MINUTES_PER_HOUR,
    MICROS_PER_MINUTE,
    minutes_to_interval,
    epoch_micros,
    segment_number,
    segment_start,
    start_of_segment,
)
from roadloom.operators.instants import LATEST_VERSIONS_SQL, get_latest_versions
from roadloom.operators.places import SENSOR_LOCATIONS_SQL, get_sensor_coordinates
from roadloom.operators.segments import (
    ATTRIBUTABLE_SQL,
    MEAN_SPEED_SQL,
    QUARTER_HOUR_SQL,
    aggregate_segment_totals,
)
from roadloom.operators.skew import Lookup
from roadloom.operators.weather import (
    HOURLY_MAXIMA_SQL,
    pivot_max_by_time,
    aggregate_hourly_maxima,
    join_hourly,
    union_weather_series,
)
from roadloom.sources.tables import Tables, Weather


def build_clean_features(
    readings_df: DataFrame,
    positions_df: DataFrame,
    weather: Weather,
    minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Build features from the latest version of each reading, one location per sensor and hourly weather maxima.

    Completeness counts distinct minutes with a reading, so it never exceeds 100. Sensors with no location are dropped.
    """
    validate_interval(minutes)
    totals_df = (
        get_latest_versions(readings_df)
        .groupBy("sensor_id", segment_start("ts", minutes).alias("timestamp"))
        .agg(
            *reading_agg_exprs(),
            completeness(count_distinct_minutes(minutes), minutes).alias(
                "completeness"
            ),
        )
    )
    joined_df = totals_df.withColumn("velocity", mean_speed()).join(
        get_sensor_coordinates(positions_df), "sensor_id"
    )
    return join_hourly(joined_df, aggregate_hourly_maxima(weather), "timestamp").select(
        *FEATURE_COLUMNS
    )


def get_latest_weather(
    weather: Weather, max_age_minutes: int = 3 * MINUTES_PER_HOUR
) -> DataFrame:
    """Return the latest value and timestamp (``..._at``) of each weather series as of each ``segment_start``.

    Values older than ``max_age_minutes`` are excluded. Each observation is exploded into the few 15-minute segments it
    is valid for. This turns the as-of join with the readings into an equi-join against a lookup table whose size
    depends only on the weather data.
    """
    first_valid_segment = -floor_div(
        -epoch_micros("datum"), SEGMENT_MINUTES * MICROS_PER_MINUTE
    )
    exploded_df = (
        pivot_max_by_time(union_weather_series(weather), col("datum"))
        .withColumns(
            {
                "first": first_valid_segment,
                "last": segment_number(
                    col("datum") + minutes_to_interval(max_age_minutes)
                ),
            }
        )
        .withColumn(
            "number",
            explode(when(col("first") <= col("last"), sequence("first", "last"))),
        )
    )
    agg_exprs = []
    for name in WEATHER_SERIES:
        observed_at = when(col(name).isNotNull(), col("datum"))
        agg_exprs += [
            max_by(name, observed_at).alias(name),
            F.max(observed_at).alias(f"{name}_at"),
        ]
    return (
        exploded_df.groupBy("number")
        .agg(*agg_exprs)
        .withColumn("segment_start", start_of_segment("number"))
        .drop("number")
    )


def with_latest_weather(segments_df: DataFrame, weather: Weather) -> DataFrame:
    """Left join 15-minute segments with the output of ``get_latest_weather``."""
    return Lookup(get_latest_weather(weather), "segment_start").join(
        segments_df, "left"
    )


def clean_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute features for counting sensors from deduplicated input."""
    tables = Tables(spark, data_dir)
    return build_clean_features(tables.pzs, tables.positions, tables.weather)


def latest_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join segment speeds with weather, forward-filling weather gaps of up to three hours."""
    tables = Tables(spark, data_dir)
    speeds_df = aggregate_segment_totals(tables.pzs).select(
        "sensor_id", "segment_start", mean_speed().alias("velocity")
    )
    return with_latest_weather(speeds_df, tables.weather).select(
        *speeds_df.columns, "temperature", "temperature_at", "rainfall", "rainfall_at"
    )


CLEAN_SEGMENT_FEATURES_SQL = f"""
SELECT sensor_id, {QUARTER_HOUR_SQL} AS timestamp, sum(registration)::BIGINT AS registration,
       {MEAN_SPEED_SQL} AS velocity, rainfall, temperature, latitude, longitude,
       round(count(DISTINCT date_trunc('minute', ts))::DOUBLE / 15 * 100)::BIGINT AS completeness
FROM {LATEST_VERSIONS_SQL}
JOIN {SENSOR_LOCATIONS_SQL} USING (sensor_id)
LEFT JOIN {HOURLY_MAXIMA_SQL} ON hour = date_trunc('hour', ts)
GROUP BY ALL
"""

LATEST_WEATHER_FEATURES_SQL = f"""
WITH segments AS (
    SELECT sensor_id, {QUARTER_HOUR_SQL} AS segment_start, {MEAN_SPEED_SQL} AS velocity
    FROM pzs_readings WHERE {ATTRIBUTABLE_SQL} GROUP BY ALL
),
t AS (SELECT datum, max(wert) AS wert FROM temperature_series WHERE wert IS NOT NULL GROUP BY ALL),
r AS (SELECT datum, max(wert) AS wert FROM rainfall_series WHERE wert IS NOT NULL GROUP BY ALL)
SELECT sensor_id, segment_start, velocity,
       if(t.datum >= segment_start - INTERVAL 3 HOUR, t.wert, NULL) AS temperature,
       if(t.datum >= segment_start - INTERVAL 3 HOUR, t.datum, NULL) AS temperature_at,
       if(r.datum >= segment_start - INTERVAL 3 HOUR, r.wert, NULL) AS rainfall,
       if(r.datum >= segment_start - INTERVAL 3 HOUR, r.datum, NULL) AS rainfall_at
FROM segments ASOF LEFT JOIN t ON segment_start >= t.datum ASOF LEFT JOIN r ON segment_start >= r.datum
"""
