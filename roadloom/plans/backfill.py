"""Backfill weather revisions into a published segment table without reprocessing the readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from roadloom.domain import WEATHER_SERIES
from roadloom.functions.columns import any_of
from roadloom.functions.time import MINUTES_PER_HOUR, utc_date, segment_start
from roadloom.ingest.weather_lines import GOOD_WEATHER_LINES_SQL, parse_weather_lines
from roadloom.operators.segments import (
    ATTRIBUTABLE_SQL,
    QUARTER_HOUR_SQL,
    aggregate_segment_totals,
)
from roadloom.operators.weather import (
    HOURLY_MAXIMA_SQL,
    aggregate_hourly_maxima,
    join_hourly,
)
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Tables, Weather

# For each series, a row stores the current value, the originally published value and the current value's source line ID.
_SCHEMA = (
    "sensor_id bigint, segment_start timestamp_ntz, readings bigint, "
    "temperature double, published_temperature double, temperature_line_id bigint, "
    "rainfall double, published_rainfall double, rainfall_line_id bigint, day date"
)
_PUBLICATION = Delivery("publication")


class PublishedSegments:
    """Quarter-hour segments with hourly weather, stored at ``path`` and partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, ["day"])

    def publish(self, readings: DataFrame, weather: Weather) -> None:
        """Write the segments with each series' hourly maximum. No-op if the table is already published."""
        if self.table.includes(_PUBLICATION):
            return
        segments = join_hourly(
            aggregate_segment_totals(readings), aggregate_hourly_maxima(weather)
        ).withColumn("day", utc_date("segment_start"))
        for name in WEATHER_SERIES:
            segments = segments.withColumns(
                {f"published_{name}": col(name), f"{name}_line_id": lit(None)}
            )
        self.table.replace(segments, _PUBLICATION)

    def revise(self, weather_lines: DataFrame) -> None:
        """Apply revisions from raw weather file lines, rewriting only the day partitions that have newer revisions."""
        revisions = materialize(get_latest_hourly_revisions(weather_lines))
        candidate_partitions = self.table.partitions_of(
            revisions.select(utc_date("hour").alias("day"))
        )
        candidates = join_hourly(self.table.read(candidate_partitions), revisions)
        changed_partitions = self.table.partitions_of(
            candidates.filter(any_of(map(_is_newer_revision, WEATHER_SERIES)))
        )
        if changed_partitions:
            segments = join_hourly(self.table.read(changed_partitions), revisions)
            for name in WEATHER_SERIES:
                segments = segments.withColumns(_revised_columns(name))
            self.table.replace(segments)

    def segments(self) -> DataFrame:
        """Return the current rows; ``revised`` flags those whose weather differs from the originally published values."""
        is_revised = any_of(
            ~col(name).eqNullSafe(col(f"published_{name}")) for name in WEATHER_SERIES
        )
        return self.table.read().select(
            "sensor_id",
            "segment_start",
            "readings",
            *WEATHER_SERIES,
            is_revised.alias("revised"),
        )


def get_latest_hourly_revisions(weather_lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` and ``wert`` of the last valid line with a non-null value, per ``hour`` and series."""
    valid_lines = parse_weather_lines(weather_lines).filter(
        col("reason").isNull() & col("wert").isNotNull()
    )
    return valid_lines.groupBy(
        segment_start("datum", MINUTES_PER_HOUR).alias("hour")
    ).agg(
        *(
            F.max(when(col("series") == name, struct("line_id", "wert"))).alias(
                f"{name}_revision"
            )
            for name in WEATHER_SERIES
        )
    )


def _is_newer_revision(series: str) -> Column:
    incoming_line_id = col(f"{series}_revision.line_id")
    applied_line_id = col(f"{series}_line_id")
    return incoming_line_id.isNotNull() & (
        applied_line_id.isNull() | (incoming_line_id > applied_line_id)
    )


def _revised_columns(series: str) -> dict[str, Column]:
    return {
        column: when(
            _is_newer_revision(series), col(f"{series}_revision")[field]
        ).otherwise(col(column))
        for column, field in ((series, "wert"), (f"{series}_line_id", "line_id"))
    }


def weather_revision_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the counting sensors' segments, apply the revised weather files and return the table.

    A rerun with the same ``output`` skips the readings and applies its revisions on top of the earlier ones.
    """
    tables = Tables(spark, data_dir)
    published = PublishedSegments(
        spark, output or create_scratch_folder(spark, "published-segments")
    )
    published.publish(tables.pzs, tables.weather)
    published.revise(tables.load("weather_lines"))
    return published.segments()


REVISED_SEGMENTS_SQL = f"""
WITH revisions AS (
    SELECT date_trunc('hour', datum) AS hour, arg_max(wert, line_id) FILTER (series = 'temperature') AS temperature,
           arg_max(wert, line_id) FILTER (series = 'rainfall') AS rainfall
    FROM ({GOOD_WEATHER_LINES_SQL}) WHERE wert IS NOT NULL GROUP BY ALL
),
segments AS (
    SELECT sensor_id, {QUARTER_HOUR_SQL} AS segment_start, date_trunc('hour', ts) AS hour, count(*) AS readings
    FROM pzs_readings WHERE {ATTRIBUTABLE_SQL} GROUP BY ALL
)
SELECT sensor_id, segment_start, readings, coalesce(r.temperature, p.temperature) AS temperature,
       coalesce(r.rainfall, p.rainfall) AS rainfall,
       (coalesce(r.temperature, p.temperature) IS DISTINCT FROM p.temperature)
           OR (coalesce(r.rainfall, p.rainfall) IS DISTINCT FROM p.rainfall) AS revised
FROM segments LEFT JOIN {HOURLY_MAXIMA_SQL} p USING (hour) LEFT JOIN revisions r USING (hour)
"""
