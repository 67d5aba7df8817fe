"""Enrich readings or their segment totals with position and weather data.

Each reading is inner-joined to all position rows for its sensor and left-joined to all weather rows for the hour in
which its segment starts. A feature row aggregates the joined rows by sensor, segment, weather and position. Duplicate
position or weather rows therefore inflate the sums, and conflicting ones produce extra rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from roadloom.domain import SEGMENT_MINUTES, WEATHER_SERIES
from roadloom.functions.time import MINUTES_PER_HOUR, segment_start
from roadloom.operators.segments import filter_attributable
from roadloom.operators.skew import Lookup
from roadloom.operators.weather import (
    count_hourly_weather_pairs,
    join_hourly,
    join_weather_series,
)
from roadloom.session import run_concurrently
from roadloom.sources.scratch import stored
from roadloom.sources.tables import Weather

# Sentinel for individual readings, whose completeness has not been computed yet.
COMPLETENESS_UNKNOWN = -1


def enrich_readings(
    readings: DataFrame,
    positions: DataFrame,
    weather: Weather,
    minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Join each reading to all matching position and weather rows, with the segment start as ``timestamp``."""
    segmented = filter_attributable(readings).select(
        "sensor_id",
        segment_start("ts", minutes).alias("timestamp"),
        "registration",
        "velocity",
    )
    with_position = Lookup(
        positions.select("sensor_id", "latitude", "longitude"), "sensor_id"
    ).join(segmented)
    hourly_weather = join_weather_series(weather).select(
        segment_start("weather_timestamp", MINUTES_PER_HOUR).alias("hour"),
        *WEATHER_SERIES
    )
    enriched = Lookup(hourly_weather, "hour").join(
        with_position.withColumn("hour", segment_start("timestamp", MINUTES_PER_HOUR)),
        "left",
    )
    completeness = lit(COMPLETENESS_UNKNOWN).alias("completeness")
    return enriched.select(
        *segmented.columns, completeness, "latitude", "longitude", *WEATHER_SERIES
    )


@dataclass(frozen=True)
class Enrichment:
    """Position and weather lookup tables for enriching segment totals.

    All readings in a sensor's segment match the same rows. It is therefore enough to aggregate first, join each
    distinct position and weather row once, and multiply by its duplicate count. This avoids the reading-level join.
    """

    positions: DataFrame
    weather: DataFrame

    @classmethod
    def of(cls, positions: DataFrame, weather: Weather) -> "Enrichment":
        """Build the lookup tables by counting duplicates in the raw position and weather tables."""
        return cls(
            _count_position_duplicates(positions), count_hourly_weather_pairs(weather)
        )

    def with_positions(self, positions: DataFrame) -> "Enrichment":
        """Return a copy with the given positions and the same weather."""
        return Enrichment(_count_position_duplicates(positions), self.weather)

    def materialized(self) -> "Enrichment":
        """Return a copy with both tables materialized, for jobs that enrich many batches."""
        return Enrichment(
            *run_concurrently(
                self.weather.sparkSession, stored, [self.positions, self.weather]
            )
        )

    def attach(self, totals: DataFrame, keep_unplaced: bool = False) -> DataFrame:
        """Join the lookup tables, scale totals by duplicate counts, and rename ``segment_start`` to ``timestamp``.

        If ``keep_unplaced`` is set, segments of sensors without a position are kept with null ``readings``.
        """
        with_position = Lookup(self.positions, "sensor_id").join(
            totals, "left" if keep_unplaced else "inner"
        )
        enriched = join_hourly(with_position, self.weather)
        multiplier = col("position_copies") * coalesce("weather_copies", lit(1))
        # Duplicates scale the speed sum and speed count equally, so the mean is unchanged and neither needs scaling.
        scaled = enriched.withColumns(
            {name: col(name) * multiplier for name in ("readings", "registration")}
        )
        return scaled.drop("position_copies", "weather_copies").withColumnRenamed(
            "segment_start", "timestamp"
        )


def _count_position_duplicates(positions: DataFrame) -> DataFrame:
    return positions.groupBy("sensor_id", "latitude", "longitude").agg(
        count("*").alias("position_copies")
    )
