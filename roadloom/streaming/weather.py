"""Join segments from streaming readings with streaming weather data, regardless of which arrives first."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from roadloom.domain import WEATHER_SERIES
from roadloom.functions.measures import mean_speed, speed_agg_exprs, sum_agg_exprs
from roadloom.functions.time import MINUTES_PER_HOUR, floor_timestamp, segment_start
from roadloom.operators.segments import filter_attributable
from roadloom.operators.weather import (
    pivot_max_by_time,
    join_hourly,
    union_weather_series,
)
from roadloom.sources.keyed_table import HourSet, KeyedTable
from roadloom.sources.scratch import cached
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Weather
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.job import StreamJob

_KEY = ("sensor_id", "segment_start")
_TOTALS = ("readings", "speed_sum", "speed_count")
_SEGMENTS_SCHEMA = (
    "sensor_id bigint, segment_start timestamp_ntz, readings bigint, velocity double, temperature double, "
    "rainfall double, speed_sum double, speed_count bigint"
)


class LiveWeatherSegments(StreamJob):
    """Maintains weather-enriched 15-minute segments for speed-only sensors, updating them when weather arrives late.

    A segment gets the hourly maximum of each weather series, using only timestamps present in both series. Each batch
    upserts the segments that have new readings and the stored segments in hours that have new weather observations.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.observations = StoredTable(
            spark, f"{root}/weather", "series string, datum timestamp_ntz, wert double"
        )
        self.segments = KeyedTable(spark, f"{root}/segments", _SEGMENTS_SCHEMA, _KEY)

    def stream(self, inbox: Inbox) -> DataFrame:
        """Union the speed, temperature and rainfall streams. Weather rows have a non-null ``series``."""
        readings = filter_attributable(inbox.watch("aba_readings"))
        speeds = readings.select(
            "sensor_id", segment_start("ts").alias("segment_start"), "velocity"
        )
        weather = union_weather_series(
            Weather(inbox.watch("temperature_series"), inbox.watch("rainfall_series"))
        )
        return speeds.unionByName(weather, allowMissingColumns=True)

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        if self.segments.versions.includes(delivery):
            return
        aggregated = batch.groupBy("sensor_id", "segment_start", "series", "datum").agg(
            count("*").alias("readings"),
            *speed_agg_exprs(),
            F.max("wert").alias("wert"),
        )
        with cached(
            aggregated.withColumn(
                "hour",
                floor_timestamp(coalesce("segment_start", "datum"), MINUTES_PER_HOUR),
            )
        ) as updates:
            speed_updates = updates.filter(col("series").isNull())
            weather_updates = updates.filter(col("series").isNotNull())
            self.observations.append(
                weather_updates, delivery, condense=_max_per_series_and_time
            )
            stored = self.segments.read_hours(HourSet(updates, "hour")).withColumn(
                "hour", floor_timestamp("segment_start", MINUTES_PER_HOUR)
            )
            with_new_weather = stored.join(weather_updates, "hour", "left_semi")
            with_new_readings = stored.join(weather_updates, "hour", "left_anti").join(
                speed_updates, list(_KEY), "left_semi"
            )
            partial_totals = [
                df.select(*_KEY, *_TOTALS)
                for df in (with_new_weather, with_new_readings, speed_updates)
            ]
            merged = (
                reduce(DataFrame.union, partial_totals)
                .groupBy(*_KEY)
                .agg(*sum_agg_exprs(_TOTALS))
            )
            self.segments.upsert(
                join_hourly(
                    merged.withColumn("velocity", mean_speed()), self._weather()
                ),
                delivery,
            )

    def result(self) -> DataFrame:
        return self.segments.read().drop("speed_sum", "speed_count")

    def _weather(self) -> DataFrame:
        observations = _max_per_series_and_time(self.observations.read())
        pivoted = pivot_max_by_time(
            observations, col("datum"), count("*").alias("series")
        )
        complete_by_hour = pivoted.filter(col("series") == len(WEATHER_SERIES)).groupBy(
            segment_start("datum", MINUTES_PER_HOUR).alias("hour")
        )
        return complete_by_hour.agg(
            *(F.max(name).alias(name) for name in WEATHER_SERIES)
        )


def _max_per_series_and_time(observations: DataFrame) -> DataFrame:
    return observations.groupBy("series", "datum").agg(F.max("wert").alias("wert"))
