"""Joins, unions and aggregations of the temperature and rainfall series.

Weather data scales with the date range, not the number of sensors. It is materialized once, sized and then broadcast,
because shuffling by hour would concentrate the whole network's segments in a few hundred tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from roadloom.domain import WEATHER_SERIES
from roadloom.functions.time import MINUTES_PER_HOUR, segment_start
from roadloom.operators.skew import Lookup
from roadloom.sources.tables import Weather


def join_weather_series(weather: Weather) -> DataFrame:
    """Inner join the two series on timestamp, returning ``weather_timestamp``, ``temperature`` and ``rainfall``."""
    temperature, rainfall = _rename_value_columns(weather)
    return temperature.join(rainfall, "datum").withColumnRenamed(
        "datum", "weather_timestamp"
    )


def build_weather_timeline(weather: Weather) -> DataFrame:
    """Return the result of ``join_weather_series`` sorted by timestamp for display."""
    return join_weather_series(weather).orderBy("weather_timestamp")


def count_hourly_weather_pairs(weather: Weather) -> DataFrame:
    """Count each distinct value pair of ``join_weather_series`` per ``hour``, as ``weather_copies``.

    Duplicates are pre-aggregated before the join, so repeated observations do not cause join fan-out.
    """
    temperature, rainfall = (
        series.groupBy("datum", name).agg(count("*").alias(f"{name}_copies"))
        for name, series in zip(WEATHER_SERIES, _rename_value_columns(weather))
    )
    return (
        temperature.join(rainfall, "datum")
        .groupBy(
            segment_start("datum", MINUTES_PER_HOUR).alias("hour"), *WEATHER_SERIES
        )
        .agg(
            F.sum(col("temperature_copies") * col("rainfall_copies")).alias(
                "weather_copies"
            )
        )
    )


def union_weather_series(weather: Weather) -> DataFrame:
    """Union both series in long format (``series``, ``datum``, ``wert``), dropping rows with a null timestamp."""
    temperature, rainfall = (
        series.select(lit(name).alias("series"), "datum", "wert")
        for name, series in zip(WEATHER_SERIES, weather)
    )
    return temperature.unionByName(rainfall).filter(col("datum").isNotNull())


def pivot_max_by_time(
    observations: DataFrame, time_col: Column, *agg_exprs: Column
) -> DataFrame:
    """Pivot ``union_weather_series`` output to one row per ``time_col`` value, with each series' maximum as a column."""
    max_exprs = (
        F.max(when(col("series") == name, col("wert"))).alias(name)
        for name in WEATHER_SERIES
    )
    return observations.groupBy(time_col).agg(*max_exprs, *agg_exprs)


def aggregate_hourly_maxima(weather: Weather) -> DataFrame:
    """Return each series' maximum per ``hour``, including hours where only one series has data."""
    return pivot_max_by_time(
        union_weather_series(weather),
        segment_start("datum", MINUTES_PER_HOUR).alias("hour"),
    )


def join_hourly(
    segments: DataFrame, hourly: DataFrame, time_col: str = "segment_start"
) -> DataFrame:
    """Left join ``segments`` to ``hourly`` on the ``hour`` containing each segment's ``time_col``."""
    return (
        Lookup(hourly, "hour")
        .join(
            segments.withColumn("hour", segment_start(time_col, MINUTES_PER_HOUR)),
            "left",
        )
        .drop("hour")
    )


def _rename_value_columns(weather: Weather) -> list[DataFrame]:
    return [
        series.select("datum", col("wert").alias(name))
        for name, series in zip(WEATHER_SERIES, weather)
    ]


PAIRED_WEATHER_SQL = """(
    SELECT t.datum AS weather_timestamp, t.wert AS temperature, r.wert AS rainfall
    FROM temperature_series t JOIN rainfall_series r ON t.datum = r.datum
)"""
HOURLY_MAXIMA_SQL = """(
    SELECT hour, temperature, rainfall
    FROM (SELECT date_trunc('hour', datum) AS hour, max(wert) AS temperature FROM temperature_series GROUP BY ALL)
    FULL JOIN (SELECT date_trunc('hour', datum) AS hour, max(wert) AS rainfall FROM rainfall_series GROUP BY ALL)
    USING (hour)
)"""
