"""Detect persistent level shifts in sensor speeds, e.g. after a physical impact, recalibration or new speed limit.

History from before the change point biases every forecast for the sensor, even though each reading looks valid.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    row_number,
    try_divide,
    var_pop,
)

from roadloom.functions.time import utc_date
from roadloom.operators.segments import aggregate_segment_means
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables
from roadloom.traffic.congestion import FREE_FLOW_QUANTILE

_SENSOR_KEY = ("sensor_type", "sensor_id")


def compute_daily_levels(readings: DataFrame, min_segments: int = 8) -> DataFrame:
    """Compute each sensor's ``level`` for every ``day`` with at least ``min_segments`` measured quarter hours.

    The level is the log of the day's free-flow speed, which is robust to congestion. The sensor's own mean is
    subtracted, as is that day's network-wide effect, such as that of rain.
    """
    speeds = aggregate_segment_means(
        readings.filter(col("velocity") > 0), by=("sensor_type",)
    )
    daily = (
        # Segments per sensor are bounded by the time range. They are cheaper to shuffle than partial percentiles.
        speeds.repartition(*_SENSOR_KEY)
        .groupBy(*_SENSOR_KEY, utc_date("segment_start").alias("day"))
        .agg(
            count("*").alias("segments"),
            log(percentile("velocity", FREE_FLOW_QUANTILE)).alias("log_speed"),
        )
        .filter(col("segments") >= min_segments)
    )
    deviation = col("log_speed") - avg("log_speed").over(
        Window.partitionBy(*_SENSOR_KEY)
    )
    daily = materialize(daily.select(*_SENSOR_KEY, "day", deviation.alias("departure")))
    # Use the median so that sensors with a level shift don't bias the baseline for the others.
    baseline = daily.groupBy("day").agg(
        percentile_approx("departure", 0.5).alias("common")
    )
    return daily.join(baseline, "day").select(
        *_SENSOR_KEY, "day", (col("departure") - col("common")).alias("level")
    )


def find_level_shifts(
    levels: DataFrame,
    min_days: int = 3,
    min_change: float = 0.05,
    min_explained: float = 0.8,
) -> DataFrame:
    """Find each sensor's most likely change point: the ``shift_day`` that best splits its daily levels in two.

    Each side needs at least ``min_days``. ``speed_ratio`` is the speed after the shift divided by the speed before,
    and ``explained`` is the fraction of variance in the daily levels that the shift explains. A shift is
    ``suspicious`` if it reaches both ``min_change`` and ``min_explained``.
    """
    sensor_window = Window.partitionBy(*_SENSOR_KEY)
    preceding_window = sensor_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = col("days_before")
    days_after = col("days_after")
    splits = levels.select(
        *_SENSOR_KEY,
        col("day").alias("shift_day"),
        count("*").over(preceding_window).alias("days_before"),
        (count("*").over(sensor_window) - count("*").over(preceding_window)).alias(
            "days_after"
        ),
        (avg("level").over(sensor_window) - avg("level").over(preceding_window)).alias(
            "shortfall"
        ),
        var_pop("level").over(sensor_window).alias("variance"),
    ).filter(least(days_before, days_after) >= min_days)
    explained = try_divide(col("shortfall") ** 2 * days_before / days_after, "variance")
    scored = splits.withColumns(
        {
            "speed_ratio": exp(
                col("shortfall") * (days_before + days_after) / days_after
            ),
            "explained": coalesce(explained, lit(0.0)),
        }
    )
    ranked = scored.withColumn(
        "rank", row_number().over(sensor_window.orderBy(desc("explained"), "shift_day"))
    )
    best_splits = ranked.filter(col("rank") == 1).drop("rank", "shortfall", "variance")
    is_suspicious = (F.abs(col("speed_ratio") - 1) >= min_change) & (
        col("explained") >= min_explained
    )
    return best_splits.withColumn("suspicious", is_suspicious)


def speed_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each sensor's speed level shifted, for both sensor types."""
    return find_level_shifts(compute_daily_levels(Tables(spark, data_dir).readings))
