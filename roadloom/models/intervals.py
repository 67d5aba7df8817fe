"""Prediction intervals for speed forecasts, calibrated on residuals from held-out days.

Uses split conformal prediction. Errors are much larger in disrupted traffic, so margins are calibrated separately for
each traffic ``state``.
"""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from roadloom.functions.time import in_period
from roadloom.models.learning import TRAINING_END
from roadloom.models.next_segment import (
    forecast_speeds,
    select_test_samples,
    train_speed_model,
)
from roadloom.models.situations import build_samples
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.tables import Tables

# The traffic state is the sensor's mean speed minus its current speed, bucketed by this width (km/h) and clamped to
# this range.
_STATE_BUCKET_WIDTH = 5
_STATE_BUCKETS = range(-2, 4)


def calibrate_intervals(
    forecasts: DataFrame, confidence: float = 0.9, min_errors: int = 100
) -> DataFrame:
    """Return per-``state`` margins ``below`` and ``above`` the forecast at the given ``confidence`` level.

    States with fewer than ``min_errors`` residuals fall back to the margins pooled over all states. Margins are null
    if there are no residuals at all.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence!r}")
    tail = (1 - confidence) / 2
    margins = percentile_approx(
        col("target_velocity") - col("predicted"), [tail, 1 - tail]
    ).alias("margins")
    error_stats = materialize(
        forecasts.rollup(_state_bucket().alias("state")).agg(
            margins, count("*").alias("errors")
        )
    )
    pooled_margins = (
        error_stats.filter(col("state").isNull()).select("margins").scalar()
    )
    states = forecasts.sparkSession.range(
        _STATE_BUCKETS.start, _STATE_BUCKETS.stop, numPartitions=1
    ).toDF("state")
    state_margins = states.join(
        error_stats.filter(col("errors") >= min_errors), "state", "left"
    )
    effective_margins = coalesce("margins", pooled_margins)
    return state_margins.select(
        "state",
        (-effective_margins[0]).alias("below"),
        effective_margins[1].alias("above"),
    )


def with_prediction_intervals(forecasts: DataFrame, margins: DataFrame) -> DataFrame:
    """Add non-negative ``lower`` and ``upper`` bounds that enclose the forecast."""
    # Safe to broadcast: the margins table has one row per state.
    joined = forecasts.withColumn("state", _state_bucket()).join(
        broadcast(margins), "state"
    )
    predicted = col("predicted")
    has_margins = col("below").isNotNull()
    lower = greatest(least(predicted - col("below"), predicted), lit(0.0))
    upper = greatest(predicted + col("above"), predicted)
    bounds = when(has_margins, lower).alias("lower"), when(has_margins, upper).alias(
        "upper"
    )
    return joined.select(*forecasts.columns, *bounds)


def speed_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
    calibration_days: int = 2,
) -> DataFrame:
    """Forecast the counting sensors' speeds with 90% prediction intervals.

    The last ``calibration_days`` before ``training_end`` are held out as the calibration set. The model and margins
    are saved, then reloaded to forecast the segments in the test period.
    """
    tables = Tables(spark, data_dir)
    path = output or create_scratch_folder(spark, "speed-intervals")
    samples = build_samples(tables.pzs, tables.positions, tables.weather)
    calibration_start = training_end - timedelta(days=calibration_days)
    train_speed_model(samples, calibration_start).save(f"{path}/model")
    forecasts = forecast_speeds(
        PipelineModel.load(f"{path}/model"),
        select_test_samples(samples, calibration_start),
    )
    calibrate_intervals(
        forecasts.filter(in_period("target_start", calibration_start, training_end))
    ).write.parquet(f"{path}/margins")
    return with_prediction_intervals(
        select_test_samples(forecasts, training_end),
        spark.read.parquet(f"{path}/margins"),
    ).select(
        "sensor_id",
        col("target_start").alias("segment_start"),
        col("target_velocity").alias("velocity"),
        "predicted",
        "lower",
        "upper",
    )


def _state_bucket() -> Column:
    return greatest(
        least(floor(col("to_mean") / _STATE_BUCKET_WIDTH), lit(_STATE_BUCKETS[-1])),
        lit(_STATE_BUCKETS[0]),
    )
