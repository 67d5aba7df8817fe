"""Speed model for real-time inference, using only the current segment's totals and saved training artifacts.

A late-arriving reading therefore affects only the forecast made from its own segment.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.measures import mean_speed, speed_agg_exprs
from roadloom.functions.time import timestamp_literal, next_segment_start, segment_start
from roadloom.models.learning import apply_residual_correction, ridge, train
from roadloom.models.profile import DailyProfile
from roadloom.models.situations import closing_speed
from roadloom.operators.segments import (
    filter_attributable,
    with_segment_number,
    value_at_offset,
)
from roadloom.sources.scratch import materialize

LIVE_TOTALS = ("speed_sum", "speed_count", "closing_sum", "closing_count")


def aggregate_live_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings with a measured speed into ``LIVE_TOTALS`` per sensor and 15-minute segment."""
    valid_readings = filter_attributable(readings).filter(col("velocity") > 0)
    return valid_readings.groupBy(
        "sensor_id", segment_start("ts").alias("segment_start")
    ).agg(
        *speed_agg_exprs(),
        F.sum(closing_speed()).alias("closing_sum"),
        count(closing_speed()).alias("closing_count"),
    )


def train_live_model(readings: DataFrame, path: str, until: datetime) -> None:
    """Train on readings with a timestamp before ``until`` and save the model to ``path``."""
    segments = with_segment_number(
        aggregate_live_totals(readings.filter(col("ts") < timestamp_literal(until)))
    ).withColumn("velocity", mean_speed())
    segments = materialize(
        segments.withColumn(
            "next_velocity", value_at_offset("velocity", SEGMENT_MINUTES)
        )
    )
    profile = DailyProfile(readings.sparkSession, f"{path}/profile", SEGMENT_MINUTES)
    profile.fit(segments, "segment_start", "velocity")
    velocity = col("velocity")
    next_velocity = col("next_velocity")
    samples = materialize(
        _describe(
            segments.filter(next_velocity.isNotNull()), profile, velocity, next_velocity
        )
    )
    train(samples, list(_feature_columns()), next_velocity - velocity, ridge()).save(
        f"{path}/regression"
    )


class LiveSpeedModel:
    """The model saved to ``path`` by ``train_live_model``, loaded once and reused for scoring."""

    def __init__(self, spark: SparkSession, path: str):
        self._profile = DailyProfile(spark, f"{path}/profile", SEGMENT_MINUTES)
        self._regression = PipelineModel.load(f"{path}/regression")

    def forecast(self, totals: DataFrame) -> DataFrame:
        """Add each segment's mean ``velocity`` and ``predicted_next``, the forecast for the next segment."""
        scored = self._regression.transform(
            _describe(totals.withColumn("velocity", mean_speed()), self._profile)
        )
        return scored.select(
            *totals.columns,
            "velocity",
            apply_residual_correction("velocity").alias("predicted_next"),
        )


def _describe(
    segments: DataFrame,
    profile: DailyProfile,
    leave_out_now: Column | None = None,
    leave_out_next: Column | None = None,
) -> DataFrame:
    df = profile.attach(segments, col("segment_start"), "now", leave_out_now)
    df = profile.attach(df, next_segment_start("segment_start"), "next", leave_out_next)
    return df.withColumns(
        {name: coalesce(expr, lit(0.0)) for name, expr in _feature_columns().items()}
    )


def _feature_columns() -> dict[str, Column]:
    velocity = col("velocity")
    to_usual = col("now.usual") - velocity
    return {
        "to_closing": try_divide("closing_sum", "closing_count") - velocity,
        "to_usual": to_usual,
        "to_usual_if_sparse": to_usual / col("speed_count"),
        "above_mean": greatest(velocity - col("now.sensor_mean"), lit(0.0)),
        "usual_change": col("next.usual") - col("now.usual"),
        "expected_change": col("next.expected") - col("now.expected"),
        "to_expected": col("next.expected") - velocity,
    }
