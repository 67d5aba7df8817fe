"""Multi-horizon speed forecasts beyond the next 15-minute segment, with one model per horizon."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.time import (
    MINUTES_PER_HOUR,
    minutes_to_interval,
    timestamp_literal,
)
from roadloom.models.learning import TRAINING_END
from roadloom.models.next_segment import forecast_speeds, speed_rmse, train_speed_model
from roadloom.models.situations import (
    build_segments_with_area,
    build_samples_by_horizon,
)
from roadloom.session import run_concurrently
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.tables import Tables


def evaluate_horizons(forecasts: DataFrame) -> DataFrame:
    """Return the number of ``targets``, the forecast ``rmse`` and the persistence baseline's RMSE per horizon."""
    return forecasts.groupBy("horizon_minutes").agg(
        count("target_velocity").alias("targets"),
        speed_rmse("predicted").alias("rmse"),
        speed_rmse("velocity").alias("persistence_rmse"),
    )


def multi_horizon_speed_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
    horizons: Sequence[int] = (30, 60),
) -> DataFrame:
    """Forecast speed at each of the ``horizons`` (in minutes) from every counting-sensor segment in the test period.

    Models are saved under ``output`` and reloaded for scoring. Error metrics are written to the ``errors`` table.
    """
    if not horizons or any(
        minutes % SEGMENT_MINUTES or not 0 < minutes <= 24 * MINUTES_PER_HOUR
        for minutes in horizons
    ):
        raise ValueError(
            f"horizons must be whole quarter hours up to a day, not {horizons!r}"
        )
    tables, output = Tables(spark, data_dir), output or create_scratch_folder(
        spark, "horizon-forecast"
    )
    segments = build_segments_with_area(tables.pzs, tables.positions)
    samples_by_horizon = build_samples_by_horizon(
        segments, tables.weather, sorted(set(horizons))
    )

    def train_and_forecast(minutes: int) -> DataFrame:
        samples = samples_by_horizon[minutes]
        path = f"{output}/model_{minutes}"
        train_speed_model(samples, training_end).save(path)
        samples = samples.withColumn(
            "segment_start", col("target_start") - minutes_to_interval(minutes)
        )
        test_samples = samples.filter(
            col("segment_start") >= timestamp_literal(training_end)
        )
        horizon = lit(minutes).alias("horizon_minutes")
        forecasts = forecast_speeds(PipelineModel.load(path), test_samples)
        return forecasts.select(
            "sensor_id",
            "segment_start",
            horizon,
            "velocity",
            "target_velocity",
            "predicted",
        )

    forecasts = materialize(
        reduce(
            DataFrame.union,
            run_concurrently(spark, train_and_forecast, samples_by_horizon),
        )
    )
    evaluate_horizons(forecasts).write.parquet(f"{output}/errors")
    return forecasts
