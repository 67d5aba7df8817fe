"""Forecasts for the next 15-minute segment: speed, and the probability that an operator would label it a jam."""

from datetime import datetime

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, sqrt

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.time import minutes_to_interval, timestamp_literal
from roadloom.models.learning import (
    TRAINING_END,
    apply_residual_correction,
    ridge,
    train,
)
from roadloom.models.situations import (
    ALL_FEATURES,
    build_samples,
    build_segments_with_area,
    build_samples_for_horizon,
)
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.tables import Tables, Weather
from roadloom.traffic.jams import aggregate_segment_labels

_JAM_FEATURES = ("velocity", *ALL_FEATURES)


def train_speed_model(
    situations: DataFrame,
    until: datetime | None,
    estimator: Estimator | None = None,
    features: tuple[str, ...] = ALL_FEATURES,
) -> PipelineModel:
    """Fit the change from current to target speed. If ``until`` is set, use only targets that start before it."""
    train_samples = situations.filter(col("target_velocity").isNotNull())
    if until:
        train_samples = train_samples.filter(
            col("target_start") < timestamp_literal(until)
        )
    return train(
        train_samples,
        features,
        col("target_velocity") - col("velocity"),
        estimator or ridge(),
    )


def select_test_samples(situations: DataFrame, start: datetime) -> DataFrame:
    """Return the test set: samples whose target starts at or after ``start`` and has a non-null speed."""
    return situations.filter(
        (col("target_start") >= timestamp_literal(start))
        & col("target_velocity").isNotNull()
    )


def forecast_speeds(model: PipelineModel, situations: DataFrame) -> DataFrame:
    """Add the ``predicted`` speed of each sample's target segment."""
    return model.transform(situations).select(
        *situations.columns, apply_residual_correction("velocity").alias("predicted")
    )


def speed_rmse(prediction_col: str) -> Column:
    """Return an aggregate expression for the RMSE of ``prediction_col`` against ``target_velocity``."""
    return sqrt(avg((col(prediction_col) - col("target_velocity")) ** 2))


def label_samples(
    segments: DataFrame, weather: Weather, labels: DataFrame
) -> DataFrame:
    """Build and materialize the samples whose target segment has a ``jam`` label.

    ``segments`` is the output of ``build_segments_with_area``. Labels are joined before features are added, while the
    rows are still narrow and retain their partitioning from the aggregation.
    """
    target_labels = aggregate_segment_labels(labels).withColumn(
        "segment_start", col("segment_start") - minutes_to_interval(SEGMENT_MINUTES)
    )
    labelled_segments = segments.join(
        target_labels, ["sensor_id", "segment_start"], "left"
    )
    samples = build_samples_for_horizon(labelled_segments, weather, SEGMENT_MINUTES)
    return materialize(samples.filter(col("jam").isNotNull()))


def train_jam_model(labelled_samples: DataFrame, until: datetime) -> PipelineModel:
    """Train a jam classifier on operator labels for targets that start before ``until``."""
    train_samples = labelled_samples.filter(
        col("target_start") < timestamp_literal(until)
    )
    classifier = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    return train(
        train_samples, _JAM_FEATURES, col("jam"), classifier, anchors=(0.0, 1.0)
    )


def forecast_jams(model: PipelineModel, situations: DataFrame) -> DataFrame:
    """Add the ``probability`` of a jam in each sample's target segment."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(situations).select(*situations.columns, probability)


def speed_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train, save and reload a speed model, then forecast every test-period segment that has a preceding segment."""
    tables = Tables(spark, data_dir)
    path = f"{output or create_scratch_folder(spark, 'speed-forecast')}/model"
    samples = build_samples(tables.pzs, tables.positions, tables.weather)
    train_speed_model(samples, training_end).save(path)
    return forecast_speeds(
        PipelineModel.load(path), select_test_samples(samples, training_end)
    ).select(
        "sensor_id",
        col("target_start").alias("segment_start"),
        col("target_velocity").alias("velocity"),
        col("velocity").alias("previous_velocity"),
        "predicted",
    )


def jam_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train, save and reload a jam model, then forecast every labelled segment in the test period."""
    tables = Tables(spark, data_dir)
    path = f"{output or create_scratch_folder(spark, 'jam-forecast')}/model"
    segments = build_segments_with_area(tables.pzs, tables.positions)
    labelled_samples = label_samples(
        segments, tables.weather, tables.load("jam_labels")
    )
    train_jam_model(labelled_samples, training_end).save(path)
    forecasts = forecast_jams(
        PipelineModel.load(path),
        labelled_samples.filter(col("target_start") >= timestamp_literal(training_end)),
    )
    return forecasts.select(
        "sensor_id", col("target_start").alias("segment_start"), "jam", "probability"
    )
