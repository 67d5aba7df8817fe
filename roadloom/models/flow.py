"""Hourly traffic flow models (vehicles per minute): multi-day forecasts, and estimates for speed-only sensors."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    try_divide,
)

from roadloom.functions.time import MINUTES_PER_HOUR, timestamp_literal
from roadloom.models.learning import (
    TRAINING_END,
    apply_residual_correction,
    ridge,
    train,
)
from roadloom.models.profile import DailyProfile, assign_sensor_areas
from roadloom.operators.segments import aggregate_segment_means
from roadloom.operators.skew import Lookup
from roadloom.operators.weather import aggregate_hourly_maxima, join_hourly
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.tables import Tables, Weather


def aggregate_hourly_traffic(readings: DataFrame) -> DataFrame:
    """Return the mean measured ``flow`` and ``velocity`` per ``sensor_id`` and ``hour_start``; either may be null."""
    return aggregate_segment_means(readings, MINUTES_PER_HOUR).withColumnRenamed(
        "segment_start", "hour_start"
    )


class _FlowModel(ABC):
    """Base class combining a daily flow profile with a residual regression, both saved under ``path``.

    Features are scaled by the base forecast because factors such as rain or road speed have a multiplicative rather
    than an additive effect on flow.
    """

    def __init__(
        self, spark: SparkSession, path: str, positions: DataFrame, weather: Weather
    ):
        self._profile = DailyProfile(spark, f"{path}/profile", MINUTES_PER_HOUR)
        self._regression_path = f"{path}/regression"
        self._positions = positions
        self._weather = weather

    def fit(self, hourly_traffic: DataFrame) -> None:
        """Fit and save the model. Expects materialized ``aggregate_hourly_traffic`` output with no null flows."""
        self._profile.fit(hourly_traffic, "hour_start", "flow")
        samples = materialize(self._describe(hourly_traffic, leave_out=col("flow")))
        train(
            samples, list(self._influences()), col("flow") - col("start"), ridge()
        ).save(self._regression_path)

    def predict(self, hourly_traffic: DataFrame) -> DataFrame:
        """Add the saved model's ``predicted`` flow and a ``baseline``, the sensor's mean flow in the training data."""
        scored = PipelineModel.load(self._regression_path).transform(
            self._describe(hourly_traffic)
        )
        baseline = col("profile.sensor_mean").alias("baseline")
        return scored.select(
            *hourly_traffic.columns,
            baseline,
            apply_residual_correction("start").alias("predicted"),
        )

    @abstractmethod
    def _start(self) -> Column:
        """Return the base forecast that the regression corrects."""

    def _influences(self) -> dict[str, Column]:
        return {
            "by_scale": lit(1.0),
            "by_area": col("area_level") - 1,
            "by_rain": log1p(greatest("rainfall", lit(0.0))),
            "by_frost": (col("temperature") <= 0).cast("double"),
        }

    def _describe(
        self, hourly_traffic: DataFrame, leave_out: Column | None = None
    ) -> DataFrame:
        df = self._profile.attach(
            hourly_traffic, col("hour_start"), "profile", leave_out
        )
        df = df.join(self._area_levels(), "sensor_id", "left")
        df = join_hourly(df, aggregate_hourly_maxima(self._weather), "hour_start")
        df = df.withColumn("start", coalesce(self._start(), lit(0.0)))
        features = {
            name: col("start") * coalesce(factor, lit(0.0))
            for name, factor in self._influences().items()
        }
        return df.withColumns(features)

    def _area_levels(self) -> DataFrame:
        """Return each located sensor's leave-one-out mean area level, smoothed with one pseudo-observation of 1."""
        sensors = assign_sensor_areas(self._positions).join(
            self._profile.levels(), "sensor_id", "left"
        )
        area_totals = sensors.groupBy("area").agg(
            F.sum("level").alias("levels"), count("level").alias("sensors")
        )
        peer_count = col("sensors") - col("level").isNotNull().cast("int")
        level = (col("levels") - coalesce("level", lit(0.0)) + 1) / (peer_count + 1)
        return (
            Lookup(area_totals, "area")
            .join(sensors)
            .select("sensor_id", level.alias("area_level"))
        )


class FlowForecaster(_FlowModel):
    """Forecasts a counting sensor's flow from its daily profile, its area and hourly weather."""

    def _start(self) -> Column:
        return col("profile.usual")

    def _influences(self) -> dict[str, Column]:
        return super()._influences() | {
            "by_network": try_divide("profile.expected", "profile.usual") - 1
        }


class FlowEstimator(_FlowModel):
    """Estimates the flow at any sensor from the network's daily profile, the sensor's speeds, area and weather."""

    def _start(self) -> Column:
        return col("profile.network_mean")

    def _influences(self) -> dict[str, Column]:
        road_speed = avg("velocity").over(Window.partitionBy("sensor_id"))
        usual_speed = avg("velocity").over(
            Window.partitionBy("sensor_id", hour("hour_start"))
        )
        return super()._influences() | {
            "by_road_speed": log(road_speed),
            "by_usual_speed": usual_speed / road_speed - 1,
            "by_speed": least(col("velocity") / road_speed, lit(1.0)) - 1,
        }


def flow_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train and save a flow model, then forecast all hours from ``training_end`` onward for sensors seen in training.

    Readings after the training period are not used as features.
    """
    tables = Tables(spark, data_dir)
    path = output or create_scratch_folder(spark, "flow-forecast")
    hourly_traffic = materialize(
        aggregate_hourly_traffic(tables.pzs).drop("velocity").dropna()
    )
    is_training = col("hour_start") < timestamp_literal(training_end)
    model = FlowForecaster(spark, path, tables.positions, tables.weather)
    model.fit(hourly_traffic.filter(is_training))
    return model.predict(hourly_traffic.filter(~is_training)).filter(
        col("baseline").isNotNull()
    )


def aba_flow_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the hourly flow at speed-only sensors using a saved model trained on counting sensors.

    Sites with both sensor types are held out of training, so their ``measured_flow`` can be used for evaluation.
    """
    tables = Tables(spark, data_dir)
    path = output or create_scratch_folder(spark, "flow-estimate")
    pzs_hourly = materialize(aggregate_hourly_traffic(tables.pzs))
    model = FlowEstimator(spark, path, tables.positions, tables.weather)
    model.fit(
        materialize(
            pzs_hourly.dropna().join(
                tables.aba.select("sensor_id").distinct(), "sensor_id", "left_anti"
            )
        )
    )
    estimates = model.predict(
        aggregate_hourly_traffic(tables.aba).drop("flow").dropna()
    )
    measured_flows = pzs_hourly.select(
        "sensor_id", "hour_start", col("flow").alias("measured_flow")
    )
    return estimates.join(measured_flows, ["sensor_id", "hour_start"], "left").select(
        "sensor_id",
        "hour_start",
        "velocity",
        "measured_flow",
        col("predicted").alias("estimated_flow"),
    )
