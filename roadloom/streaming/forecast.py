"""Streaming speed forecast for each sensor's next 15-minute segment."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadloom.functions.measures import sum_agg_exprs
from roadloom.functions.time import timestamp_literal
from roadloom.models.learning import TRAINING_END
from roadloom.models.live_speed import (
    LIVE_TOTALS,
    LiveSpeedModel,
    aggregate_live_totals,
)
from roadloom.sources.keyed_table import KeyedTable
from roadloom.sources.stored_table import Delivery
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.job import StreamJob

_KEY = ("sensor_id", "segment_start")
_SCHEMA = (
    "sensor_id bigint, segment_start timestamp_ntz, velocity double, predicted_next double, "
    "speed_sum double, speed_count bigint, closing_sum double, closing_count bigint"
)


class LiveSpeedForecast(StreamJob):
    """Forecasts each speed-only sensor's next segment with a saved model, rescoring as new readings arrive.

    ``train_live_model`` saves the model to ``model_path``. Segments before ``since`` are not scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        since: datetime = TRAINING_END,
    ):
        super().__init__(root)
        self._model = LiveSpeedModel(spark, model_path)
        self._since = since
        self.forecasts = KeyedTable(
            spark, f"{root}/forecasts", _SCHEMA, _KEY, settings={"since": since}
        )

    def stream(self, inbox: Inbox) -> DataFrame:
        readings = inbox.watch("aba_readings").select("sensor_id", "ts", "velocity")
        return readings.filter(col("ts") >= timestamp_literal(self._since))

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        self.forecasts.update(aggregate_live_totals(batch), self._combine, delivery)

    def result(self) -> DataFrame:
        return self.forecasts.read().drop(*LIVE_TOTALS)

    def _combine(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = stored.select(updates.columns).unionByName(updates).groupBy(*_KEY)
        return self._model.forecast(grouped.agg(*sum_agg_exprs(LIVE_TOTALS)))
