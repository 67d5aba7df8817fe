"""Live status table with the latest reading for each sensor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from roadloom.functions.time import MINUTES_PER_HOUR, minutes_to_interval
from roadloom.operators.segments import filter_attributable
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import union_readings
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.job import StreamJob


class SensorBoard(StreamJob):
    """Tracks each sensor's latest reading and flags sensors that lag far behind the latest overall as ``silent``.

    Readings with an event time after their arrival time are ignored, since one bad clock would otherwise make all
    other sensors appear silent. State is bounded at one row per sensor, so unlike the other jobs this one uses Spark's
    state store.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, root: str, silent_minutes: int = MINUTES_PER_HOUR
    ):
        super().__init__(root)
        self._silent_minutes = silent_minutes
        schema = "sensor_type string, sensor_id bigint, readings bigint, last_ts timestamp_ntz, last_velocity double"
        self.board = StoredTable(spark, f"{root}/board", schema, rebalance=False)

    def stream(self, inbox: Inbox) -> DataFrame:
        readings = union_readings(
            inbox.watch("pzs_readings"), inbox.watch("aba_readings")
        )
        valid_readings = filter_attributable(readings).filter(
            col("ts") <= col("received_at")
        )
        latest_reading = F.max(struct("ts", "received_at", "velocity"))
        return valid_readings.groupBy("sensor_id", "sensor_type").agg(
            count("*").alias("readings"),
            latest_reading["ts"].alias("last_ts"),
            latest_reading["velocity"].alias("last_velocity"),
        )

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        # Each batch is a full snapshot, so overwriting is idempotent. Skipping a replay would lose Spark's state update.
        self.board.replace(batch)

    def result(self) -> DataFrame:
        statuses = self.board.read()
        latest_ts = statuses.agg(F.max("last_ts")).scalar()
        return statuses.withColumn(
            "silent",
            latest_ts - col("last_ts") > minutes_to_interval(self._silent_minutes),
        )
