"""Streaming jobs that maintain aggregates per sensor and time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.measures import (
    mean_speed,
    measured_speed,
    speed_agg_exprs,
    sum_agg_exprs,
)
from roadloom.functions.time import MINUTES_PER_HOUR, minutes_to_interval, segment_start
from roadloom.operators.enrichment import Enrichment
from roadloom.operators.segments import filter_attributable
from roadloom.plans.refresh import FeatureStore
from roadloom.sources.keyed_table import KeyedTable
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import SCHEMAS, Tables
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.job import StreamJob

_SPEED_TOTALS = ("speed_sum", "speed_count")
_SIDE_TABLES = ("sensor_positions", "temperature_series", "rainfall_series")


class LiveFeatures(StreamJob):
    """Maintains the feature table from counting-sensor readings, enriched with positions and weather from ``tables``.

    When the position or weather files change, the next batch also refreshes the affected stored segments.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Tables,
        minutes: int = SEGMENT_MINUTES,
    ):
        super().__init__(root)
        self.store = FeatureStore(spark, f"{root}/features", minutes)
        self._tables = tables
        self._side_files, self._enrichment = None, None

    def stream(self, inbox: Inbox) -> DataFrame:
        return filter_attributable(inbox.watch("pzs_readings")).select(
            "sensor_id", "ts", "registration", "velocity"
        )

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        side_files = [self._tables.files(name) for name in _SIDE_TABLES]
        if side_files != self._side_files:
            self._side_files, self._enrichment = side_files, Enrichment.of(
                self._tables.positions, self._tables.weather
            )
        self.store.add(batch, self._enrichment, delivery)

    def result(self) -> DataFrame:
        return self.store.features()


class OnTimeSegments(StreamJob):
    """Aggregates on-time counting-sensor readings into 15-minute segments and stores late arrivals in ``late``.

    The deadline is ``deadline_minutes`` after the segment start. Lateness depends only on a reading's event time
    (``ts``) and arrival time (``received_at``), not on processing time.
    """

    def __init__(self, spark: SparkSession, root: str, deadline_minutes: int = 45):
        super().__init__(root)
        self._deadline_minutes = deadline_minutes
        schema = (
            "sensor_id bigint, segment_start timestamp_ntz, on_time bigint, late bigint, registration bigint, "
            "velocity double, speed_sum double, speed_count bigint"
        )
        settings = {"deadline_minutes": deadline_minutes}
        self.segments = KeyedTable(
            spark, f"{root}/segments", schema, ["sensor_id", "segment_start"], settings
        )
        self.late = StoredTable(
            spark, f"{root}/late", SCHEMAS["pzs_readings"], settings=settings
        )

    def stream(self, inbox: Inbox) -> DataFrame:
        readings = filter_attributable(inbox.watch("pzs_readings")).withColumn(
            "segment_start", segment_start("ts")
        )
        deadline = col("segment_start") + minutes_to_interval(self._deadline_minutes)
        return readings.withColumn("is_late", col("received_at") > deadline)

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        self.late.append(batch.filter("is_late"), delivery)
        is_on_time = ~col("is_late")
        totals = (
            batch.withColumns(
                {
                    name: when(is_on_time, col(name))
                    for name in ("registration", "velocity")
                }
            )
            .groupBy("sensor_id", "segment_start")
            .agg(
                count_if(is_on_time).alias("on_time"),
                count_if("is_late").alias("late"),
                F.sum("registration").alias("registration"),
                *speed_agg_exprs(),
            )
        )
        self.segments.update(totals, self._combine, delivery)

    def result(self) -> DataFrame:
        return self.segments.read().drop(*_SPEED_TOTALS)

    @staticmethod
    def _combine(stored: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = (
            stored.drop("velocity")
            .unionByName(updates)
            .groupBy("sensor_id", "segment_start")
        )
        totals = grouped.agg(
            *sum_agg_exprs(["on_time", "late", "registration", *_SPEED_TOTALS])
        )
        return totals.withColumn("velocity", mean_speed())


class SlidingSpeed(StreamJob):
    """Tracks each speed-only sensor's mean and minimum measured speed over one-hour windows sliding every 15 minutes.

    State is stored per 15-minute segment, so a reading updates one row instead of four. Windows are aggregated on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        schema = (
            "sensor_id bigint, segment_start timestamp_ntz, readings bigint, speed_sum double, speed_count bigint, "
            "min_velocity double"
        )
        self.quarters = KeyedTable(
            spark, f"{root}/quarters", schema, ["sensor_id", "segment_start"]
        )

    def stream(self, inbox: Inbox) -> DataFrame:
        readings = filter_attributable(inbox.watch("aba_readings"))
        return readings.select(
            "sensor_id", segment_start("ts").alias("segment_start"), "velocity"
        )

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        key_cols = "sensor_id", "segment_start"
        totals = batch.groupBy(*key_cols).agg(
            count("*").alias("readings"),
            *speed_agg_exprs(),
            F.min(measured_speed()).alias("min_velocity"),
        )
        self.quarters.update(
            totals,
            lambda stored, updates: self._added_up(
                stored.unionByName(updates), *key_cols
            ),
            delivery,
        )

    def result(self) -> DataFrame:
        window = F.window(
            "segment_start", f"{MINUTES_PER_HOUR} minutes", f"{SEGMENT_MINUTES} minutes"
        )
        # Repartition before expanding into windows, so each segment is shuffled once instead of four times.
        windowed_segments = (
            self.quarters.read()
            .repartition("sensor_id")
            .withColumn("window_start", window["start"])
        )
        window_end = (
            col("window_start") + minutes_to_interval(MINUTES_PER_HOUR)
        ).alias("window_end")
        velocity = mean_speed().alias("velocity")
        window_totals = self._added_up(windowed_segments, "sensor_id", "window_start")
        return window_totals.select(
            "sensor_id",
            "window_start",
            window_end,
            "readings",
            velocity,
            "min_velocity",
        )

    @staticmethod
    def _added_up(df: DataFrame, *key_cols: str) -> DataFrame:
        min_velocity = F.min("min_velocity").alias("min_velocity")
        return df.groupBy(*key_cols).agg(
            *sum_agg_exprs(["readings", *_SPEED_TOTALS]), min_velocity
        )
