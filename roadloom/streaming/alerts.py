"""Slow-traffic alerts based on sessions of slow readings, which are extended and merged as data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    sequence,
    struct,
)

from roadloom.domain import JAM_SPEED_THRESHOLD, validate_jam_limit
from roadloom.functions.measures import is_jammed
from roadloom.functions.time import (
    MINUTES_PER_HOUR,
    minutes_to_interval,
    floor_timestamp,
    segment_start,
)
from roadloom.operators.segments import filter_attributable
from roadloom.operators.spans import merge_spans
from roadloom.sources.keyed_table import HourSet, KeyedTable
from roadloom.sources.scratch import cached
from roadloom.sources.stored_table import Delivery
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.job import StreamJob

_KEY = ("sensor_id", "first_ts", "last_ts")
_SCHEMA = "sensor_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, readings bigint, min_velocity double"


class SlowTrafficAlerts(StreamJob):
    """Groups each counting sensor's slow readings into sessions (``spells``) with gaps of at most ``gap_minutes``.

    A session with at least ``min_readings`` is an alert. Shorter ones are stored too, since a late reading can still
    extend or merge them. Each batch upserts new and extended sessions and deletes the ones they supersede.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        speed_limit: float = JAM_SPEED_THRESHOLD,
        gap_minutes: int = 10,
        min_readings: int = 3,
    ):
        super().__init__(root)
        validate_jam_limit(speed_limit)
        self._speed_limit = speed_limit
        self._gap_minutes = gap_minutes
        self._min_readings = min_readings
        settings = {"speed_limit": float(speed_limit), "gap_minutes": gap_minutes}
        self.spells = KeyedTable(spark, f"{root}/spells", _SCHEMA, _KEY, settings)

    def stream(self, inbox: Inbox) -> DataFrame:
        readings = filter_attributable(inbox.watch("pzs_readings")).select(
            "sensor_id", "ts", "velocity"
        )
        return readings.filter(is_jammed("velocity", self._speed_limit))

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        if self.spells.versions.includes(delivery):
            return
        # Readings in the same gap-sized time bucket always share a session, so pre-aggregate them before sorting.
        partial_sessions = batch.groupBy(
            "sensor_id", segment_start("ts", self._gap_minutes).alias("stretch")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("readings"),
            F.min("velocity").alias("min_velocity"),
        )
        span = struct("first_ts", "last_ts")
        with cached(partial_sessions.drop("stretch")) as partial_sessions:
            stored_sessions = self._within_reach(partial_sessions).withColumn(
                "stored", span
            )
            merged_sessions = merge_spans(
                stored_sessions.unionByName(partial_sessions, allowMissingColumns=True),
                self._gap_minutes,
                F.sum("readings").alias("readings"),
                F.min("min_velocity").alias("min_velocity"),
                collect_list("stored").alias("absorbed"),
                bool_or(col("stored").isNull()).alias("has_grown"),
            )
            with cached(merged_sessions.filter("has_grown")) as changed_sessions:
                superseded_sessions = changed_sessions.withColumn(
                    "old", explode("absorbed")
                ).filter(col("old") != span)
                self.spells.upsert(
                    changed_sessions,
                    delivery,
                    removed=superseded_sessions.select("sensor_id", "old.*"),
                )

    def result(self) -> DataFrame:
        return self.spells.read().filter(col("readings") >= self._min_readings)

    def _within_reach(self, partial_sessions: DataFrame) -> DataFrame:
        """Read the same sensors' stored sessions that may overlap an hour within the gap of a partial session.

        Sessions are partitioned by end date, so later partitions must also be read to find long ones.
        """
        gap = minutes_to_interval(self._gap_minutes)
        nearby_hours = sequence(
            floor_timestamp(col("first_ts") - gap, MINUTES_PER_HOUR),
            col("last_ts") + gap,
            minutes_to_interval(MINUTES_PER_HOUR),
        )
        hours = HourSet(
            partial_sessions.select(explode(nearby_hours).alias("hour")), "hour"
        )
        first_day = min(hours.days, default=None)
        candidates = self.spells.read(
            {
                day
                for day in self.spells.versions.partitions()
                if first_day and day >= first_day
            }
        )
        return candidates.filter(hours.may_touch("first_ts", "last_ts")).join(
            partial_sessions, "sensor_id", "left_semi"
        )
