"""Streaming jobs that parse raw lines into readings and deduplicate readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, lit

from roadloom.functions.time import MINUTES_PER_HOUR, utc_date, segment_start
from roadloom.ingest.reading_lines import (
    PARSED_COLUMNS,
    parse_reading_lines,
    get_parsed_lines_table,
)
from roadloom.operators.segments import filter_attributable
from roadloom.operators.skew import Lookup
from roadloom.sources.keyed_table import HourSet
from roadloom.sources.scratch import materialize
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Parses raw lines as files arrive and routes each line exactly once to either readings or quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.lines = get_parsed_lines_table(spark, f"{root}/lines")

    def stream(self, inbox: Inbox) -> DataFrame:
        return parse_reading_lines(inbox.watch("reading_lines"))

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        self.lines.append(batch, delivery)

    def result(self) -> DataFrame:
        """Return each line's ``destination``, with parsed values for lines routed to ``readings``."""
        accepted = self.lines.accepted().select(
            "line_id", lit("readings").alias("destination"), *PARSED_COLUMNS
        )
        quarantined = self.lines.quarantined().select(
            "line_id", lit("quarantine").alias("destination")
        )
        return accepted.unionByName(quarantined, allowMissingColumns=True)


class DistinctSpeeds(StreamJob):
    """Deduplicates speed-only readings by sensor, timestamp and speed, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        schema = "sensor_id bigint, ts timestamp_ntz, velocity double, day date"
        self.table = StoredTable(
            spark, f"{root}/readings", schema, ["day"], sort_by=["ts"]
        )

    def stream(self, inbox: Inbox) -> DataFrame:
        return filter_attributable(inbox.watch("aba_readings")).select(
            "sensor_id", "ts", "velocity"
        )

    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        if self.table.includes(delivery):
            return
        stored = self._seen_around(batch) if self.table.partitions() else self.result()
        combined = batch.withColumn("is_new", lit(True)).unionByName(
            stored.withColumn("is_new", lit(False))
        )
        new_readings = (
            combined.groupBy(batch.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        self.table.append(new_readings.withColumn("day", utc_date("ts")), delivery)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")

    def _seen_around(self, batch: DataFrame) -> DataFrame:
        """Read stored readings, prefiltered by the batch's (sensor, hour) keys.

        A few late readings can span many daily partitions but affect only a few hours per sensor.
        """
        hour = segment_start("ts", MINUTES_PER_HOUR).alias("hour")
        sensor_hours = materialize(batch.select("sensor_id", hour).distinct())
        hours = HourSet(sensor_hours, "hour")
        stored = self.table.read(hours.days).filter(hours.may_touch("ts", "ts"))
        return (
            Lookup(sensor_hours, "sensor_id", "hour")
            .prefilter(stored.select("*", hour))
            .select(batch.columns)
        )
