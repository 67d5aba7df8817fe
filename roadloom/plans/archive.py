"""A typed archive of all ingested readings, so the CSV files only need to be parsed once."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    count,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from roadloom.domain import COUNTING_SENSOR_TYPE, SPEED_ONLY_SENSOR_TYPE
from roadloom.functions.columns import single_bit_mask
from roadloom.functions.time import utc_date
from roadloom.sources.csv_files import (
    CsvOptions,
    read_readings,
    report_malformed_readings,
)
from roadloom.sources.stored_table import StoredTable

_SCHEMA = "sensor_id bigint, ts timestamp_ntz, registration int, velocity double, sensor_type string, day date"

# Each task writes one file per day it reads. Above this many days, a shuffle is worthwhile to avoid small files.
_DAYS_PER_TASK = 32

# Approximate number of input files sampled to estimate the days per task.
_MAX_SAMPLED_FILES = 12


class ReadingsArchive:
    """The archive at ``path``, partitioned by sensor type and day. All rows are kept; null timestamps get a null day."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = StoredTable(spark, path, _SCHEMA, ["sensor_type", "day"])
        self._unshuffled = StoredTable(
            spark, path, _SCHEMA, ["sensor_type", "day"], rebalance=False
        )

    def store(self, readings: DataFrame, rebalance: bool = True) -> None:
        """Archive complete days, overwriting only the sensor type and day partitions present in ``readings``.

        If ``rebalance`` is false, the shuffle by day is skipped and each task writes the rows it read.
        """
        table = self.table if rebalance else self._unshuffled
        table.replace(readings.withColumn("day", utc_date("ts")))

    def store_csv(
        self, pzs_path: str, aba_path: str, options: CsvOptions = CsvOptions()
    ) -> None:
        """Archive the CSV files of both sensor types, shuffling only if individual files span many days."""
        for path in (pzs_path, aba_path):
            report_malformed_readings(self._spark, path, options)
        pzs = read_readings(self._spark, pzs_path, COUNTING_SENSOR_TYPE, options)
        aba = read_readings(self._spark, aba_path, SPEED_ONLY_SENSOR_TYPE, options)
        self.store(
            pzs.unionByName(aba),
            rebalance=_tasks_span_many_days(pzs) or _tasks_span_many_days(aba),
        )

    def manifest(self) -> DataFrame:
        """Summarize the archive by sensor type and day, for reconciliation against the provider's totals.

        A sensor appears in many files per day. The exact distinct count uses one bitmap per bucket of 64 sensor IDs,
        so it shuffles one row per bucket instead of one per sensor.
        """
        bitmap_bucket = shiftright("sensor_id", 6).alias("block")
        return (
            self.table.read()
            .groupBy("sensor_type", "day", bitmap_bucket)
            .agg(
                count("*").alias("readings"),
                bit_or(single_bit_mask(pmod("sensor_id", lit(64)))).alias("sensors"),
                F.sum("registration").alias("registration"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            .groupBy("sensor_type", "day")
            .agg(
                F.sum("readings").alias("readings"),
                coalesce(F.sum(bit_count("sensors")), lit(0)).alias("sensors"),
                F.sum("registration").alias("registration"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )


def _tasks_span_many_days(readings: DataFrame) -> bool:
    """Estimate whether a task reads many days from a single file. This affects the file layout, never the data."""
    num_files = len(readings.inputFiles())
    if not num_files:
        return False
    sampled = readings.filter(
        xxhash64("_metadata.file_path") % math.ceil(num_files / _MAX_SAMPLED_FILES) == 0
    )
    task_file_days = sampled.select(
        spark_partition_id().alias("task"), "_metadata.file_path", utc_date("ts")
    ).distinct()
    (max_days,) = (
        task_file_days.groupBy("task", "file_path").count().agg(F.max("count")).first()
    )
    return (max_days or 0) > _DAYS_PER_TASK
