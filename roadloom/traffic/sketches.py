"""Approximate network-wide metrics using sketches: fixed-size summaries built per task and merged in the shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    hour,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from roadloom.functions.columns import first_matching_case
from roadloom.functions.time import utc_date, segment_number
from roadloom.operators.segments import filter_attributable
from roadloom.sources.deliveries import read_new_files
from roadloom.sources.scratch import create_scratch_folder
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Tables

# The rank error is at most 0.1 percent of the group size.
_QUANTILE_ACCURACY = 1000
# 2**15 registers take 16 kilobytes and give distinct counts a standard error of 0.6 percent.
_HLL_BITS = 15
# This many counters keep the error in a sensor's count below 0.2 percent of the day's readings.
_MAX_TRACKED_SENSORS = 2000

_SKETCH_COLUMNS = ("sensors", "sensor_minutes")


def estimate_speed_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 85th percentiles of measured speeds per sensor type and hour of day."""
    probabilities = {"v05": 0.05, "v50": 0.5, "v85": 0.85}
    quantiles = percentile_approx(
        "velocity", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        readings.filter(col("ts").isNotNull() & (col("velocity") > 0))
        .groupBy("sensor_type", hour("ts").alias("hour_of_day"))
        .agg(
            count("*").alias("readings"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_heavy_hitter_sensors(
    readings: DataFrame, min_fraction: float = 0.05, tolerance: float = 0.005
) -> DataFrame:
    """Return the sensors that account for at least ``min_fraction`` of the readings received on a day.

    There are no false negatives, and any false positive is less than ``2 * tolerance`` below ``min_fraction``.
    """
    cutoff = min_fraction - tolerance
    top_k = call_function(
        "approx_top_k",
        col("sensor_id"),
        lit(int(1 / (cutoff - tolerance)) + 1),
        lit(_MAX_TRACKED_SENSORS),
    )
    daily_top_k = (
        readings.filter(col("sensor_id").isNotNull())
        .groupBy(utc_date("received_at").alias("received_day"))
        .agg(top_k.alias("frequent"), count("*").alias("day_readings"))
    )
    candidates = daily_top_k.select(
        "received_day",
        inline("frequent").alias("sensor_id", "readings"),
        "day_readings",
    )
    return candidates.filter(col("readings") >= cutoff * col("day_readings"))


class CoverageSummaries:
    """Stored table with one row per day: the reading count and HyperLogLog sketches of sensors and sensor-minutes.

    Sketches merge without double counting, so longer periods can be aggregated without rescanning the readings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark,
            path,
            "day date, readings bigint, sensors binary, sensor_minutes binary",
        )

    def add(self, readings: DataFrame, delivery: Delivery | None = None) -> None:
        """Merge readings into the daily summaries."""
        summaries = (
            filter_attributable(readings)
            .groupBy(utc_date("ts").alias("day"))
            .agg(
                count("*").alias("readings"),
                hll_sketch_agg("sensor_id", _HLL_BITS).alias("sensors"),
                hll_sketch_agg(
                    xxhash64("sensor_id", segment_number("ts", 1)), _HLL_BITS
                ).alias("sensor_minutes"),
            )
        )
        self.table.merge(
            summaries,
            lambda old, new: old.unionByName(new)
            .groupBy("day")
            .agg(*_sketch_merge_aggregates()),
            delivery,
        )

    def coverage(self) -> DataFrame:
        """Return coverage per day, per week (starting Monday) and in total.

        Reading counts are exact; distinct sensor and sensor-minute counts are estimates.
        """
        level = first_matching_case(
            {"day": grouping("day") == 0, "week": grouping("week") == 0},
            otherwise="total",
        )
        daily = self.table.read().withColumn("week", trunc("day", "week"))
        periods = (
            daily.rollup("week", "day")
            .agg(level.alias("level"), *_sketch_merge_aggregates())
            .filter(col("readings") > 0)
        )
        return periods.select(
            "level",
            coalesce("day", "week").alias("period_start"),
            "readings",
            # Union each sketch with itself so the estimate is deterministic regardless of input order.
            *(
                hll_sketch_estimate(hll_union(name, name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("readings").alias("readings"),
        *(hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    ]


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network-wide speed distribution for each hour of the day."""
    return estimate_speed_quantiles(Tables(spark, data_dir).readings)


def approx_flooding_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counting sensors that send five percent or more of a day's readings, a sign of a misconfigured device."""
    return find_heavy_hitter_sensors(Tables(spark, data_dir).pzs)


def approx_network_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily summaries of both readings tables and report the network's coverage from them."""
    summaries = CoverageSummaries(
        spark, output or create_scratch_folder(spark, "coverage")
    )
    delivery, new_tables = read_new_files(
        summaries.table, Tables(spark, data_dir), "pzs_readings", "aba_readings"
    )
    summaries.add(new_tables.readings, delivery)
    return summaries.coverage()
