"""Duplicate detection and arrival latency metrics for readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from roadloom.functions.columns import first_matching_case, floor_div
from roadloom.functions.time import (
    MICROS_PER_SECOND,
    utc_date,
    epoch_micros,
    micros_between,
)
from roadloom.operators.instants import find_duplicate_candidates
from roadloom.operators.percentiles import build_histogram, compute_percentiles
from roadloom.operators.segments import ATTRIBUTABLE_SQL, READINGS_SQL
from roadloom.operators.skew import GROUP_ROWS
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables


def find_duplicates(readings: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Find the timestamps that a sensor reported more than once and classify the duplicates.

    ``kind`` is ``resent`` if all copies have the same values, ``ambiguous`` if different values tie for the latest
    arrival time, and ``corrected`` otherwise.
    """
    key = ["sensor_type", "sensor_id", "ts"]
    versions = (
        find_duplicate_candidates(readings, ["sensor_id", "sensor_type"], group_rows)
        .groupBy(*key, "registration", "velocity")
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    # Among the versions with the latest arrival time, the max and min differ if and only if there is a tie.
    values = struct("registration", "velocity").alias("values")
    latest_max = F.max(struct("last", values))["values"]
    latest_min = F.min(struct(-epoch_micros("last"), values))["values"]
    kind = first_matching_case(
        {"resent": count("*") == 1, "ambiguous": latest_max != latest_min},
        otherwise="corrected",
    )
    per_timestamp = versions.groupBy(*key).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
        kind.alias("kind"),
    )
    return per_timestamp.filter(col("copies") > 1)


def measure_arrival_delays(readings: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Count early and late readings and compute exact delay percentiles in seconds, per sensor type and arrival day."""
    keys = ["sensor_type", "received_day"]
    timestamped = readings.filter(col("ts").isNotNull()).withColumn(
        "received_day", utc_date("received_at")
    )
    delays = materialize(
        build_histogram(
            timestamped,
            keys,
            floor_div(micros_between("ts", "received_at"), MICROS_PER_SECOND),
        )
    )
    counts = delays.groupBy(*keys).agg(
        F.sum("frequency").alias("readings"),
        F.sum(when(col("value") < 0, col("frequency")).otherwise(0)).alias("early"),
        F.sum(when(col("value") > late_seconds, col("frequency")).otherwise(0)).alias(
            "late"
        ),
    )
    percentiles = compute_percentiles(
        delays, keys, {"delay_p50": 50, "delay_p99": 99, "delay_max": 100}
    )
    return counts.join(percentiles.drop("total"), keys)


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates in both readings tables, distinguishing identical copies from conflicting values."""
    return find_duplicates(Tables(spark, data_dir).readings)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency, which determines how long a segment must stay open for late data."""
    return measure_arrival_delays(Tables(spark, data_dir).readings)


DUPLICATE_READINGS_SQL = f"""
SELECT sensor_type, sensor_id, ts, count(*) AS copies, count(DISTINCT (registration, velocity)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       CASE WHEN versions = 1 THEN 'resent'
            WHEN count(DISTINCT (registration, velocity)) FILTER (is_last) > 1 THEN 'ambiguous'
            ELSE 'corrected' END AS kind
FROM (SELECT *, received_at = max(received_at) OVER (PARTITION BY sensor_type, sensor_id, ts) AS is_last
      FROM {READINGS_SQL} WHERE {ATTRIBUTABLE_SQL})
GROUP BY sensor_type, sensor_id, ts HAVING count(*) > 1
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT sensor_type, received_at::DATE AS received_day, count(*) AS readings, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS late, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS delay_p50,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS delay_p99, max(delay) AS delay_max
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT AS delay
      FROM {READINGS_SQL} WHERE ts IS NOT NULL)
GROUP BY ALL
"""
