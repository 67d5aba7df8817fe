"""Detect stuck sensors, which repeatedly report an identical speed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, when

from roadloom.functions.time import (
    MINUTES_PER_DAY,
    EPOCH,
    minutes_to_interval,
    floor_timestamp,
    timestamp_literal,
)
from roadloom.operators.instants import select_max_per_timestamp, time_bucket_window
from roadloom.operators.segments import ATTRIBUTABLE_SQL, READINGS_SQL
from roadloom.operators.skew import GROUP_ROWS
from roadloom.sources.tables import Tables

# The id comes first because sorting is fastest when the leading key has high cardinality.
_SENSOR_KEY = ("sensor_id", "sensor_type")


def find_stuck_runs(
    readings: DataFrame,
    min_run_length: int = 10,
    max_gap_minutes: int = 15,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Find runs of at least ``min_run_length`` consecutive timestamps with the same positive speed.

    A gap longer than ``max_gap_minutes`` ends a run, and duplicate timestamps use their maximum speed. To avoid sorting
    a sensor's full history in one task, runs are found per day and only those at day boundaries are merged afterwards.
    A skewed day with more than ``group_rows`` readings for one sensor is first reduced per second in the same way.
    """
    if min_run_length < 2:
        raise ValueError(f"a run needs at least two instants, not {min_run_length!r}")
    max_gap = minutes_to_interval(max_gap_minutes)

    def merge_runs(runs: DataFrame, bucket: Column) -> DataFrame:
        return _merge_adjacent_runs(runs, bucket, max_gap, min_run_length)

    parts = select_max_per_timestamp(readings, _SENSOR_KEY, ["velocity"], group_rows)
    runs = reduce(
        DataFrame.unionByName,
        (
            merge_runs(_find_candidate_runs(part, max_gap), col("stretch"))
            for part in parts
        ),
    )
    runs = merge_runs(
        merge_runs(runs, floor_timestamp("first_ts", MINUTES_PER_DAY)),
        timestamp_literal(EPOCH),
    )
    stuck = runs.filter((col("instants") >= min_run_length) & (col("velocity") > 0))
    return stuck.select(
        "sensor_type", "sensor_id", "first_ts", "last_ts", "velocity", "instants"
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a sensor of either type appears stuck."""
    return find_stuck_runs(Tables(spark, data_dir).readings)


def _find_candidate_runs(readings: DataFrame, max_gap: Column) -> DataFrame:
    """Return length-one runs for the few rows with an open end: they match an adjacent row or lie at a bucket edge."""

    def is_open(offset: int) -> Column:
        ts, velocity = (
            lead(name, offset).over(time_bucket_window(_SENSOR_KEY))
            for name in ("ts", "velocity")
        )
        is_match = (
            (velocity == col("velocity"))
            & (velocity > 0)
            & (F.abs(ts - col("ts")) <= max_gap)
        )
        return (ts.isNull() | is_match).eqNullSafe(True)

    candidates = readings.withColumns(
        {"open_start": is_open(-1), "open_end": is_open(1)}
    )
    candidates = candidates.filter(col("open_start") | col("open_end"))
    return candidates.withColumns(
        {"first_ts": col("ts"), "last_ts": col("ts"), "instants": lit(1)}
    )


def _merge_adjacent_runs(
    runs: DataFrame, bucket: Column, max_gap: Column, min_run_length: int
) -> DataFrame:
    """Merge adjacent runs within each time ``bucket``, keeping those that are long enough or touch its boundary."""
    # A run that is closed at both ends is final, and passes through in a group of its own.
    is_open = col("open_start") | col("open_end")
    runs = runs.withColumns(
        {
            "is_open": is_open,
            "stretch": when(is_open, bucket).otherwise(col("first_ts")),
        }
    )
    group_keys = [*_SENSOR_KEY, "is_open", "stretch"]
    window = Window.partitionBy(*group_keys).orderBy("first_ts")
    continues_run = (
        (lag("open_end").over(window) & col("open_start"))
        & (lag("velocity").over(window) == col("velocity"))
        & (col("first_ts") - lag("last_ts").over(window) <= max_gap)
    )
    flagged = runs.withColumns(
        {
            "starts_run": ~continues_run.eqNullSafe(True),
            "open_start": col("open_start") & lag("last_ts").over(window).isNull(),
            "open_end": col("open_end") & lead("first_ts").over(window).isNull(),
        }
    )
    run_no = count_if("starts_run").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        flagged.withColumn("run_no", run_no)
        .groupBy(*group_keys, "run_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.sum("instants").alias("instants"),
            *(
                F.max(name).alias(name)
                for name in ("last_ts", "velocity", "open_start", "open_end")
            ),
        )
    )
    return merged.filter(is_open | (col("instants") >= min_run_length)).drop(
        "is_open", "stretch", "run_no"
    )


STUCK_SENSOR_RUNS_SQL = f"""
WITH instants AS (
    SELECT sensor_type, sensor_id, ts, max(velocity) AS velocity
    FROM {READINGS_SQL} WHERE {ATTRIBUTABLE_SQL} GROUP BY ALL
),
marked AS (
    SELECT *, if(velocity = lag(velocity) OVER w AND ts <= lag(ts) OVER w + INTERVAL 15 MINUTE, 0, 1) AS starts_run
    FROM instants WINDOW w AS (PARTITION BY sensor_type, sensor_id ORDER BY ts)
)
SELECT sensor_type, sensor_id, min(ts) AS first_ts, max(ts) AS last_ts, velocity, count(*) AS instants
FROM (SELECT *, sum(starts_run) OVER (PARTITION BY sensor_type, sensor_id ORDER BY ts) AS run_no FROM marked)
WHERE velocity > 0 GROUP BY sensor_type, sensor_id, run_no, velocity HAVING count(*) >= 10
"""
