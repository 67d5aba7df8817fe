"""Merge overlapping or nearby time spans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from roadloom.functions.time import minutes_to_interval


def merge_spans(spans: DataFrame, gap_minutes: int, *agg_exprs: Column) -> DataFrame:
    """Merge each sensor's spans (``first_ts`` to ``last_ts``) that are at most ``gap_minutes`` apart.

    A sensor's spans are sorted in one window partition, so keep rows per period bounded: pass segments, not raw readings.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_ts", "last_ts")
    prev_max_end = F.max("last_ts").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "starts_anew", col("first_ts") > prev_max_end + minutes_to_interval(gap_minutes)
    )
    grouped = flagged.withColumn(
        "span_no", count_if("starts_anew").over(sensor_window)
    ).groupBy("sensor_id", "span_no")
    bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return grouped.agg(*bounds, *agg_exprs).drop("span_no")
