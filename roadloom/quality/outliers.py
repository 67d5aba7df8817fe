"""Detect speed outliers per sensor and hour using the median absolute deviation (MAD)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median

from roadloom.functions.time import MINUTES_PER_HOUR, segment_start
from roadloom.operators.percentiles import build_histogram, compute_medians
from roadloom.operators.segments import ATTRIBUTABLE_SQL, filter_attributable
from roadloom.operators.skew import GROUP_ROWS, Lookup, split_skewed_groups
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables

_GROUP_KEY = ("sensor_id", "hour")


def find_speed_outliers(
    readings: DataFrame,
    min_readings: int = 10,
    mad_threshold: float = 6,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Find positive speeds more than ``mad_threshold`` MADs from the median for their sensor and hour.

    Groups with fewer than ``min_readings`` or a ``mad`` of zero carry too little information and yield no outliers.
    Skewed groups with more than ``group_rows`` readings get the same exact statistics without shuffling to one task.
    """
    speeds = filter_attributable(readings).filter(col("velocity") > 0)
    speeds = speeds.select(
        "sensor_id",
        "ts",
        "velocity",
        segment_start("ts", MINUTES_PER_HOUR).alias("hour"),
    )
    regular, skewed = split_skewed_groups(speeds, _GROUP_KEY, group_rows)
    with_stats = _compute_mad_by_window(regular)
    if skewed is not None:
        with_stats = with_stats.unionByName(_compute_mad_by_histogram(skewed))
    exceeds_threshold = F.abs(
        col("velocity") - col("median_velocity")
    ) > mad_threshold * col("mad")
    outliers = with_stats.filter(
        (col("total") >= min_readings) & (col("mad") > 0) & exceeds_threshold
    )
    return outliers.select("sensor_id", "ts", "velocity", "median_velocity", "mad")


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counting-sensor outliers that would distort their segment's mean speed."""
    return find_speed_outliers(Tables(spark, data_dir).pzs)


def _compute_mad_by_window(speeds: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_GROUP_KEY)
    with_median = speeds.withColumns(
        {
            "total": count("*").over(window),
            "median_velocity": median("velocity").over(window),
        }
    )
    return with_median.withColumn(
        "mad", median(F.abs(col("velocity") - col("median_velocity"))).over(window)
    )


def _compute_mad_by_histogram(speeds: DataFrame) -> DataFrame:
    histogram = materialize(build_histogram(speeds, _GROUP_KEY, "velocity"))
    median_lookup = Lookup(
        materialize(compute_medians(histogram, _GROUP_KEY, "median_velocity")),
        *_GROUP_KEY,
    )
    deviations = median_lookup.join(histogram).select(
        *_GROUP_KEY,
        F.abs(col("value") - col("median_velocity")).alias("value"),
        "frequency",
    )
    mad_lookup = Lookup(
        materialize(compute_medians(deviations, _GROUP_KEY, "mad").drop("total")),
        *_GROUP_KEY,
    )
    return mad_lookup.join(median_lookup.join(speeds))


SPEED_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT sensor_id, ts, velocity, median(velocity) OVER hour AS median_velocity
    FROM pzs_readings WHERE {ATTRIBUTABLE_SQL} AND velocity > 0
    WINDOW hour AS (PARTITION BY sensor_id, date_trunc('hour', ts))
)
SELECT *, median(abs(velocity - median_velocity)) OVER hour AS mad
FROM centred WINDOW hour AS (PARTITION BY sensor_id, date_trunc('hour', ts))
QUALIFY count(*) OVER hour >= 10 AND mad > 0 AND abs(velocity - median_velocity) > 6 * mad
"""
