"""Aggregate readings to one row per sensor and time segment.

Nearly every job starts here. Rows are partially aggregated before the shuffle, and the result has at most one row per
sensor and segment regardless of reporting frequency: 96 a day for 15-minute segments. Windows and joins keyed by sensor
are therefore safe from skew on segments, unlike on raw readings.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, first

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.columns import ColumnOrName
from roadloom.functions.measures import measured_flow, measured_speed, reading_agg_exprs
from roadloom.functions.time import segment_number, segment_start


def filter_attributable(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``sensor_id`` and ``ts``."""
    return readings.filter(col("sensor_id").isNotNull() & col("ts").isNotNull())


def aggregate_segment_totals(
    readings: DataFrame, minutes: int = SEGMENT_MINUTES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per ``sensor_id``, ``segment_start`` and the ``by`` columns."""
    start = segment_start("ts", minutes).alias("segment_start")
    return (
        filter_attributable(readings)
        .groupBy(*by, "sensor_id", start)
        .agg(*reading_agg_exprs())
    )


def aggregate_segment_speeds(
    readings: DataFrame, minutes: int = SEGMENT_MINUTES
) -> DataFrame:
    """Average the positive ``velocity`` values per ``sensor_id`` and ``segment_start``, omitting segments with none."""
    valid_readings = filter_attributable(readings).filter(col("velocity") > 0)
    start = segment_start("ts", minutes).alias("segment_start")
    return valid_readings.groupBy("sensor_id", start).agg(
        avg("velocity").alias("velocity")
    )


def aggregate_segment_means(
    readings: DataFrame, minutes: int = SEGMENT_MINUTES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Average the measured ``flow`` (vehicles per minute) and ``velocity`` per segment; either may be null."""
    start = segment_start("ts", minutes).alias("segment_start")
    means = avg(measured_flow()).alias("flow"), avg(measured_speed()).alias("velocity")
    return filter_attributable(readings).groupBy(*by, "sensor_id", start).agg(*means)


def with_segment_number(segments: DataFrame) -> DataFrame:
    """Add ``segment_no``, the ordering column used by ``segment_range_window`` and ``value_at_offset``."""
    return segments.withColumn("segment_no", segment_number("segment_start"))


def segment_window(by: tuple[str, ...] = ()) -> WindowSpec:
    """Return a window over each sensor's segments in time order. Requires ``with_segment_number``.

    If the data is already partitioned by columns that co-locate each sensor's rows, pass them as ``by`` to avoid
    a shuffle by sensor.
    """
    return Window.partitionBy("sensor_id", *by).orderBy("segment_no")


def segment_range_window(
    start_minutes: int, end_minutes: int, by: tuple[str, ...] = ()
) -> WindowSpec:
    """Return a per-sensor window bounded by time offsets (not row offsets) from the current segment's start."""
    return segment_window(by).rangeBetween(
        start_minutes // SEGMENT_MINUTES, end_minutes // SEGMENT_MINUTES
    )


def value_at_offset(
    column: ColumnOrName, minutes: int, by: tuple[str, ...] = ()
) -> Column:
    """Return the sensor's value exactly ``minutes`` later (earlier if negative), or null if that segment is missing."""
    return first(column).over(segment_range_window(minutes, minutes, by))


# DuckDB SQL equivalents of the steps above, used to compose the queries that accompany the jobs.
READINGS_SQL = """(
    SELECT 'PZS' AS sensor_type, sensor_id, ts, registration, velocity, received_at FROM pzs_readings
    UNION ALL
    SELECT 'ABA', sensor_id, ts, 0, velocity, received_at FROM aba_readings
)"""
ATTRIBUTABLE_SQL = "sensor_id IS NOT NULL AND ts IS NOT NULL"
QUARTER_HOUR_SQL = "time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01')"
MEAN_SPEED_SQL = "coalesce(avg(velocity) FILTER (velocity > 0), 0.0)"
SEGMENT_SPEEDS_SQL = f"""(
    SELECT sensor_id, {QUARTER_HOUR_SQL} AS segment_start, avg(velocity) AS velocity
    FROM {{readings}} WHERE {ATTRIBUTABLE_SQL} AND velocity > 0 GROUP BY ALL
)"""
PZS_SPEEDS_SQL = SEGMENT_SPEEDS_SQL.format(readings="pzs_readings")
ABA_SPEEDS_SQL = SEGMENT_SPEEDS_SQL.format(readings="aba_readings")
POOLED_SPEEDS_SQL = SEGMENT_SPEEDS_SQL.format(readings=READINGS_SQL)
