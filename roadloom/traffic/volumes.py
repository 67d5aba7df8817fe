"""Traffic volume metrics: totals, peak hours and road capacity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    floor,
    greatest,
    grouping,
    least,
    lit,
    row_number,
    struct,
    when,
)

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.columns import first_matching_case
from roadloom.functions.measures import mean_speed, sum_agg_exprs
from roadloom.functions.time import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    utc_date,
    minutes_to_interval,
    floor_timestamp,
    segment_start,
    slot_of_day,
)
from roadloom.operators.segments import (
    ATTRIBUTABLE_SQL,
    MEAN_SPEED_SQL,
    filter_attributable,
    aggregate_segment_totals,
)
from roadloom.sources.tables import Tables

_QUARTERS_PER_HOUR = MINUTES_PER_HOUR // SEGMENT_MINUTES


def roll_up(readings: DataFrame) -> DataFrame:
    """Aggregate totals at six levels: per sensor and network-wide, each by hour, by day and overall.

    The readings are scanned once to build hourly totals per sensor; all other levels are rolled up from those.
    """
    hourly_totals = aggregate_segment_totals(
        readings, MINUTES_PER_HOUR
    ).withColumnRenamed("segment_start", "hour")
    grain = first_matching_case(
        {"hour": grouping("hour") == 0, "day": grouping("day") == 0}, otherwise="total"
    )
    sensor_totals = (
        hourly_totals.withColumn("day", floor_timestamp("hour", MINUTES_PER_DAY))
        .groupingSets(
            [["sensor_id", "hour"], ["sensor_id", "day"], ["sensor_id"]],
            "sensor_id",
            "hour",
            "day",
        )
        .agg(grain.alias("grain"), *sum_agg_exprs())
        .withColumn("period_start", coalesce("hour", "day"))
    )
    period_keys = ["grain", "period_start"]
    scope = when(grouping("sensor_id") == 0, "sensor").otherwise("network")
    level_totals = sensor_totals.groupingSets(
        [[*period_keys, "sensor_id"], period_keys], *period_keys, "sensor_id"
    ).agg(
        concat_ws("_", scope, "grain").alias("level"),
        count("*").alias("sensors"),
        *sum_agg_exprs(),
    )
    return level_totals.select(
        "level",
        "sensor_id",
        "period_start",
        "readings",
        "sensors",
        "registration",
        mean_speed().alias("velocity"),
    )


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Find the four consecutive 15-minute segments with the highest volume per sensor and day (earliest on ties).

    ``peak_factor`` is the peak-hour volume divided by four times its largest segment volume: 1 means uniform
    traffic, 0.25 a single burst.
    """
    segments = (
        filter_attributable(readings)
        .filter(col("registration") > 0)
        .groupBy("sensor_id", segment_start("ts").alias("start"))
        .agg(F.sum("registration").alias("volume"))
        .withColumns({"day": utc_date("start"), "slot": slot_of_day("start")})
    )
    # A window ending in an empty segment cannot exceed the previous window. The only candidates are therefore windows
    # ending in a non-empty segment and the day's first window, whose total is computed at its last non-empty segment.
    preceding_slots = _QUARTERS_PER_HOUR - 1
    segments = segments.withColumn(
        "first_slot", greatest(col("slot") - preceding_slots, lit(0))
    )
    hour_window = (
        Window.partitionBy("sensor_id", "day")
        .orderBy("slot")
        .rangeBetween(-preceding_slots, 0)
    )
    rolling_totals = segments.withColumns(
        {
            "total": F.sum("volume").over(hour_window),
            "busiest": F.max("volume").over(hour_window),
        }
    )
    peak = F.min(struct(-col("total"), "first_slot", "total", "busiest"))
    return rolling_totals.groupBy("sensor_id", "day").agg(
        (
            col("day").cast("timestamp_ntz")
            + minutes_to_interval(peak["first_slot"] * SEGMENT_MINUTES)
        ).alias("peak_start"),
        peak["total"].alias("peak_volume"),
        F.sum("volume").alias("day_volume"),
        (peak["total"] / (_QUARTERS_PER_HOUR * peak["busiest"])).alias("peak_factor"),
    )


def tabulate_flow_by_speed(
    readings: DataFrame,
    band_width: int = 10,
    max_band: int = 150,
    min_readings: int = 10,
) -> DataFrame:
    """Compute ``flow`` (vehicles per hour) and ``density`` (vehicles per kilometre) per sensor and speed band.

    ``at_capacity`` flags the highest-flow band among those with at least ``min_readings``; ties go to the slowest.
    """
    valid_readings = readings.filter(
        col("sensor_id").isNotNull() & (col("registration") > 0) & (col("velocity") > 0)
    )
    band = floor(least("velocity", lit(max_band)) / band_width) * band_width
    band_stats = valid_readings.groupBy(
        "sensor_id", band.cast("int").alias("speed_band")
    ).agg(
        count("*").alias("readings"),
        (avg("registration") * MINUTES_PER_HOUR).alias("flow"),
        (avg(col("registration") / col("velocity")) * MINUTES_PER_HOUR).alias(
            "density"
        ),
    )
    has_min_readings = col("readings") >= min_readings
    rank_window = Window.partitionBy("sensor_id").orderBy(
        has_min_readings.desc(), desc("flow"), "speed_band"
    )
    return band_stats.withColumn(
        "at_capacity", has_min_readings & (row_number().over(rank_window) == 1)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counting sensor totals at every dashboard drill-down level."""
    return roll_up(Tables(spark, data_dir).pzs)


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counting sensor's daily peak hour, the metric used for road capacity planning."""
    return find_peak_hours(Tables(spark, data_dir).pzs)


def flow_speed_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counting sensor's flow-speed curve, flagging the speed band with the highest flow."""
    return tabulate_flow_by_speed(Tables(spark, data_dir).pzs)


TRAFFIC_ROLLUP_SQL = f"""
SELECT if(grouping(sensor_id) = 0, 'sensor_', 'network_')
           || CASE WHEN grouping(hour) = 0 THEN 'hour' WHEN grouping(day) = 0 THEN 'day' ELSE 'total' END AS level,
       sensor_id, coalesce(hour, day) AS period_start, count(*) AS readings, count(DISTINCT id) AS sensors,
       sum(registration)::BIGINT AS registration, {MEAN_SPEED_SQL} AS velocity
FROM (SELECT *, sensor_id AS id, date_trunc('hour', ts) AS hour, ts::DATE::TIMESTAMP AS day
      FROM pzs_readings WHERE {ATTRIBUTABLE_SQL})
GROUP BY GROUPING SETS ((sensor_id, hour), (sensor_id, day), (sensor_id), (hour), (day), ())
HAVING count(*) > 0
"""

DAILY_PEAK_HOUR_SQL = f"""
WITH quarters AS (
    SELECT sensor_id, ts::DATE AS day, hour(ts) * 4 + minute(ts) // 15 AS slot, sum(registration) AS volume
    FROM pzs_readings WHERE {ATTRIBUTABLE_SQL} AND registration > 0 GROUP BY ALL
)
SELECT sensor_id, day, day + to_minutes(15 * first_slot) AS peak_start,
       (sum(volume) FILTER (slot - first_slot BETWEEN 0 AND 3))::BIGINT AS peak_volume,
       sum(volume)::BIGINT AS day_volume,
       peak_volume / (4 * max(volume) FILTER (slot - first_slot BETWEEN 0 AND 3)) AS peak_factor
FROM (SELECT *, unnest(range(93)) AS first_slot FROM quarters)
GROUP BY sensor_id, day, first_slot
QUALIFY row_number() OVER (PARTITION BY sensor_id, day ORDER BY peak_volume DESC NULLS LAST, first_slot) = 1
"""

FLOW_SPEED_CURVE_SQL = """
WITH bands AS (
    SELECT sensor_id, least(floor(velocity / 10) * 10, 150)::INTEGER AS speed_band, count(*) AS readings,
           60 * avg(registration) AS flow, avg(60.0 * registration / velocity) AS density
    FROM pzs_readings WHERE sensor_id IS NOT NULL AND registration > 0 AND velocity > 0 GROUP BY ALL
)
SELECT *, readings >= 10
          AND row_number() OVER (PARTITION BY sensor_id, readings >= 10 ORDER BY flow DESC, speed_band) = 1
          AS at_capacity
FROM bands
"""
