"""Point-in-time traffic features that prevent data leakage from readings that had not yet arrived.

A reading is *available* once its event time is in the past and it has been received. Labels are joined to readings on
hourly buckets. Older history is carried forward in one row per sensor and hour, so no window runs over raw readings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    struct,
    when,
)

from roadloom.functions.measures import measured_speed
from roadloom.functions.time import (
    MINUTES_PER_HOUR,
    minutes_to_interval,
    segment_number,
)
from roadloom.operators.segments import filter_attributable
from roadloom.operators.skew import Lookup
from roadloom.session import setting
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables

_LABEL_TIME_KEY = ["sensor_id", "moment"]
_SENSOR_HOUR_KEY = ["sensor_id", "hour"]

_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def add_point_in_time_features(
    labels_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Add features to each label from its sensor's readings as of the label's ``ts``.

    ``last_ts`` and ``last_velocity`` come from the latest available speed measurement, regardless of age.
    ``readings``, ``registration`` and ``velocity`` aggregate the available readings from the preceding hour, and
    ``pending`` counts those that had not yet arrived.
    """
    spark = readings_df.sparkSession
    readings_df = filter_attributable(readings_df)
    label_times_df = labels_df.select(
        "sensor_id",
        col("ts").alias("moment"),
        segment_number("ts", MINUTES_PER_HOUR).alias("hour"),
    )
    candidates_df = Lookup(
        _get_lookup_hours(label_times_df.distinct(), readings_df), *_SENSOR_HOUR_KEY
    ).join(_bucket_readings_by_hour(readings_df))
    # If every label-side partition is small, AQE uses a shuffled hash join and avoids sorting the readings.
    with setting(
        spark, _HASH_JOIN_THRESHOLD_CONF, spark.conf.get(_ADVISORY_PARTITION_SIZE_CONF)
    ):
        features_df = materialize(_aggregate_label_features(candidates_df))
    joined_df = labels_df.withColumn("moment", col("ts")).join(
        features_df, _LABEL_TIME_KEY, "left"
    )
    feature_columns = (
        "last_ts",
        "last_velocity",
        "readings",
        "registration",
        "velocity",
        "pending",
    )
    return joined_df.select(*labels_df.columns, *feature_columns).fillna(
        0, ["readings", "velocity", "pending"]
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each operator-assigned jam label with its sensor's traffic features as of the label time."""
    tables = Tables(spark, data_dir)
    return add_point_in_time_features(tables.load("jam_labels"), tables.pzs)


def _available_at() -> Column:
    return greatest(col("ts") + expr("INTERVAL 1 MICROSECOND"), "received_at")


def _get_lookup_hours(label_times_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Explode each label time into ``hour`` join keys: its own hour, the previous hour and that of ``carried_ts``.

    ``carried_ts`` is the event time of the latest speed available before the label's hour began. No older reading can
    be the latest for that label.
    """
    speeds_df = readings_df.filter(col("velocity") > 0)
    hourly_df = speeds_df.groupBy(
        "sensor_id", segment_number(_available_at(), MINUTES_PER_HOUR).alias("hour")
    ).agg(F.max("ts").alias("ts"))
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    combined_df = hourly_df.unionByName(label_times_df, allowMissingColumns=True)
    forward_filled_df = combined_df.withColumn(
        "carried_ts", F.max("ts").over(preceding_window)
    ).filter(col("moment").isNotNull())
    hours = array_distinct(
        array_compact(
            array(
                "hour", col("hour") - 1, segment_number("carried_ts", MINUTES_PER_HOUR)
            )
        )
    )
    return forward_filled_df.select(
        *_LABEL_TIME_KEY, "carried_ts", explode(hours).alias("hour")
    )


def _bucket_readings_by_hour(readings_df: DataFrame) -> DataFrame:
    """Bucket readings by event ``hour``, copying speeds that arrive two or more buckets late into their arrival hour.

    A copy falls outside the one-hour lookback of every label it joins to, so it is never double-counted.
    """
    event_hour = segment_number("ts", MINUTES_PER_HOUR)
    arrival_hour = segment_number(_available_at(), MINUTES_PER_HOUR)
    is_late = (col("velocity") > 0) & (arrival_hour > event_hour + 1)
    return readings_df.withColumn(
        "hour",
        explode(
            when(is_late, array(event_hour, arrival_hour)).otherwise(array(event_hour))
        ),
    )


def _aggregate_label_features(candidates_df: DataFrame) -> DataFrame:
    ts, label_ts = col("ts"), col("moment")
    is_recent = (ts >= label_ts - minutes_to_interval(MINUTES_PER_HOUR)) & (
        ts < label_ts
    )
    has_arrived = col("received_at") <= label_ts
    is_latest_candidate = (
        (col("velocity") > 0)
        & (_available_at() <= label_ts)
        & (ts >= coalesce("carried_ts", ts))
    )
    latest_reading = F.max(
        when(is_latest_candidate, struct("ts", "received_at", "velocity"))
    )
    by_label_time = candidates_df.filter(is_recent | is_latest_candidate).groupBy(
        _LABEL_TIME_KEY
    )
    return by_label_time.agg(
        latest_reading["ts"].alias("last_ts"),
        latest_reading["velocity"].alias("last_velocity"),
        count_if(is_recent & has_arrived).alias("readings"),
        F.sum(when(is_recent & has_arrived, col("registration"))).alias("registration"),
        avg(when(is_recent & has_arrived, measured_speed())).alias("velocity"),
        count_if(is_recent & ~has_arrived).alias("pending"),
    )


KNOWN_AT_LABELS_SQL = """
WITH pairs AS (
    SELECT l.*, r.ts AS read_at, received_at, registration AS vehicles, velocity AS speed,
           received_at <= l.ts AS is_known, r.ts >= l.ts - INTERVAL 60 MINUTE AS is_recent
    FROM jam_labels l LEFT JOIN pzs_readings r ON r.sensor_id = l.sensor_id AND r.ts < l.ts
)
SELECT label_id, sensor_id, ts, jam, max(read_at) FILTER (is_known AND speed > 0) AS last_ts,
       last(speed ORDER BY read_at, received_at, speed) FILTER (is_known AND speed > 0) AS last_velocity,
       count(*) FILTER (is_recent AND is_known) AS readings,
       (sum(vehicles) FILTER (is_recent AND is_known))::BIGINT AS registration,
       coalesce(avg(speed) FILTER (is_recent AND is_known AND speed > 0), 0.0) AS velocity,
       count(*) FILTER (is_recent AND NOT is_known) AS pending
FROM pairs GROUP BY label_id, sensor_id, ts, jam
"""
