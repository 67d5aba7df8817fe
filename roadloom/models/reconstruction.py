"""Speed imputation for outages too long to interpolate, using the sensor's daily profile and its peers' residuals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    isnan,
    lit,
    pmod,
    sequence,
    when,
)

from roadloom.domain import SEGMENT_MINUTES
from roadloom.features.time_grid import align_to_segment_bounds
from roadloom.functions.time import (
    utc_date,
    in_period,
    timestamp_literal,
    segment_number,
    start_of_segment,
)
from roadloom.models.learning import apply_residual_correction, ridge, train
from roadloom.models.profile import (
    DailyProfile,
    assign_sensor_areas,
    with_area_aggregates,
)
from roadloom.operators.segments import aggregate_segment_speeds
from roadloom.operators.skew import Lookup, repartition_for_fan_out
from roadloom.session import setting
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.tables import Tables

_KEY = ["sensor_id", "segment_start"]
# Groups whose residuals in the same segment are used as features: the network (weather, holidays) and the area (jams).
_PEER_GROUPS = ("network", "area")
_FEATURES = ("to_expected", *(f"{name}_surprise" for name in _PEER_GROUPS))
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def impute_missing_speeds(
    speeds: DataFrame, positions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return an ``estimate`` for every 15-minute segment in the period that is missing for a sensor in ``speeds``.

    The estimate is the sensor's typical speed for that time of day, corrected by the other sensors' residuals in the
    same segment. The correction is fitted on the observed segments using leave-one-out features. ``speeds`` should be
    materialized.
    """
    spark = speeds.sparkSession
    profile = DailyProfile(
        spark, create_scratch_folder(spark, "speed-profile"), SEGMENT_MINUTES
    )
    profile.fit(speeds, "segment_start", "velocity")

    start_index, end_index = (
        segment_number(timestamp_literal(bound))
        for bound in align_to_segment_bounds(SEGMENT_MINUTES, start, end)
    )
    sensors = (
        profile.levels()
        .select("sensor_id")
        .join(assign_sensor_areas(positions), "sensor_id", "left")
    )
    grid = repartition_for_fan_out(sensors, "sensor_id").withColumn(
        "number", explode(sequence(start_index, end_index - 1))
    )
    grid = grid.select(
        "sensor_id", "area", start_of_segment("number").alias("segment_start")
    )
    grid = grid.join(speeds, _KEY, "left")
    residuals = profile.attach(
        grid, col("segment_start"), "profile", leave_out=col("velocity")
    ).select(
        *_KEY,
        "area",
        col("velocity").isNull().alias("is_gap"),
        when(col("velocity").isNull(), col("profile.usual")).alias("usual"),
        (col("profile.expected") - col("profile.usual")).alias("to_expected"),
        (col("velocity") - col("profile.usual")).alias("surprise"),
    )
    # Every large join has sensor_id among its join keys, so the grid can keep its partitioning and avoid a shuffle.
    with setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, False):
        residuals = materialize(residuals)
    samples = materialize(_with_peer_residuals(residuals).drop("area"))
    model = train(samples.filter(~col("is_gap")), _FEATURES, col("surprise"), ridge())
    gaps = model.transform(samples.filter("is_gap"))
    return gaps.select(*_KEY, apply_residual_correction("usual").alias("estimate"))


def is_held_out() -> Column:
    """Return a predicate that holds out one full day in seven per sensor, staggered across sensors."""
    return (pmod("sensor_id", lit(7)) + dayofmonth(utc_date("segment_start"))) % 7 == 0


def long_gap_reconstruction(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2014, 10, 20),
    end: datetime = datetime(2014, 11, 3),
) -> DataFrame:
    """Impute the counting sensors' speeds for gaps in the period and for days held out of training.

    On held-out days ``hidden_velocity`` is the ground truth, which can be used to assess accuracy on real gaps.
    """
    tables = Tables(spark, data_dir)
    speeds = materialize(
        aggregate_segment_speeds(tables.pzs.filter(in_period("ts", start, end)))
    )
    estimates = impute_missing_speeds(
        speeds.filter(~is_held_out()), tables.positions, start, end
    )
    holdout = speeds.filter(is_held_out()).withColumnRenamed(
        "velocity", "hidden_velocity"
    )
    return estimates.join(holdout, _KEY, "left").select(
        *_KEY, "hidden_velocity", "estimate"
    )


def _with_peer_residuals(df: DataFrame) -> DataFrame:
    """Add each peer group's leave-one-out mean residual. A pseudocount of one shrinks small groups' means toward zero."""
    residual = col("surprise")
    valid_residual = when(~isnan(residual), residual)
    network_totals = df.groupBy("segment_start").agg(
        F.sum(valid_residual).alias("network_sum"),
        count(valid_residual).alias("network_count"),
    )
    with_area_totals = with_area_aggregates(
        df, area_sum=F.sum(valid_residual), area_count=count(valid_residual)
    )

    def compute_peer_mean(name: str) -> Column:
        peer_count = col(f"{name}_count") - residual.isNotNull().cast("int")
        mean = (col(f"{name}_sum") - coalesce(residual, lit(0.0))) / (peer_count + 1)
        return coalesce(mean, lit(0.0)).alias(f"{name}_surprise")

    joined = Lookup(network_totals, "segment_start").join(with_area_totals, "left")
    return joined.select(*df.columns, *map(compute_peer_mean, _PEER_GROUPS))
