"""Speed imputation and lagged correlation using neighbouring sensors.

Both jobs pair every sensor with all sensors within a radius, because their results are defined over exactly those
pairs. Pairs are joined in blocks of 64 15-minute segments to avoid shuffling one row per pair and segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    get,
    getbit,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.columns import evaluate_once, floor_div, single_bit_mask
from roadloom.functions.time import start_of_segment
from roadloom.operators.places import SENSOR_DISTANCES_SQL, get_sensor_locations
from roadloom.operators.proximity import join_within_radius
from roadloom.operators.segments import (
    PZS_SPEEDS_SQL,
    with_segment_number,
    aggregate_segment_speeds,
)
from roadloom.operators.skew import join_with_fan_out, repartition_for_fan_out
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables

_SLOTS_PER_BLOCK = 64


def estimate_from_neighbours(
    speeds: DataFrame, positions: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Impute each sensor's missing segments with the inverse-distance-weighted mean speed of its ``neighbours``.

    Co-located sensors share estimates, so these are computed per location. Bitmasks of the segments available at one
    location and missing at another restrict the join to the speeds that are needed.
    """
    segments, sensors = _prepare_segments_and_locations(speeds, positions)
    segments = segments.join(sensors, "sensor_id")
    sites = sensors.groupBy("place").agg(count("*").alias("site_size"))
    site_totals = materialize(
        segments.groupBy("place", "block", "slot")
        .agg(count("*").alias("reporting"), F.sum("velocity").alias("speed_sum"))
        .join(sites, "place")
    )
    masks = materialize(
        site_totals.groupBy("place", "block").agg(
            bit_or(single_bit_mask("slot")).alias("offered"),
            bit_or(
                when(col("reporting") == col("site_size"), single_bit_mask("slot"))
            ).alias("complete"),
        )
    )
    weighted_pairs = join_within_radius(
        sites.select("place"), sites.select("place"), radius_m
    ).select(
        "place",
        col("other.place").alias("target"),
        (1 / greatest("distance_m", lit(1))).alias("weight"),
    )
    required_slots = (
        weighted_pairs.join(masks.drop("complete"), "place")
        .join(
            masks.select(col("place").alias("target"), "block", "complete"),
            ["target", "block"],
            "left",
        )
        .withColumn(
            "needed",
            col("offered").bitwiseAND(bitwise_not(coalesce("complete", lit(0)))),
        )
        .filter(col("needed") != 0)
    )
    site_estimates = (
        site_totals.join(
            repartition_for_fan_out(required_slots, "place", "block"),
            ["place", "block"],
        )
        .filter(getbit("needed", "slot") == 1)
        .groupBy(col("target").alias("place"), "block", "slot")
        .agg(
            F.sum("reporting").alias("neighbours"),
            (
                F.sum(col("weight") * col("speed_sum"))
                / F.sum(col("weight") * col("reporting"))
            ).alias("mean"),
        )
    )
    sensor_estimates = join_with_fan_out(sensors, materialize(site_estimates), "place")
    return sensor_estimates.join(
        segments, ["sensor_id", "block", "slot"], "left_anti"
    ).select(
        "sensor_id",
        start_of_segment(col("block") * _SLOTS_PER_BLOCK + col("slot")).alias(
            "segment_start"
        ),
        "neighbours",
        col("mean").alias("velocity"),
    )


def correlate_with_neighbours(
    speeds: DataFrame,
    positions: DataFrame,
    radius_m: float = 1000,
    lags_minutes: Sequence[int] = (0, 15, 30),
    min_matches: int = 20,
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each sensor's speed with each neighbour's speed ``lag_minutes`` earlier.

    The correlation is null if either series is constant. Pairs with fewer than ``min_matches`` matching segments are
    dropped.
    """
    valid_lags = range(0, (_SLOTS_PER_BLOCK + 1) * SEGMENT_MINUTES, SEGMENT_MINUTES)
    if not lags_minutes or any(lag not in valid_lags for lag in lags_minutes):
        raise ValueError(
            f"lags must be 0 to {_SLOTS_PER_BLOCK} whole quarter hours, not {lags_minutes!r} minutes"
        )
    lookback_slots = max(lags_minutes) // SEGMENT_MINUTES
    segments, sensors = _prepare_segments_and_locations(speeds, positions)
    pairs = join_within_radius(sensors, sensors, radius_m).select(
        "sensor_id", col("other.sensor_id").alias("neighbour_id")
    )
    speed_arrays = materialize(_build_speed_arrays(segments, lookback_slots))
    paired_speeds = (
        repartition_for_fan_out(
            pairs.filter(col("sensor_id") != col("neighbour_id")), "neighbour_id"
        )
        .join(
            speed_arrays.toDF("neighbour_id", "block", "neighbour_speeds"),
            "neighbour_id",
        )
        .join(speed_arrays, ["sensor_id", "block"])
        .select(
            "*",
            posexplode(F.slice("speeds", lookback_slots + 1, _SLOTS_PER_BLOCK)).alias(
                "slot", "own"
            ),
        )
        .filter(col("own").isNotNull())
    )
    correlation_exprs = (
        _correlation(
            col("own"),
            get(
                "neighbour_speeds",
                col("slot") + lookback_slots - lag // SEGMENT_MINUTES,
            ),
            lag,
        )
        for lag in sorted(set(lags_minutes))
    )
    correlations = paired_speeds.groupBy("sensor_id", "neighbour_id").agg(
        array(*correlation_exprs).alias("per_lag")
    )
    return correlations.select("sensor_id", "neighbour_id", inline("per_lag")).filter(
        col("matches") >= min_matches
    )


def neighbour_speed_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the counting sensors' missing speeds from sensors within 1 km."""
    tables = Tables(spark, data_dir)
    return estimate_from_neighbours(
        aggregate_segment_speeds(tables.pzs), tables.positions
    )


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the speeds of counting sensors within 1 km of each other, at lags of 0, 15 and 30 minutes."""
    tables = Tables(spark, data_dir)
    return correlate_with_neighbours(
        aggregate_segment_speeds(tables.pzs), tables.positions
    )


def _prepare_segments_and_locations(
    speeds: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the segments indexed by ``block`` and ``slot``, and the locations of sensors with at least one segment."""
    block = floor_div("segment_no", _SLOTS_PER_BLOCK)
    slot = pmod("segment_no", lit(_SLOTS_PER_BLOCK)).cast("int")
    segments = materialize(
        with_segment_number(speeds).select(
            "sensor_id", block.alias("block"), slot.alias("slot"), "velocity"
        )
    )
    reporting_sensors = segments.select("sensor_id").distinct()
    return segments, materialize(
        get_sensor_locations(positions).join(reporting_sensors, "sensor_id")
    )


def _build_speed_arrays(segments: DataFrame, lookback_slots: int) -> DataFrame:
    """Build a ``speeds`` array per sensor and block: the preceding ``lookback_slots`` slots, then the block's own."""
    current_block_position = struct(
        "block", (col("slot") + lookback_slots).alias("index")
    )
    next_block_position = struct(
        (col("block") + 1).alias("block"),
        (col("slot") + lookback_slots - _SLOTS_PER_BLOCK).alias("index"),
    )
    entries = segments.select(
        "sensor_id",
        "velocity",
        inline(array(current_block_position, next_block_position)),
    ).filter(col("index") >= 0)
    blocks = entries.groupBy("sensor_id", "block").agg(
        collect_list(struct("index", "velocity")).alias("entries")
    )
    indexed = blocks.select(
        "sensor_id", "block", evaluate_once(by_index=map_from_entries("entries"))
    )
    speeds = transform(
        sequence(lit(0), lit(lookback_slots + _SLOTS_PER_BLOCK - 1)),
        lambda i: try_element_at("by_index", i),
    )
    return indexed.select("sensor_id", "block", speeds.alias("speeds"))


def _correlation(
    sensor_speed: Column, neighbour_speed: Column, lag_minutes: int
) -> Column:
    # Detect constant series using min and max, since floating-point error leaves their variance slightly above zero.
    matched_speed = when(neighbour_speed.isNotNull(), sensor_speed)
    both_vary = (F.min(matched_speed) < F.max(matched_speed)) & (
        F.min(neighbour_speed) < F.max(neighbour_speed)
    )
    coefficient = try_divide(
        covar_pop(sensor_speed, neighbour_speed),
        stddev_pop(matched_speed) * stddev_pop(neighbour_speed),
    )
    return struct(
        lit(lag_minutes).alias("lag_minutes"),
        count(neighbour_speed).alias("matches"),
        when(both_vary, coefficient).alias("correlation"),
    )


NEIGHBOUR_SPEED_FILL_SQL = f"""
WITH s AS {PZS_SPEEDS_SQL}
SELECT d.sensor_id, n.segment_start, count(*) AS neighbours,
       sum(n.velocity / greatest(distance_m, 1)) / sum(1 / greatest(distance_m, 1)) AS velocity
FROM {SENSOR_DISTANCES_SQL} d
JOIN s n ON n.sensor_id = d.neighbour_id
ANTI JOIN s own ON own.sensor_id = d.sensor_id AND own.segment_start = n.segment_start
WHERE distance_m <= 1000 AND d.sensor_id IN (SELECT sensor_id FROM s)
GROUP BY ALL
"""

NEIGHBOUR_LAG_CORRELATION_SQL = f"""
WITH s AS {PZS_SPEEDS_SQL}
SELECT d.sensor_id, neighbour_id, lag_minutes, count(*) AS matches,
       if(min(own.velocity) < max(own.velocity) AND min(n.velocity) < max(n.velocity),
          corr(own.velocity, n.velocity), NULL) AS correlation
FROM (SELECT *, unnest([0, 15, 30]) AS lag_minutes FROM {SENSOR_DISTANCES_SQL} WHERE distance_m <= 1000) d
JOIN s own ON own.sensor_id = d.sensor_id
JOIN s n ON n.sensor_id = neighbour_id AND n.segment_start = own.segment_start - to_minutes(lag_minutes)
GROUP BY ALL HAVING count(*) >= 20
"""
