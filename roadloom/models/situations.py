"""Per-sensor features at the end of each 15-minute segment, used as input to the speed and jam forecasts.

All features are point-in-time correct, including the daily profile, which is a running mean over previous days. One
table therefore supports any time-based train/test split without leaking the target segment into a forecast.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, minute, struct, when

from roadloom.domain import SEGMENT_MINUTES
from roadloom.features.clean import with_latest_weather
from roadloom.functions.time import (
    MINUTES_PER_HOUR,
    day_type,
    minutes_to_interval,
    segment_start,
    slot_of_day,
)
from roadloom.models.profile import assign_sensor_areas, with_area_aggregates
from roadloom.operators.segments import (
    filter_attributable,
    with_segment_number,
    segment_range_window,
    segment_window,
    value_at_offset,
)
from roadloom.operators.skew import GROUP_ROWS, Lookup, in_portions, split_skewed_groups
from roadloom.sources.scratch import materialize, stored
from roadloom.sources.tables import Weather

RECENT_FEATURES = (
    "to_closing",
    "to_previous",
    "to_last_hour",
    "to_mean",
    "to_mean_if_sparse",
    "above_mean",
)
DAILY_FEATURES = ("to_usual", "usual_change", "usual_dip")
CONTEXT_FEATURES = (
    "area_to_mean",
    "area_to_closing",
    "rainfall",
    "rainfall_change",
    "temperature",
)
ALL_FEATURES = (*RECENT_FEATURES, *DAILY_FEATURES, *CONTEXT_FEATURES)

# The last minutes of a segment indicate its speed trend.
_CLOSING_MINUTES = 5

# A district is an area, or a single sensor with no area. Features never depend on segments from another district.
_DISTRICT_KEY = ("district",)


def closing_speed() -> Column:
    """Return a reading's speed if it falls in the last minutes of its 15-minute segment, otherwise null."""
    return when(
        minute("ts") % SEGMENT_MINUTES >= SEGMENT_MINUTES - _CLOSING_MINUTES,
        col("velocity"),
    )


def build_samples(
    readings: DataFrame, positions: DataFrame, weather: Weather
) -> DataFrame:
    """Build one sample per sensor and 15-minute segment that has a ``velocity``.

    Each sample contains ``ALL_FEATURES`` (mostly differences from that velocity in km/h, 0 where unknown), plus the
    ``target_start`` and ``target_velocity`` (null if missing) of the next segment.
    """
    return build_samples_for_horizon(
        build_segments_with_area(readings, positions), weather, SEGMENT_MINUTES
    )


def build_segments_with_area(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate readings with a positive ``velocity`` into 15-minute segments and join each sensor's area."""
    segments = (
        filter_attributable(readings)
        .filter(col("velocity") > 0)
        .groupBy("sensor_id", segment_start("ts").alias("segment_start"))
        .agg(
            avg("velocity").alias("velocity"),
            avg(closing_speed()).alias("closing"),
            count("*").alias("count"),
        )
    )
    return Lookup(assign_sensor_areas(positions), "sensor_id").join(segments, "left")


def build_samples_for_horizon(
    area_segments: DataFrame, weather: Weather, minutes: int
) -> DataFrame:
    """Build samples from ``build_segments_with_area`` output, with targets ``minutes`` ahead (at most one day)."""
    return build_samples_by_horizon(area_segments, weather, [minutes])[minutes]


def build_samples_by_horizon(
    area_segments: DataFrame, weather: Weather, horizons: Collection[int]
) -> dict[int, DataFrame]:
    """Return the ``build_samples_for_horizon`` result for each horizon, given in minutes.

    All results scan the same materialized table, so they are cheap to re-read. That table stores raw speeds, which
    take less space than the derived features.

    Segments are shuffled once, by district, and both the sensor and area windows reuse that partitioning. Only
    districts too large for one task are shuffled per window. Weather is joined after the last shuffle.
    """
    segments = stored(area_segments)
    district = F.hash("area", when(col("area").isNull(), col("sensor_id")))
    non_skewed, skewed = split_skewed_groups(
        segments.withColumn("district", district), _DISTRICT_KEY, GROUP_ROWS
    )
    by_district = _with_area_means(
        in_portions(non_skewed, non_skewed.count(), *_DISTRICT_KEY), _DISTRICT_KEY
    )
    history = _build_sensor_history(by_district, weather, horizons, _DISTRICT_KEY)
    if skewed is not None:
        by_sensor = in_portions(_with_area_means(skewed), skewed.count(), "sensor_id")
        history = history.unionByName(
            _build_sensor_history(by_sensor, weather, horizons)
        )
    history = materialize(history.drop(*_DISTRICT_KEY))
    return {
        minutes: _derive_features(history, minutes).drop(
            *map(_horizon_column_name, horizons)
        )
        for minutes in horizons
    }


def _with_area_means(segments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    velocity = col("velocity")
    with_mean = (
        with_segment_number(segments)
        .withColumn("mean", avg(velocity).over(segment_window(by)))
        .drop("segment_no")
    )
    means = {
        f"area_to_{name}": avg(col(name) - velocity) for name in ("mean", "closing")
    }
    return with_area_aggregates(with_mean, by, **means).drop("area", "mean")


def _build_sensor_history(
    segments: DataFrame,
    weather: Weather,
    horizons: Collection[int],
    by: tuple[str, ...] = (),
) -> DataFrame:
    with_weather = with_latest_weather(segments, weather).drop(
        "temperature_at", "rainfall_at"
    )
    history = with_segment_number(with_weather).withColumns(
        {
            **{
                _horizon_column_name(minutes): value_at_offset("velocity", minutes, by)
                for minutes in horizons
            },
            "previous": value_at_offset("velocity", -SEGMENT_MINUTES, by),
            "last_hour": avg("velocity").over(
                segment_range_window(-MINUTES_PER_HOUR, -SEGMENT_MINUTES, by)
            ),
            "mean": avg("velocity").over(segment_window(by)),
            "rainfall_change": col("rainfall")
            - value_at_offset("rainfall", -SEGMENT_MINUTES, by),
        }
    )
    with_slots = history.withColumns(
        {"day_type": day_type("segment_start"), "slot": slot_of_day("segment_start")}
    )
    slot_window = Window.partitionBy("sensor_id", "day_type", "slot", *by)
    prior_days_window = slot_window.orderBy("segment_no").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_target_stats(target: Column) -> Column:
        return struct(
            target.alias("velocity"),
            count(target).over(prior_days_window).alias("days"),
            avg(target).over(prior_days_window).alias("usual"),
            avg(target - col("velocity")).over(prior_days_window).alias("change"),
        )

    targets = {
        name: build_target_stats(col(name))
        for name in map(_horizon_column_name, horizons)
    }
    return with_slots.withColumns(targets).drop("segment_no", "day_type", "slot")


def _derive_features(history: DataFrame, horizon_minutes: int) -> DataFrame:
    velocity = col("velocity")
    target = col(_horizon_column_name(horizon_minutes))
    shrinkage_factor = target["days"] / (target["days"] + 2)
    to_mean = col("mean") - velocity
    to_usual = target["usual"] - velocity
    speed_cols = ("closing", "previous", "last_hour", "mean")
    samples = history.withColumns(
        {
            "target_velocity": target["velocity"],
            **{f"to_{name}": col(name) - velocity for name in speed_cols},
            "target_start": col("segment_start") + minutes_to_interval(horizon_minutes),
            "to_mean_if_sparse": to_mean / col("count"),
            "above_mean": greatest(-to_mean, lit(0.0)),
            "to_usual": shrinkage_factor * to_usual,
            "usual_change": shrinkage_factor * target["change"],
            "usual_dip": shrinkage_factor * (to_usual - to_mean),
        }
    )
    return samples.drop("segment_start", "count", *speed_cols).fillna(
        0.0, list(ALL_FEATURES)
    )


def _horizon_column_name(minutes: int) -> str:
    return f"ahead_{minutes}"
