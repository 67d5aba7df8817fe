"""Daily profiles that capture traffic seasonality: the typical value of a measure per sensor and time of day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from roadloom.functions.time import day_type, slot_of_day
from roadloom.operators.places import assign_grid_cells

_TIME_OF_DAY = ["day_type", "slot"]
_SCHEMAS = {
    "sums": "sensor_id bigint, day_type string, slot int, total double, days bigint",
    "network": "day_type string, slot int, network_mean double",
    "levels": "sensor_id bigint, sensor_mean double, level double",
}
# Weight of the network-wide prior, in days of sensor data.
_PRIOR_DAYS = 2
# Areas are about two kilometres across.
_AREAS_PER_DEGREE = 50


def assign_sensor_areas(positions: DataFrame) -> DataFrame:
    """Assign a grid ``area`` to each sensor with a known position. Sensors in an area tend to see similar traffic."""
    cells = assign_grid_cells(positions, _AREAS_PER_DEGREE)
    return cells.select("sensor_id", struct("cell_row", "cell_column").alias("area"))


def with_area_aggregates(
    segments: DataFrame, by: tuple[str, ...] = (), **aggregates: Column
) -> DataFrame:
    """Add window aggregates per ``area`` and ``segment_start``; they are null for rows without an area.

    Most areas have few sensors, so an aggregated table would have nearly as many rows as ``segments`` and be too large
    to broadcast. A window needs one shuffle, and each window partition holds only one row per sensor in the area. No
    shuffle is needed if the input is already partitioned by the ``by`` columns, which must keep each area together.
    """
    has_area = col("area").isNotNull()
    salted = segments.withColumn("unplaced", when(~has_area, col("sensor_id")))
    area_window = Window.partitionBy("segment_start", "area", "unplaced", *by)
    agg_columns = {
        name: when(has_area, aggregate.over(area_window))
        for name, aggregate in aggregates.items()
    }
    return salted.withColumns(agg_columns).drop("unplaced")


class DailyProfile:
    """A saved time-of-day profile with slots of length ``minutes``, computed separately for workdays and weekends.

    Stores the network mean per slot, each sensor's ``level`` relative to that mean, and per-sensor sums. For sensors
    with few days of data, the ``usual`` value shrinks toward the network mean scaled by the sensor's level.
    """

    def __init__(self, spark: SparkSession, path: str, minutes: int):
        self._spark = spark
        self._path = path
        self._minutes = minutes

    def fit(self, segments: DataFrame, time_col: str, value_col: str) -> None:
        """Fit and save the profile. Expects one row per sensor and segment."""
        by_time_of_day = self._with_time_of_day(segments, col(time_col)).groupBy(
            "sensor_id", *_TIME_OF_DAY
        )
        self._write(
            "sums",
            by_time_of_day.agg(
                F.sum(value_col).alias("total"), count(value_col).alias("days")
            ),
        )
        sums = self._read("sums")
        mean = F.sum("total") / F.sum("days")
        self._write(
            "network", sums.groupBy(_TIME_OF_DAY).agg(mean.alias("network_mean"))
        )
        level = try_divide(F.sum("total"), F.sum(col("days") * col("network_mean")))
        by_sensor = sums.join(self._network(), _TIME_OF_DAY).groupBy("sensor_id")
        self._write(
            "levels", by_sensor.agg(mean.alias("sensor_mean"), level.alias("level"))
        )

    def levels(self) -> DataFrame:
        """Return each sensor's unadjusted ``sensor_mean`` and its relative ``level`` (1 for an average sensor)."""
        return self._read("levels")

    def attach(
        self,
        df: DataFrame,
        time_col: Column,
        output_col: str,
        leave_out: Column | None = None,
    ) -> DataFrame:
        """Add a struct with ``usual``, ``expected``, ``sensor_mean`` and ``network_mean`` at ``time_col``.

        ``expected`` is the network mean scaled by the sensor's level. For rows the profile was fitted on, pass their
        value as ``leave_out`` to prevent target leakage through ``usual``.
        """
        joined = (
            self._with_time_of_day(df, time_col)
            .join(self._network(), _TIME_OF_DAY, "left")
            .join(self.levels(), "sensor_id", "left")
            .join(self._read("sums"), ["sensor_id", *_TIME_OF_DAY], "left")
        )
        excluded_value = lit(None).cast("double") if leave_out is None else leave_out
        total = coalesce("total", lit(0.0)) - coalesce(excluded_value, lit(0.0))
        days = coalesce("days", lit(0)) - excluded_value.isNotNull().cast("int")
        expected = coalesce(col("level") * col("network_mean"), "sensor_mean")
        usual = (total + _PRIOR_DAYS * expected) / (days + _PRIOR_DAYS)
        profile = struct(
            usual.alias("usual"),
            expected.alias("expected"),
            "sensor_mean",
            "network_mean",
        )
        return joined.select(*df.columns, profile.alias(output_col))

    def _with_time_of_day(self, df: DataFrame, time_col: Column) -> DataFrame:
        return df.withColumns(
            {
                "day_type": day_type(time_col),
                "slot": slot_of_day(time_col, self._minutes),
            }
        )

    def _network(self) -> DataFrame:
        # Safe to broadcast: two day types with at most 1440 slots each.
        return broadcast(self._read("network"))

    def _write(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self._path}/{name}")

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[name]).parquet(f"{self._path}/{name}")
