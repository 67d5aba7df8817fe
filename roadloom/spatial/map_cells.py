"""Hourly traffic aggregates per grid cell, for a heat map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from roadloom.functions.measures import mean_speed, sum_agg_exprs
from roadloom.functions.time import MINUTES_PER_HOUR
from roadloom.operators.places import SENSOR_LOCATIONS_SQL, assign_grid_cells
from roadloom.operators.segments import (
    MEAN_SPEED_SQL,
    READINGS_SQL,
    aggregate_segment_totals,
)
from roadloom.sources.tables import Tables


def aggregate_by_cell(
    readings: DataFrame, positions: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute sensor, reading and vehicle counts and mean speed per cell and hour, excluding unlocated sensors."""
    hourly_totals = aggregate_segment_totals(
        readings, MINUTES_PER_HOUR
    ).withColumnRenamed("segment_start", "hour_start")
    group_cols = ["cell_row", "cell_column", "hour_start"]
    with_cells = hourly_totals.join(
        assign_grid_cells(positions, cells_per_degree), "sensor_id"
    )
    cell_totals = (
        with_cells.groupBy(*group_cols)
        .agg(count("*").alias("sensors"), *sum_agg_exprs())
        .fillna(0, ["registration"])
    )
    return cell_totals.select(
        *group_cols,
        "sensors",
        "readings",
        "registration",
        mean_speed().alias("velocity"),
    )


def map_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic from both sensor types on a 0.01-degree grid."""
    tables = Tables(spark, data_dir)
    return aggregate_by_cell(tables.readings, tables.positions)


MAP_CELL_TRAFFIC_SQL = f"""
SELECT floor(latitude * 100)::INTEGER AS cell_row, floor(longitude * 100)::INTEGER AS cell_column,
       date_trunc('hour', ts) AS hour_start, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
       coalesce(sum(registration), 0)::BIGINT AS registration, {MEAN_SPEED_SQL} AS velocity
FROM {READINGS_SQL} JOIN {SENSOR_LOCATIONS_SQL} USING (sensor_id) WHERE ts IS NOT NULL GROUP BY ALL
"""
