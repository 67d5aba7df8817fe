"""Resolve each sensor to a single valid location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from roadloom.functions.geo import make_geo_point


def get_sensor_locations(positions: DataFrame) -> DataFrame:
    """Return one ``place`` per ``sensor_id`` with valid coordinates, taking the minimum if there are several."""
    valid_locations = positions.select(
        "sensor_id", make_geo_point().alias("place")
    ).dropna()
    return valid_locations.groupBy("sensor_id").agg(F.min("place").alias("place"))


def get_sensor_coordinates(positions: DataFrame) -> DataFrame:
    """Return ``get_sensor_locations`` with ``place`` flattened into ``latitude`` and ``longitude`` columns."""
    return get_sensor_locations(positions).select("sensor_id", "place.*")


def assign_grid_cells(positions: DataFrame, cells_per_degree: int) -> DataFrame:
    """Assign each sensor a ``cell_row`` and ``cell_column`` on a latitude/longitude grid."""
    return get_sensor_coordinates(positions).select(
        "sensor_id",
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_column"),
    )


SENSOR_LOCATIONS_SQL = """(
    SELECT sensor_id, latitude, longitude FROM sensor_positions
    WHERE sensor_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY latitude, longitude) = 1
)"""
SENSOR_DISTANCES_SQL = f"""(
    SELECT a.sensor_id, b.sensor_id AS neighbour_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM {SENSOR_LOCATIONS_SQL} a JOIN {SENSOR_LOCATIONS_SQL} b ON a.sensor_id <> b.sensor_id
)"""
