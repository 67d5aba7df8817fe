"""Find each sensor's nearest neighbours, whose traffic can be used as forecast input."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from roadloom.operators.places import SENSOR_DISTANCES_SQL, get_sensor_locations
from roadloom.operators.proximity import find_nearest_candidates
from roadloom.operators.skew import Lookup
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables


def find_nearest_sensors(
    positions: DataFrame, num_neighbours: int = 5, radius_m: float = 2000
) -> DataFrame:
    """Return each sensor's nearest neighbours within ``radius_m``, ranked from 1 by distance and then by id.

    The search runs once per location rather than per sensor. It fetches ``num_neighbours + 1`` candidates because they
    may include the sensor itself. Among co-located sensors, only that many with the lowest ids can ever be selected.
    """
    locations = get_sensor_locations(positions)
    num_candidates = num_neighbours + 1
    sites = materialize(
        _collect_smallest_per_location(locations, "sensor_id", num_candidates)
    )
    candidates = find_nearest_candidates(
        sites.select("place"), sites, num_candidates, radius_m
    )
    candidates = candidates.select(
        "place", "distance_m", explode("other.least").alias("neighbour_id")
    )
    candidate_structs = candidates.withColumn(
        "offer", struct("distance_m", "neighbour_id")
    )
    nearest = Lookup(
        materialize(
            _collect_smallest_per_location(candidate_structs, "offer", num_candidates)
        ),
        "place",
    ).join(locations)
    neighbours = F.filter(
        "least", lambda candidate: candidate["neighbour_id"] != col("sensor_id")
    )
    ranked = nearest.select(
        "sensor_id",
        posexplode(F.slice(neighbours, 1, num_neighbours)).alias("index", "offer"),
    )
    rank = (col("index") + 1).alias("neighbour_rank")
    return ranked.select("sensor_id", rank, "offer.neighbour_id", "offer.distance_m")


def nearest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's five nearest neighbours within 2 km."""
    return find_nearest_sensors(Tables(spark, data_dir).positions)


def _collect_smallest_per_location(df: DataFrame, column: str, n: int) -> DataFrame:
    """Collect the ``n`` smallest values per ``place`` into the sorted array ``least``, pruning before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy("place").orderBy(column))
    )
    sorted_values = sort_array(collect_list(column)).alias("least")
    return ranked.filter(col("rank") <= n).groupBy("place").agg(sorted_values)


NEAREST_SENSORS_SQL = f"""
SELECT sensor_id, (row_number() OVER w)::INTEGER AS neighbour_rank, neighbour_id, distance_m
FROM {SENSOR_DISTANCES_SQL} WHERE distance_m <= 2000
WINDOW w AS (PARTITION BY sensor_id ORDER BY distance_m, neighbour_id) QUALIFY neighbour_rank <= 5
"""
