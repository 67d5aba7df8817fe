"""Road corridors: connected components of nearby sensors, their speeds, and shortest paths along them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
)

from roadloom.domain import JAM_SPEED_THRESHOLD, validate_jam_limit
from roadloom.functions.measures import is_jammed
from roadloom.operators.graph import (
    LINKS_PER_TASK,
    connected_components,
    shortest_routes,
)
from roadloom.operators.places import get_sensor_locations
from roadloom.operators.proximity import (
    build_connectivity_links,
    find_nearest_candidates,
    join_within_radius,
)
from roadloom.operators.segments import aggregate_segment_speeds
from roadloom.operators.skew import Lookup
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables

# Sensors at most this many metres apart are assumed to be on the same road.
MAX_LINK_DISTANCE_M = 500


def group_into_corridors(
    positions: DataFrame,
    max_link_m: float = MAX_LINK_DISTANCE_M,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Label each located sensor with the minimum sensor id (``corridor_id``) and size of its connected component."""
    nodes = get_sensor_locations(positions).withColumnRenamed("sensor_id", "node")
    labelled = nodes.join(
        connected_components(
            build_connectivity_links(nodes, max_link_m), links_per_task
        ),
        "node",
        "left",
    )
    label = coalesce("component", "node").alias("label")
    members = materialize(labelled.select(col("node").alias("sensor_id"), label))
    sizes = members.groupBy("label").agg(
        F.min("sensor_id").alias("corridor_id"), count("*").alias("corridor_size")
    )
    return Lookup(sizes, "label").join(members).drop("label")


def aggregate_corridor_speeds(
    speeds: DataFrame, corridors: DataFrame, jam_threshold: float = JAM_SPEED_THRESHOLD
) -> DataFrame:
    """Aggregate speeds and counts of reporting and jammed sensors per corridor and 15-minute segment.

    ``velocity`` is the harmonic mean: the average speed of a trip that covers an equal distance at each sensor's speed.
    The arithmetic mean would underweight the slow stretches, which account for most of the travel time.
    """
    validate_jam_limit(jam_threshold)
    by_segment = speeds.join(corridors, "sensor_id").groupBy(
        "corridor_id", "segment_start", "corridor_size"
    )
    return by_segment.agg(
        count("*").alias("sensors"),
        count_if(is_jammed("velocity", jam_threshold)).alias("jammed_sensors"),
        (1 / avg(1 / col("velocity"))).alias("velocity"),
        F.min("velocity").alias("min_velocity"),
    )


def route_to_sources(
    positions: DataFrame,
    source_ids: DataFrame,
    max_link_m: float = MAX_LINK_DISTANCE_M,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Find the nearest ``source_id`` by path length (``route_m``) for each located sensor not in ``source_ids``.

    Both are null if no source is reachable. No path is shorter than the straight line, so a location within one link of
    a source is assigned the nearest one directly. Links are built only for the remaining locations.
    """
    sources = source_ids.select("sensor_id", lit(True).alias("is_source")).distinct()
    sensors = materialize(
        get_sensor_locations(positions).join(sources, "sensor_id", "left")
    )
    targets = sensors.filter(col("is_source").isNull())
    source_sites = (
        sensors.filter("is_source")
        .groupBy("place")
        .agg(F.min("sensor_id").alias("origin"))
    )
    sites = targets.groupBy("place").agg(F.min("sensor_id").alias("node"))

    nearest_source = F.min(
        struct(col("distance_m").alias("length"), "other.origin")
    ).alias("route")
    direct_routes = (
        find_nearest_candidates(sites.select("place"), source_sites, 1, max_link_m)
        .groupBy("place")
        .agg(nearest_source)
    )
    sites = materialize(sites.join(direct_routes, "place", "left"))
    unmatched_sites = sites.filter(col("route").isNull()).select("place", "node")
    links = join_within_radius(
        unmatched_sites, sites.select("place", "node"), max_link_m
    ).select(
        col("other.node").alias("node"),
        col("node").alias("other"),
        col("distance_m").alias("step"),
        struct(floor("place.latitude").alias("band"), "place.longitude").alias(
            "region"
        ),
    )
    seed_routes = sites.filter(col("route").isNotNull()).select("node", "route.*")
    routes = shortest_routes(
        links.filter(col("node") != col("other")), seed_routes, links_per_task
    )
    site_routes = sites.select("place", "node").join(routes, "node")
    sensor_routes = Lookup(site_routes, "place").join(targets, "left")
    return sensor_routes.select(
        "sensor_id", col("origin").alias("source_id"), col("length").alias("route_m")
    )


def sensor_corridors(
    spark: SparkSession, data_dir: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Assign each sensor to a corridor for road-level forecasting."""
    return group_into_corridors(
        Tables(spark, data_dir).positions, links_per_task=links_per_task
    )


def corridor_speeds(
    spark: SparkSession, data_dir: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute each corridor's speed time series, combining both sensor types by id."""
    tables = Tables(spark, data_dir)
    corridors = group_into_corridors(tables.positions, links_per_task=links_per_task)
    return aggregate_corridor_speeds(
        aggregate_segment_speeds(tables.readings), corridors
    )


def route_to_counting_sensor(
    spark: SparkSession, data_dir: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """For each site without vehicle counts, find the nearest counting sensor on the same road to use as a proxy."""
    tables = Tables(spark, data_dir)
    routes = route_to_sources(
        tables.positions, tables.pzs, links_per_task=links_per_task
    )
    return routes.withColumnRenamed("source_id", "counting_sensor_id")
