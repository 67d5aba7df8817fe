"""Spatiotemporal clustering of traffic jams across neighbouring sensors and 15-minute segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    monotonically_increasing_id,
    sequence,
    struct,
)

from roadloom.domain import JAM_SPEED_THRESHOLD, SEGMENT_MINUTES
from roadloom.functions.time import minutes_to_interval, segment_number
from roadloom.operators.graph import LINKS_PER_TASK, connected_components
from roadloom.operators.places import get_sensor_locations
from roadloom.operators.proximity import build_connectivity_links
from roadloom.operators.segments import aggregate_segment_speeds
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables
from roadloom.spatial.corridors import MAX_LINK_DISTANCE_M
from roadloom.traffic.jams import find_episodes


def find_jam_clusters(
    speeds: DataFrame,
    positions: DataFrame,
    max_link_m: float = MAX_LINK_DISTANCE_M,
    jam_threshold: float = JAM_SPEED_THRESHOLD,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return one row per jam cluster with its earliest segment, last segment start, and segment and sensor counts.

    Two jammed segments are connected if they start at most 15 minutes apart, at the same sensor or at sensors within
    ``max_link_m``. Episodes already group a sensor's consecutive segments, so they are the graph nodes. Each is
    exploded into its own segments plus the next one, so two episodes are adjacent in time exactly when they share one.
    """
    episodes = find_episodes(speeds, jam_threshold).join(
        get_sensor_locations(positions), "sensor_id", "left"
    )
    episodes = materialize(episodes.withColumn("node", monotonically_increasing_id()))
    segment_numbers = explode(
        sequence(segment_number("episode_start"), segment_number("episode_end"))
    )
    nodes = episodes.filter(col("place").isNotNull()).select(
        "node", "place", segment_numbers.alias("quarter")
    )
    components = connected_components(
        build_connectivity_links(nodes, max_link_m, by=["quarter"]), links_per_task
    )

    origin = F.min(struct("episode_start", "sensor_id"))
    by_cluster = episodes.join(components, "node", "left").groupBy(
        coalesce("component", "node").alias("jam")
    )
    return by_cluster.agg(
        origin["sensor_id"].alias("origin_sensor_id"),
        origin["episode_start"].alias("origin_start"),
        (F.max("episode_end") - minutes_to_interval(SEGMENT_MINUTES)).alias(
            "last_start"
        ),
        F.sum("segments").alias("segments"),
        count_distinct("sensor_id").alias("sensors"),
    ).drop("jam")


def jam_clusters(
    spark: SparkSession, data_dir: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Report the origin, extent and duration of each jam, combining both sensor types by id."""
    tables = Tables(spark, data_dir)
    return find_jam_clusters(
        aggregate_segment_speeds(tables.readings),
        tables.positions,
        links_per_task=links_per_task,
    )
