"""Infer the direction in which jams propagate between neighbouring sensors.

Sensor positions do not indicate the direction of travel. Queues grow upstream, so a neighbour that jams first is
downstream, and its speed is a leading indicator for forecasts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, sequence

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.time import segment_number
from roadloom.operators.segments import POOLED_SPEEDS_SQL, aggregate_segment_speeds
from roadloom.sources.scratch import materialize
from roadloom.sources.tables import Tables
from roadloom.spatial.nearest import NEAREST_SENSORS_SQL, find_nearest_sensors
from roadloom.traffic.jams import find_episodes


def compare_jam_onsets(
    episodes: DataFrame, neighbours: DataFrame, within_minutes: int = 30
) -> DataFrame:
    """Count each sensor's ``jams`` and, for each of its ``neighbours``, how many have a matching jam onset there.

    ``neighbour_first``, ``together`` and ``neighbour_later`` count the jams where the neighbour's onset was up to
    ``within_minutes`` earlier, in the same segment, and up to ``within_minutes`` later, respectively.
    Sensors without jams are omitted.
    """
    max_lag_segments = within_minutes // SEGMENT_MINUTES
    onsets = materialize(
        episodes.select("sensor_id", segment_number("episode_start").alias("quarter"))
    )
    lag = col("lag")
    lag_conditions = {
        "neighbour_first": lag < 0,
        "together": lag == 0,
        "neighbour_later": lag > 0,
    }
    neighbour_onsets = (
        onsets.withColumn(
            "lag", explode(sequence(lit(-max_lag_segments), lit(max_lag_segments)))
        )
        .groupBy(
            col("sensor_id").alias("neighbour_id"),
            (col("quarter") - lag).alias("quarter"),
        )
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in lag_conditions.items()
            )
        )
    )
    return (
        onsets.join(neighbours, "sensor_id")
        .join(neighbour_onsets, ["neighbour_id", "quarter"], "left")
        .groupBy("sensor_id", "neighbour_id", "distance_m")
        .agg(
            count("*").alias("jams"),
            *(count_if(name).alias(name) for name in lag_conditions),
        )
    )


def jam_spillback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare jam onsets between each site and its five nearest neighbours, pooling both sensor types by id."""
    tables = Tables(spark, data_dir)
    return compare_jam_onsets(
        find_episodes(aggregate_segment_speeds(tables.readings)),
        find_nearest_sensors(tables.positions),
    )


JAM_SPILLBACK_SQL = f"""
WITH jammed AS (SELECT sensor_id, segment_start FROM {POOLED_SPEEDS_SQL} WHERE velocity < 30),
onsets AS (FROM jammed EXCEPT SELECT sensor_id, segment_start + INTERVAL 15 MINUTE FROM jammed)
SELECT sensor_id, neighbour_id, distance_m, count(DISTINCT segment_start) AS jams,
       count(DISTINCT segment_start) FILTER (minutes IN (-30, -15)) AS neighbour_first,
       count(DISTINCT segment_start) FILTER (minutes = 0) AS together,
       count(DISTINCT segment_start) FILTER (minutes IN (15, 30)) AS neighbour_later
FROM (SELECT n.*, own.segment_start, date_diff('minute', own.segment_start, other.segment_start) AS minutes
      FROM ({NEAREST_SENSORS_SQL}) n
      JOIN onsets own ON own.sensor_id = n.sensor_id
      LEFT JOIN onsets other ON other.sensor_id = n.neighbour_id)
GROUP BY ALL
"""
