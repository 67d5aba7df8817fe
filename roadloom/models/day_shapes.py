"""Cluster sensors by their daily traffic profile, such as a morning, evening or double peak."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    transform,
    when,
)

from roadloom.functions.columns import sum_of
from roadloom.operators.segments import filter_attributable
from roadloom.session import run_concurrently
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.tables import Tables

_HOURS = range(24)


def build_flow_profiles(readings: DataFrame) -> DataFrame:
    """For each sensor with traffic, return the sum of its 24 hourly mean flows and each hour's share as ``profile``."""
    hourly = (
        filter_attributable(readings)
        .filter(col("registration") >= 0)
        .groupBy("sensor_id", F.hour("ts").alias("hour"))
        .agg(avg("registration").alias("flow"))
    )
    flows = array(
        *(
            F.sum(when(col("hour") == hour, col("flow")).otherwise(0.0))
            for hour in _HOURS
        )
    )
    daily = hourly.groupBy("sensor_id").agg(
        F.sum("flow").alias("total_flow"), flows.alias("flows")
    )
    shares = transform("flows", lambda flow: flow / col("total_flow"))
    return daily.filter(col("total_flow") > 0).select(
        "sensor_id", "total_flow", shares.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each sensor a k-means ``cluster`` and compute its ``distance`` to the centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used. The centroids
    and cluster sizes are written to a new table at ``centroids_path``.
    """
    spark = profiles.sparkSession
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, predictionCol="cluster"
        ).fit(points)

    if points.isEmpty():
        assigned = points.withColumn("cluster", lit(0))
    else:
        best = min(
            run_concurrently(spark, fit_kmeans, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
        assigned = best.transform(points)

    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias(
        "mean_profile"
    )
    centroids = assigned.groupBy("cluster").agg(
        count("*").alias("sensors"), mean_profile
    )
    centroids.write.parquet(centroids_path)
    # The centroid table has one row per cluster, so it is safe to broadcast.
    joined = assigned.join(
        broadcast(spark.read.schema(centroids.schema).parquet(centroids_path)),
        "cluster",
    )
    distance = sqrt(
        sum_of(
            (col("profile")[hour] - col("mean_profile")[hour]) ** 2 for hour in _HOURS
        )
    )
    return joined.select(
        "sensor_id", "total_flow", "cluster", distance.alias("distance")
    )


def daily_pattern_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the counting sensors into four daily traffic patterns and write each cluster's mean profile."""
    path = f"{output or create_scratch_folder(spark, 'day-shapes')}/mean_profiles"
    return cluster_profiles(build_flow_profiles(Tables(spark, data_dir).pzs), path)
