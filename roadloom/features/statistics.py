"""Pairwise correlations and distribution drift for the feature table."""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from roadloom.features.table import SEGMENT_FEATURES_SQL, segment_features
from roadloom.functions.time import timestamp_literal
from roadloom.models.learning import TRAINING_END
from roadloom.operators.skew import Lookup, in_portions
from roadloom.session import run_concurrently
from roadloom.sources.scratch import materialize, stored

MEASURES = ("completeness", "rainfall", "registration", "temperature", "velocity")
NUMERIC_FEATURES = tuple(sorted([*MEASURES, "latitude", "longitude"]))


def compute_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` correlation coefficients for each pair of columns.

    Only rows where both columns are non-null are used; ``feature_rows`` is their count. The coefficients are null
    unless both columns vary over those rows. Ranks come from per-column histograms to avoid sorting the input.
    """
    df = materialize(df.select([col(name).cast("double") for name in cols]))
    ranks = _compute_mean_ranks(df, cols)

    def build_rank_lookup(name: str) -> Lookup:
        col_ranks = ranks.filter(col("feature") == name)
        return Lookup(
            col_ranks.select(
                col("value").alias(name), struct(*cols).alias(f"{name}_rank")
            ),
            name,
        )

    for lookup in run_concurrently(df.sparkSession, build_rank_lookup, cols):
        df = lookup.join(df, "left")
    pairs = df.select(
        inline(array(*(_feature_pair_struct(a, b) for a, b in combinations(cols, 2))))
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlations = pairs.groupBy("feature_a", "feature_b").agg(
        count("a").alias("feature_rows"),
        when(both_vary, _safe_corr("a", "b")).alias("pearson"),
        when(both_vary, _safe_corr("rank_a", "rank_b")).alias("spearman"),
    )
    pair_keys = (
        struct(lit(a).alias("feature_a"), lit(b).alias("feature_b"))
        for a, b in combinations(cols, 2)
    )
    all_pairs = df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*pair_keys))
    )
    return all_pairs.join(correlations, all_pairs.columns, "left").fillna(
        0, ["feature_rows"]
    )


def measure_drift(
    features: DataFrame, since: datetime, cols: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic per sensor and ``feature`` for values before vs. on or after ``since``.

    ``drift`` is null if either period has no values. Each window partition holds only the distinct values of one
    sensor and feature.
    """
    is_recent = (col("timestamp") >= timestamp_literal(since)).alias("is_recent")
    wide_df = stored(
        features.select(
            "sensor_id", is_recent, *(col(name).cast("double") for name in cols)
        )
    )
    # Partition by sensor so each of its values is counted in one task instead of partially in every task.
    by_sensor = in_portions(wide_df, wide_df.count(), "sensor_id")
    long_df = by_sensor.unpivot(
        ["sensor_id", "is_recent"], list(cols), "feature", "value"
    )
    periods = {"training_rows": ~col("is_recent"), "recent_rows": col("is_recent")}
    counts = long_df.groupBy("sensor_id", "feature", "value").agg(
        *(
            count(when(condition, col("value"))).alias(name)
            for name, condition in periods.items()
        )
    )
    window = Window.partitionBy("sensor_id", "feature")
    training_cdf, recent_cdf = (
        try_divide(F.sum(n).over(window.orderBy("value")), F.sum(n).over(window))
        for n in periods
    )
    cdf_diffs = counts.withColumn("gap", F.abs(training_cdf - recent_cdf)).groupBy(
        "sensor_id", "feature"
    )
    return cdf_diffs.agg(
        *(F.sum(name).alias(name) for name in periods), F.max("gap").alias("drift")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the counting sensors' features to guide feature selection for forecasting."""
    return compute_correlations(segment_features(spark, data_dir), NUMERIC_FEATURES)


def feature_drift(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Measure each counting sensor's feature drift since training, to decide when to retrain."""
    return measure_drift(segment_features(spark, data_dir), training_end)


def _compute_mean_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute mean ranks for each ``feature`` and ``value``.

    Each output column named in ``cols`` holds the mean rank among rows where that input column is non-null.
    Cumulative counts are computed per range partition, then offset by the totals of the preceding partitions.
    """
    not_null_flags = struct(
        *(col(name).isNotNull().alias(name) for name in cols)
    ).alias("has")
    long_df = (
        df.select("*", not_null_flags)
        .unpivot("has", list(cols), "feature", "value")
        .filter(col("value").isNotNull())
    )
    counts = long_df.groupBy("feature", "value").agg(
        *(count_if(f"has.{name}").alias(name) for name in cols)
    )
    counts = materialize(
        counts.repartitionByRange("feature", "value").withColumn(
            "range", spark_partition_id()
        )
    )

    offset_window = (
        Window.partitionBy("feature")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = counts.groupBy("feature", "range").agg(
        *(F.sum(name).alias(name) for name in cols)
    )
    offsets = struct(
        *(
            coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
            for name in cols
        )
    )
    counts_with_offsets = counts.join(
        totals.select("feature", "range", offsets.alias("before")), ["feature", "range"]
    )
    rank_window = Window.partitionBy("feature", "range").orderBy("value")
    ranks = (
        (
            col("before")[name] + F.sum(name).over(rank_window) - (col(name) - 1) / 2
        ).alias(name)
        for name in cols
    )
    return materialize(counts_with_offsets.select("feature", "value", *ranks))


def _feature_pair_struct(a: str, b: str) -> Column:
    both_not_null = col(a).isNotNull() & col(b).isNotNull()
    values = {
        "a": col(a),
        "b": col(b),
        "rank_a": col(f"{a}_rank")[b],
        "rank_b": col(f"{b}_rank")[a],
    }
    masked_values = (
        when(both_not_null, value).alias(name) for name, value in values.items()
    )
    return struct(lit(a).alias("feature_a"), lit(b).alias("feature_b"), *masked_values)


def _safe_corr(a: str, b: str) -> Column:
    """Compute the Pearson correlation, returning null for a constant column where ``corr`` would raise an error."""
    return try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))


_UNPIVOTED_FEATURES_SQL = f"""(
    SELECT row, sensor_id, timestamp, unnest({list(NUMERIC_FEATURES)}) AS feature,
           unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value
    FROM (SELECT *, row_number() OVER () AS row FROM ({SEGMENT_FEATURES_SQL}))
)"""

FEATURE_CORRELATIONS_SQL = f"""
WITH long AS MATERIALIZED (FROM {_UNPIVOTED_FEATURES_SQL} WHERE value IS NOT NULL), ranked AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y,
           rank() OVER by_x + count(*) OVER by_x AS rank_x, rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM long a JOIN long b ON a.row = b.row AND a.feature < b.feature
    WINDOW by_x AS (PARTITION BY a.feature, b.feature ORDER BY a.value),
           by_y AS (PARTITION BY a.feature, b.feature ORDER BY b.value)
), names AS (SELECT unnest({list(NUMERIC_FEATURES)}) AS name)
SELECT a.name AS feature_a, b.name AS feature_b, count(x) AS feature_rows,
       if(least(count(DISTINCT x), count(DISTINCT y)) > 1, corr(x, y), NULL) AS pearson,
       if(least(count(DISTINCT x), count(DISTINCT y)) > 1, corr(rank_x, rank_y), NULL) AS spearman
FROM names a JOIN names b ON a.name < b.name LEFT JOIN ranked r ON r.feature_a = a.name AND r.feature_b = b.name
GROUP BY a.name, b.name
"""

FEATURE_DRIFT_SQL = f"""
WITH shares AS (
    SELECT *, count(old) OVER up_to / nullif(count(old) OVER whole, 0) AS old_share,
           count(new) OVER up_to / nullif(count(new) OVER whole, 0) AS new_share
    FROM (SELECT *, if(timestamp < '2014-10-30', value, NULL) AS old, if(timestamp >= '2014-10-30', value, NULL) AS new
          FROM {_UNPIVOTED_FEATURES_SQL} WHERE feature IN {MEASURES})
    WINDOW whole AS (PARTITION BY sensor_id, feature), up_to AS (PARTITION BY sensor_id, feature ORDER BY value)
)
SELECT sensor_id, feature, count(old) AS training_rows, count(new) AS recent_rows,
       max(abs(old_share - new_share)) AS drift
FROM shares GROUP BY ALL
"""
