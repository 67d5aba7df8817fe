"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task. This module builds a histogram instead and sums its
counts into narrow buckets. The bucket totals identify which bucket holds a target rank, and only that bucket is sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log1p, signum, when

from roadloom.functions.columns import ColumnOrName, any_of, as_column, floor_div

# Each bucket spans about 0.1% of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 1024


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Count the ``frequency`` of each ``value`` per group. Keys and values must not be null."""
    return df.groupBy(*keys, as_column(value).alias("value")).agg(
        count("*").alias("frequency")
    )


def compute_percentiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``total`` count and nearest-rank percentiles from ``build_histogram`` output."""
    ranks = {
        name: floor_div(col("total") * percentile + 99, 100)
        for name, percentile in percentiles.items()
    }
    return _values_at_ranks(histogram, keys, ranks)


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each histogram group's ``total`` count and median, averaging the middle two values for even counts."""
    ranks = {
        "lower": floor_div(col("total") + 1, 2),
        "upper": floor_div(col("total") + 2, 2),
    }
    middle_values = _values_at_ranks(histogram, keys, ranks)
    return middle_values.select(
        *keys, "total", ((col("lower") + col("upper")) / 2).alias(output_col)
    )


def _values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's values at ``ranks``, which are 1-based and may reference the group's ``total``."""
    bucket = floor(signum("value") * log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    # A non-nullable join key stops Spark from adding a null filter to one side, so both sides reuse one shuffle.
    bucketed = histogram.withColumn("band", coalesce(bucket, lit(0)))

    window = Window.partitionBy(*keys)
    buckets = bucketed.groupBy(*keys, "band").agg(F.sum("frequency").alias("size"))
    buckets = buckets.withColumns(
        {
            "total": F.sum("size").over(window),
            "below": F.sum("size").over(window.orderBy("band")) - col("size"),
        }
    )
    contains_rank = (
        rank.between(col("below") + 1, col("below") + col("size"))
        for rank in ranks.values()
    )
    target_buckets = buckets.filter(any_of(contains_rank))

    cumulative_count = col("below") + F.sum("frequency").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    ranked = bucketed.join(target_buckets, [*keys, "band"]).withColumn(
        "reached", cumulative_count
    )
    agg_exprs = (
        F.min(when(col("reached") >= rank, col("value"))).alias(name)
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*keys, "total").agg(*agg_exprs)
