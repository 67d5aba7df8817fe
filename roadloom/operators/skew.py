"""Join and grouping helpers that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadloom.functions.columns import sum_of
from roadloom.session import get_shuffle_partitions
from roadloom.sources.scratch import materialize, stored

# A lookup table is broadcast only if it is within both limits.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64_000_000

# Maximum rows per key for a single task; larger groups are treated as skewed.
GROUP_ROWS = 1_000_000

# Maximum rows per key in a fan-out join, where each row can have thousands of matches.
FAN_OUT_ROWS = 1_000

# Target rows per partition for tasks that add many columns and hold several copies of the rows in memory.
PORTION_ROWS = 200_000


class Lookup:
    """A lookup table that is materialized and sized once, then joined to any number of large DataFrames.

    A small table is broadcast to avoid shuffling the large side. Otherwise both sides are shuffled, and each skewed
    key is salted across as many tasks as its row count requires.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        broadcast_rows: int = MAX_BROADCAST_ROWS,
        group_rows: int = GROUP_ROWS,
    ):
        self._table = stored(table)
        self._keys = list(keys)
        self._group_rows = group_rows
        row_count, size_bytes = self._table.agg(
            count("*"), F.sum(_estimate_bytes(struct("*"), table.schema))
        ).first()
        self._is_small = (
            row_count <= broadcast_rows and (size_bytes or 0) <= MAX_BROADCAST_BYTES
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` must be ``inner`` or a left join type."""
        if self._is_small:
            return df.join(broadcast(self._table), self._keys, how)
        skewed_keys = _find_skewed_keys(df, self._keys, self._group_rows)
        if skewed_keys is None:
            return df.join(self._table, self._keys, how)
        num_salts = coalesce("shares", lit(1))
        # Salt by input partition ID: it splits even exact duplicates and, unlike a random salt, is stable on retries.
        salted = _join_null_safe(
            df.withColumn("salt", spark_partition_id()), skewed_keys, self._keys, "left"
        )
        salted = salted.select(*df.columns, (col("salt") % num_salts).alias("salt"))
        replicated = _join_null_safe(self._table, skewed_keys, self._keys, "left")
        replicated = replicated.select(
            *self._table.columns, explode(sequence(lit(0), num_salts - 1)).alias("salt")
        )
        return salted.join(replicated, [*self._keys, "salt"], how).drop("salt")

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows with a broadcast semi-join if the table is small; otherwise return ``df`` unchanged."""
        return self.join(df, "left_semi") if self._is_small else df


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], group_rows: int = GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows; the latter is ``None`` if no group exceeds ``group_rows``."""
    skewed_keys = _find_skewed_keys(df, keys, group_rows)
    if skewed_keys is None:
        return df, None
    return _join_null_safe(df, skewed_keys, keys, "left_anti"), _join_null_safe(
        df, skewed_keys, keys, "left_semi"
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out. Spark sizes partitions by their input and would otherwise create too few."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def in_portions(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count`` to keep partition sizes stable.

    Spark sizes partitions by compressed bytes and never creates more than the session's shuffle partition count.
    """
    num_partitions = math.ceil(row_count / PORTION_ROWS)
    is_small = num_partitions <= min(
        df.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(df.sparkSession),
    )
    return df.repartition(*keys) if is_small else df.repartition(num_partitions, *keys)


def join_with_fan_out(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Fan-out join ``df`` to ``lookup_df``, spreading skewed keys across tasks. Expects distinct rows in ``df``."""
    return Lookup(lookup_df, *keys, group_rows=FAN_OUT_ROWS).join(
        repartition_for_fan_out(df, *df.columns)
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in a Spark row, in bytes."""
    match kind:
        case StructType():
            return sum_of(
                _estimate_bytes(value[field.name], field.dataType) for field in kind
            )
        case ArrayType():
            payload_bytes = aggregate(
                value, lit(0), lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
            )
        case StringType() | BinaryType() | MapType():
            payload_bytes = octet_length(value.cast("string"))
        case _:
            return lit(8)
    return coalesce(payload_bytes, lit(0)) + 8


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], group_rows: int
) -> DataFrame | None:
    """Return keys with over ``group_rows`` rows (``crowded_<key>``) and their salt counts (``shares``), or ``None``."""
    grouped = df.groupBy(*(col(key).alias(f"crowded_{key}") for key in keys))
    skewed_keys = materialize(
        grouped.agg(ceil(count("*") / group_rows).alias("shares")).filter(
            col("shares") > 1
        )
    )
    key_count = skewed_keys.count()
    if not key_count:
        return None
    return broadcast(skewed_keys) if key_count <= MAX_BROADCAST_ROWS else skewed_keys


def _join_null_safe(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to ``skewed_keys`` with null-safe equality, since null can be the most skewed key."""
    return df.join(
        skewed_keys, [col(key).eqNullSafe(col(f"crowded_{key}")) for key in keys], how
    )
