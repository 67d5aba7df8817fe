"""Merge-on-read tables with row-level upserts, whose cost scales with the change rather than the daily partition.

An upsert appends only the rows of the affected keys, with a version number, and reads return the latest version of each
key. Partitions that accumulate many versions are compacted automatically.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bit_or, col, desc, hour, lit, rank

from roadloom.functions.columns import ColumnOrName, any_of, as_column, single_bit_mask
from roadloom.functions.time import utc_date, timestamp_literal
from roadloom.sources.scratch import cached
from roadloom.sources.stored_table import Delivery, Partition, StoredTable

# Beyond this many disjoint time ranges, evaluating the filter costs more than data skipping saves.
_MAX_SPANS = 64


class HourSet:
    """The distinct hours in a timestamp column, collected as one bitmask per day."""

    def __init__(self, df: DataFrame, time_col: ColumnOrName):
        daily_masks = df.groupBy(utc_date(time_col).cast("string")).agg(
            bit_or(single_bit_mask(hour(time_col)))
        )
        self._hours = dict(sorted(daily_masks.dropna().collect()))

    @property
    def days(self) -> set[Partition]:
        """The daily partitions that contain these hours."""
        return {(day,) for day in self._hours}

    def may_touch(self, first_ts: ColumnOrName, last_ts: ColumnOrName) -> Column:
        """Build a Parquet pushdown predicate for time ranges that overlap these hours. It may also match others."""
        spans = []
        for day, hour_mask in self._hours.items():
            for start in (
                datetime.fromisoformat(day) + timedelta(hours=n)
                for n in range(24)
                if hour_mask >> n & 1
            ):
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] == start else start
                )
                spans.append((span_start, start + timedelta(hours=1)))
            if len(spans) > _MAX_SPANS:
                return lit(True)
        return any_of(
            (as_column(last_ts) >= timestamp_literal(start))
            & (as_column(first_ts) < timestamp_literal(end))
            for start, end in spans
        )


class KeyedTable:
    """A table at ``path`` that supports upserts by ``key``. A key may have several rows, which are replaced together.

    The last key column must be a timestamp. The table is partitioned by its date and sorted by it, so that a lookup
    reads only the requested hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        settings: Mapping[str, object] | None = None,
    ):
        self._key, self._time = list(key), key[-1]
        schema = f"{schema}, is_removed boolean, version bigint, day date"
        settings = {"key": ", ".join(key), **(settings or {})}
        self.versions = StoredTable(
            spark, path, schema, ["day"], settings=settings, sort_by=[self._time]
        )

    def read(self, days: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``days``. Partitions with a single version are not shuffled."""
        days = self.versions.partitions() if days is None else set(days)
        multi_version_days = days & self.versions.scattered_partitions()
        df = self.versions.read(days - multi_version_days)
        if multi_version_days:
            df = df.unionByName(self._newest(self.versions.read(multi_version_days)))
        return df.filter(col("is_removed").isNull()).drop(
            "is_removed", "version", "day"
        )

    def read_hours(self, hours: HourSet) -> DataFrame:
        """Read the current rows for ``hours``. The result may include other rows from the same days."""
        return self.read(hours.days).filter(hours.may_touch(self._time, self._time))

    def upsert(
        self,
        df: DataFrame,
        delivery: Delivery | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Insert or replace the rows of each key in ``df``, and delete any other keys listed in ``removed``."""
        df = df.withColumn("is_removed", lit(None).cast("boolean"))
        if removed is not None:
            tombstones = removed.select(*self._key, lit(True).alias("is_removed"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        versioned = df.withColumns(
            {"version": lit(self.versions.commits() + 1), "day": utc_date(self._time)}
        )
        self.versions.append(versioned, delivery, condense=self._newest)

    def update(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        delivery: Delivery | None = None,
    ) -> None:
        """Upsert ``merge_fn(existing, updates)``, where ``existing`` holds the current rows of the updated keys."""
        if self.versions.includes(delivery):
            return
        if not self.versions.partitions():
            self.upsert(merge_fn(self.read(), updates), delivery)
            return
        with cached(updates):
            existing = self.read_hours(HourSet(updates, self._time)).join(
                updates.select(self._key), self._key, "left_semi"
            )
            self.upsert(merge_fn(existing, updates), delivery)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(self._key).orderBy(desc("version"))
        )
        return df.withColumn("age", version_rank).filter(col("age") == 1).drop("age")
