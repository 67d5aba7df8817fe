"""Parquet tables with atomic, idempotent writes backed by a commit log.

Spark's own partition overwrite deletes the old files before the new ones are in place, so a failure in between loses
rows, and it can't tell whether a delivery has already been applied. Here each write creates new Parquet folders and
then one small commit file, which lists the folders in the current snapshot and the deliveries they include::

    <table>/data/write=<id>/day=2014-10-20/part-....parquet
    <table>/commits/0000000007.json

A write that fails before its commit has no effect. Nothing is ever deleted: ``obsolete_folders`` lists what a retention
job may remove. A table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from roadloom.session import get_shuffle_partitions, with_isolated_conf
from roadloom.sources.files import Folder

# A partition is identified by its values as strings. In folder names, Spark uses the placeholder below for null.
Partition = tuple[str | None, ...]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# With fewer shuffle partitions, several days would hash to one task while others idle. AQE coalesces the small ones.
_MIN_PARTITIONS = 128

# Maximum open output files per task. A task falls back to sorting only if its rows span that many partitions.
_MAX_OPEN_FILES = 4
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# A partition is compacted after this many appends. Compaction output is written under the prefix below.
_MAX_APPENDS = 12
_COMPACTED_PREFIX = "data/write=merged-"


class Delivery(NamedTuple):
    """The idempotency key of a write. Each source must commit its batches in increasing order.

    ``note`` is optional JSON-serializable metadata, committed with the write so a later run can tell what it covered.
    """

    source: str
    batch: int = 0
    note: object = None


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    settings: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """A table at ``path`` with an explicit schema; it is empty until its first commit.

    With ``rebalance``, rows are shuffled by partition before writing, which produces a few evenly sized files and
    splits large partitions across tasks. Disable it when each task holds only a few partitions, to write without a
    shuffle. Files are sorted by ``sort_by`` to enable data skipping for filters on those columns.

    ``settings`` are the job parameters that determine the meaning of the rows, such as a segment length. A table that
    was written with different settings can be read, but writing to it raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        settings: Mapping[str, object] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._rebalance = rebalance
        self._settings = {name: str(value) for name, value in (settings or {}).items()}
        self._sort_by = list(sort_by)
        self._last_seen: _Commit | None = None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits don't affect the result."""
        folders = self._head().folders
        return self._read(
            [
                name
                for name in folders
                if partitions is None or _parse_partition(name) in partitions
            ]
        )

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(name) for name in self._head().folders}

    def scattered_partitions(self) -> set[Partition]:
        """Return the partitions that appends have fragmented across multiple folders."""
        return {
            partition
            for partition, folders in self._by_partition().items()
            if len(folders) > 1
        }

    def commits(self) -> int:
        """Return the number of commits."""
        return self._head().number

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        if not self._partition_by:
            return {()}
        values = df.select(self._partition_by).distinct()
        return {
            tuple(row)
            for row in values.select(
                [col(c).cast("string") for c in self._partition_by]
            ).collect()
        }

    def includes(self, delivery: Delivery | None) -> bool:
        """Return whether the delivery has already been committed."""
        return (
            delivery is not None
            and self._head().last_batches.get(delivery.source, -1) >= delivery.batch
        )

    def last_delivery(self, source: str) -> Delivery:
        """Return the latest delivery from ``source`` with its note. The batch number is -1 if there is none yet."""
        head = self._head()
        note = (
            json.loads(self._folder.read_text(head.notes[source]))
            if source in head.notes
            else None
        )
        return Delivery(source, head.last_batches.get(source, -1), note)

    def append(
        self,
        df: DataFrame,
        delivery: Delivery | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df``, then compact partitions with too many appends, applying ``condense`` to the rewritten rows."""
        if not self.includes(delivery):
            self._commit(self._head(), self._write(df), set(), delivery)
            self._merge_folders(self._due_folders(), condense)

    def replace(
        self,
        df: DataFrame,
        delivery: Delivery | None = None,
        partitions: Collection[Partition] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear any others listed in ``partitions``."""
        if not self.includes(delivery):
            head, new_folders = self._head(), self._write(df)
            replaced = {*partitions, *map(_parse_partition, new_folders)}
            self._commit(
                head,
                new_folders,
                {name for name in head.folders if _parse_partition(name) in replaced},
                delivery,
            )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        delivery: Delivery | None = None,
        partition_source: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``updates`` with ``merge_fn(existing, updates)``; others are not read.

        Finding those partitions scans ``updates``, or ``partition_source``: a cheaper DataFrame that covers them all.
        """
        if self.includes(delivery):
            return
        affected = (
            self.partitions_of(
                updates if partition_source is None else partition_source
            )
            if self.partitions()
            else set()
        )
        self.replace(merge_fn(self.read(affected), updates), delivery, affected)

    def compact(self) -> None:
        """Rewrite each fragmented partition into a single folder."""
        if fragmented := self.scattered_partitions():
            self.replace(self.read(fragmented))

    def obsolete_folders(self) -> list[str]:
        """Return the paths of replaced or uncommitted folders, safe to delete once no job reads or writes them."""
        active_folders = set(self._head().folders)
        return [
            self._folder.path(name)
            for name in self._folders_of("data/write=*")
            if name not in active_folders
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name)
                for column in self._schema
            )
            return self._spark.range(1).select(*null_cols).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path("data")
        )
        return reader.parquet(*map(self._folder.path, folders)).select(
            self._schema.names
        )

    def _by_partition(self) -> dict[Partition, list[str]]:
        """Group the active folders by partition, oldest first."""
        folders = {}
        for name in self._head().folders:
            folders.setdefault(_parse_partition(name), []).append(name)
        return folders

    def _due_folders(self) -> list[str]:
        """Select the folders to compact in partitions that have reached the append threshold.

        A partition is fully rewritten once as many rows have been appended as its base (oldest) folder holds. Until
        then only its appends are compacted, once each, so that a few late rows don't trigger a rewrite of a whole day.
        """
        candidates = {
            part: names
            for part, names in self._by_partition().items()
            if len(_get_uncompacted_appends(names)) >= _MAX_APPENDS
        }
        if not candidates:
            return []
        base_counts = self._row_counts([names[0] for names in candidates.values()])
        delta_counts = self._row_counts(
            [name for names in candidates.values() for name in names[1:]]
        )
        to_compact = (
            (
                names
                if delta_counts[part] >= base_counts[part]
                else _get_uncompacted_appends(names)
            )
            for part, names in candidates.items()
        )
        return [name for names in to_compact for name in names]

    def _row_counts(self, folders: list[str]) -> Counter[Partition]:
        counts = (
            self._read(folders)
            .groupBy(*(col(c).cast("string") for c in self._partition_by))
            .count()
        )
        return Counter(
            {tuple(partition): count for *partition, count in counts.collect()}
        )

    def _merge_folders(
        self, folders: list[str], condense: Callable[[DataFrame], DataFrame]
    ) -> None:
        if folders:
            self._commit(
                self._head(),
                self._write(condense(self._read(folders)), _COMPACTED_PREFIX),
                set(folders),
                None,
            )

    def _head(self) -> _Commit:
        """Return the latest commit. Streams create thousands, so they are relisted only if another writer added one."""
        if self._last_seen is None or self._folder.exists(
            _commit_name(self._last_seen.number + 1)
        ):
            name = self._folder.find_last("commits/*.json")
            self._last_seen = (
                _Commit(**json.loads(self._folder.read_text(name)))
                if name
                else _Commit()
            )
        return self._last_seen

    def _write(self, df: DataFrame, prefix: str = "data/write=") -> list[str]:
        head = self._head()
        if head.number and head.settings != self._settings:
            raise ValueError(
                f"{self._folder.path()} was written with {head.settings}, not with {self._settings}"
            )
        write_dir = f"{prefix}{uuid.uuid4()}"
        df = df.select(
            [col(column.name).cast(column.dataType) for column in self._schema]
        )
        if self._rebalance:
            df = df.hint(
                "rebalance",
                max(get_shuffle_partitions(self._spark), _MIN_PARTITIONS),
                *self._partition_by,
            )
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        elif self._partition_by and not self._rebalance:
            df = with_isolated_conf(df, _CONCURRENT_WRITERS_CONF, _MAX_OPEN_FILES)
        df.write.partitionBy(self._partition_by).parquet(self._folder.path(write_dir))
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        return self._folder.find(
            "/".join([write_dir, *(f"{column}=*" for column in self._partition_by)])
        )

    def _commit(
        self,
        head: _Commit,
        added: list[str],
        removed: set[str],
        delivery: Delivery | None,
    ) -> None:
        retained = [name for name in head.folders if name not in removed]
        batches = head.last_batches | (
            {delivery.source: delivery.batch} if delivery else {}
        )
        notes = head.notes
        if delivery and delivery.note is not None:
            notes = notes | {delivery.source: f"notes/{uuid.uuid4()}.json"}
            self._folder.publish_text(notes[delivery.source], json.dumps(delivery.note))
        commit = _Commit(
            head.number + 1, retained + added, batches, self._settings, notes
        )
        self._folder.publish_text(
            _commit_name(commit.number), json.dumps(asdict(commit), indent=1)
        )
        self._last_seen = commit


def _get_uncompacted_appends(folders: list[str]) -> list[str]:
    """Return a partition's uncompacted folders, excluding its base (oldest) folder."""
    return [name for name in folders[1:] if not name.startswith(_COMPACTED_PREFIX)]


def _commit_name(number: int) -> str:
    return f"commits/{number:010d}.json"


def _parse_partition(folder: str) -> Partition:
    values = (
        unquote(component.split("=", 1)[1]) for component in folder.split("/")[2:]
    )
    return tuple(None if value == _NULL_PARTITION else value for value in values)
