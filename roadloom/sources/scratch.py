"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadloom.session import setting
from roadloom.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder shared by all executors, deleted when its ``scratch_scope`` or the application exits."""
    if scope_path := _scope.get():
        scope_dir = Folder(spark, scope_path)
        return scope_dir.path(scope_dir.make_new(label))
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    return checkpoint_dir.path(checkpoint_dir.make_temporary(f"roadloom-{label}"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the ``with`` block. Intended for long-running jobs."""
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    with checkpoint_dir.temporary("roadloom-scope") as name:
        token = _scope.set(checkpoint_dir.path(name))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and read them back.

    This truncates the lineage, survives executor loss, lets several consumers share one computation, and gives Spark
    accurate size statistics for choosing a join strategy. The upstream shuffle files are no longer needed, so shuffle
    cleanup is enabled to free their disk space immediately.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for cheap reuse, unless the plan is only a file scan with projections and filters."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return rows if plan.nodeName() == "LogicalRelation" else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block; lost blocks are recomputed. Unlike ``materialize``, it leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadloom-"))
    return sc.getCheckpointDir()
