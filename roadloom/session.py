"""Spark session helpers. The library works with any session and leaves its configuration unchanged."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

# Maps each overridden (session, config key) to its original value, followed by the value of each active override.
_conf_overrides: dict[tuple[SparkSession, str], list] = {}
_conf_lock = threading.Lock()


def get_session(app_name: str = "roadloom") -> SparkSession:
    """Return the active session or create one; master, memory and other settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Override a Spark config value in a ``with`` block. If blocks overlap, the last to exit restores the original."""
    with _conf_lock:
        values = _conf_overrides.setdefault((spark, name), [spark.conf.get(name)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            del values[values.index(value, 1)]
            spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _conf_overrides[spark, name]


def with_isolated_conf(df: DataFrame, name: str, value: str | int | bool) -> DataFrame:
    """Bind ``df`` to a cloned session with a config override, so that jobs in other threads are unaffected."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(name, str(value))
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session, df._jdf.logicalPlan()
        ),
        spark,
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[_Item], _Result],
    items: Iterable[_Item],
    max_workers: int = 4,
) -> list[_Result]:
    """Apply ``func`` to independent items in a thread pool, keeping the cluster busy between each call's Spark jobs."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each call gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
