"""Deduplicate raw readings by sensor and timestamp, for jobs that can't start from segments.

Duplicate timestamps are rare, so map-side aggregation costs time without reducing the shuffle. Sorting each sensor-day
in one task is much cheaper, but a faulty device can send an unbounded number of readings or duplicates. Rows are
therefore counted per sensor-day first, and only skewed days are aggregated before the shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct

from roadloom.functions.time import MINUTES_PER_DAY, segment_start
from roadloom.operators.segments import ATTRIBUTABLE_SQL, filter_attributable
from roadloom.operators.skew import GROUP_ROWS, split_skewed_groups


def select_max_per_timestamp(
    readings: DataFrame,
    sensor_keys: Sequence[str],
    value_cols: Sequence[str],
    group_rows: int = GROUP_ROWS,
    days_together: bool = False,
) -> Iterator[DataFrame]:
    """Keep the row with the greatest ``value_cols`` per ``sensor_keys`` and ``ts``, compared in order, nulls lowest.

    Yields up to two DataFrames. Each has a ``stretch`` column, a time bucket in which one sensor's rows fit in a task:
    one day, or one second for skewed days. If ``days_together`` is set, rows are range-partitioned by time bucket. This
    costs an extra scan, but the result can then be written partitioned by day without another shuffle.
    """

    def maybe_repartition(df: DataFrame) -> DataFrame:
        return df.repartitionByRange("stretch", *sensor_keys) if days_together else df

    non_skewed, skewed = _split_skewed_days(
        readings.select(*sensor_keys, "ts", *value_cols), sensor_keys, group_rows
    )
    is_greatest = (
        ~lead("ts")
        .over(time_bucket_window(sensor_keys, *value_cols))
        .eqNullSafe(col("ts"))
    )
    yield maybe_repartition(non_skewed).withColumn("is_greatest", is_greatest).filter(
        "is_greatest"
    ).drop("is_greatest")
    if skewed is not None:
        deduplicated = skewed.groupBy("ts", *sensor_keys).agg(
            F.max(struct(*value_cols)).alias("greatest")
        )
        yield maybe_repartition(
            deduplicated.select(
                *sensor_keys,
                "ts",
                "greatest.*",
                F.window("ts", "1 second")["start"].alias("stretch"),
            )
        )


def time_bucket_window(sensor_keys: Sequence[str], *tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by sensor and time bucket (``stretch``), ordered by ``ts`` and ``tiebreakers``."""
    return Window.partitionBy(*sensor_keys, "stretch").orderBy("ts", *tiebreakers)


def get_latest_versions(
    readings: DataFrame, group_rows: int = GROUP_ROWS, days_together: bool = False
) -> DataFrame:
    """Return the most recently received reading per ``sensor_id`` and ``ts``, breaking ties by the greatest values."""
    order_cols = ["received_at", "registration", "velocity"]
    dfs = select_max_per_timestamp(
        readings, ["sensor_id"], order_cols, group_rows, days_together
    )
    return reduce(DataFrame.unionByName, dfs).drop("stretch")


def find_duplicate_candidates(
    readings: DataFrame, sensor_keys: Sequence[str], group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Return readings with duplicate ``sensor_keys`` and ``ts``, plus all readings from skewed sensor-days."""
    non_skewed, skewed = _split_skewed_days(readings, sensor_keys, group_rows)
    ts = col("ts")
    window = time_bucket_window(sensor_keys)
    flagged = non_skewed.withColumn(
        "is_shared", (lag(ts).over(window) == ts) | (lead(ts).over(window) == ts)
    )
    duplicates = flagged.filter("is_shared").drop("is_shared")
    return (duplicates if skewed is None else duplicates.unionByName(skewed)).drop(
        "stretch"
    )


def _split_skewed_days(
    readings: DataFrame, sensor_keys: Sequence[str], group_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    by_day = filter_attributable(readings).withColumn(
        "stretch", segment_start("ts", MINUTES_PER_DAY)
    )
    return split_skewed_groups(by_day, [*sensor_keys, "stretch"], group_rows)


LATEST_VERSIONS_SQL = f"""(
    SELECT * FROM pzs_readings WHERE {ATTRIBUTABLE_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, ts ORDER BY received_at DESC, registration DESC NULLS LAST, velocity DESC NULLS LAST
    ) = 1
)"""
