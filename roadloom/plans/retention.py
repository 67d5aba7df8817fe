"""A readings store that limits long-term storage costs by rolling up old days into quarter-hour totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadloom.functions.measures import mean_speed, measured_speed, sum_agg_exprs
from roadloom.functions.time import utc_date, segment_start
from roadloom.operators.segments import MEAN_SPEED_SQL, QUARTER_HOUR_SQL, READINGS_SQL
from roadloom.sources.deliveries import filter_new_arrivals
from roadloom.sources.scratch import create_scratch_folder
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Tables

_SCHEMA = (
    "sensor_type string, sensor_id bigint, ts timestamp_ntz, readings bigint, registration bigint, "
    "speed_sum double, speed_count bigint, velocity double, day date, rolled_up boolean"
)


class RetainedReadings:
    """Raw readings and quarter-hour rollups, stored at ``path`` and partitioned by ``day`` and ``rolled_up``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, ["day", "rolled_up"])

    def add(self, readings: DataFrame, delivery: Delivery | None = None) -> None:
        """Append raw readings regardless of age, with the additive columns needed for a later rollup."""
        speed = measured_speed()
        totals = {
            "readings": lit(1),
            "speed_sum": speed,
            "speed_count": speed.isNotNull().cast("long"),
        }
        self.table.append(
            readings.withColumns(
                totals | {"day": utc_date("ts"), "rolled_up": lit(False)}
            ),
            delivery,
        )

    def roll_up(self, cutoff: date) -> None:
        """Replace raw readings dated before ``cutoff`` with quarter-hour totals, in a single commit.

        Only days containing such readings are read and rewritten. Readings with a null timestamp are never rolled up.
        """
        raw_days = {
            day
            for day, rolled_up in self.table.partitions()
            if day and rolled_up == "false"
        }
        affected_partitions = {
            (day, rolled_up)
            for day in raw_days
            if day < cutoff.isoformat()
            for rolled_up in ("false", "true")
        }
        if affected_partitions:
            grouped = self.table.read(affected_partitions).groupBy(
                "day", "sensor_type", "sensor_id", segment_start("ts").alias("ts")
            )
            totals = grouped.agg(*sum_agg_exprs()).withColumns(
                {"velocity": mean_speed(), "rolled_up": lit(True)}
            )
            self.table.replace(totals, partitions=affected_partitions)

    def rows(self) -> DataFrame:
        """Return all stored rows; ``speeds`` is the number of measured speeds contributing to a row's ``velocity``."""
        speed_count = col("speed_count").alias("speeds")
        columns = (
            "sensor_type",
            "sensor_id",
            "ts",
            "rolled_up",
            "readings",
            "registration",
        )
        return self.table.read().select(*columns, speed_count, "velocity")


def readings_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[date] = (date(2014, 10, 27),),
    cutoffs: Sequence[date] = (date(2014, 10, 26), date(2014, 11, 1)),
) -> DataFrame:
    """Incrementally load readings of both sensor types, roll up the old ones and return all stored rows.

    Readings are loaded in one batch up to each date in ``cuts``, plus one for the remainder. Each batch is followed by
    a rollup at the next date in ``cutoffs``. A rerun with the same ``output`` loads only newly arrived readings.
    """
    if len(cutoffs) != len(cuts) + 1:
        raise ValueError("there must be one cut-off for each cut and one more")
    store = RetainedReadings(
        spark, output or create_scratch_folder(spark, "retained-readings")
    )
    for batch_end, cutoff in zip([*sorted(cuts), None], sorted(cutoffs)):
        delivery, readings = filter_new_arrivals(
            store.table, Tables(spark, data_dir).readings, batch_end
        )
        store.add(readings, delivery)
        store.roll_up(cutoff)
    return store.rows()


RETAINED_READINGS_SQL = f"""
SELECT sensor_type, sensor_id, {QUARTER_HOUR_SQL} AS ts, true AS rolled_up, count(*) AS readings,
       sum(registration)::BIGINT AS registration, count(*) FILTER (velocity > 0) AS speeds, {MEAN_SPEED_SQL} AS velocity
FROM {READINGS_SQL} r WHERE r.ts < '2014-11-01' GROUP BY ALL
UNION ALL
SELECT sensor_type, sensor_id, ts, false, 1, registration, if(velocity > 0, 1, 0), velocity
FROM {READINGS_SQL} WHERE ts IS NULL OR ts >= '2014-11-01'
"""
