"""Maintain the current version of each counting-sensor reading by upserting corrections that arrive days later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from roadloom.domain import COUNTING_SENSOR_TYPE
from roadloom.functions.time import utc_date
from roadloom.ingest.reading_lines import PARSED_LINES_SQL, parse_reading_lines
from roadloom.operators.instants import LATEST_VERSIONS_SQL, get_latest_versions
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Tables

_KEY = ["day", "sensor_id", "ts"]
# Track each row's source line so that an older line merged out of order cannot overwrite a newer one.
_SCHEMA = (
    "sensor_id bigint, ts timestamp_ntz, registration int, velocity double, origin string, "
    "line_received_at timestamp_ntz, line_id bigint, day date"
)
_VERSION_COLUMNS = ("line_received_at", "line_id", "registration", "velocity")
_QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_no int, raw_line string, reason string"
)


class CurrentReadings:
    """One reading per sensor and timestamp under ``root``, partitioned by day, plus a ``quarantine`` of invalid lines.

    A row's ``origin`` is ``stored`` if it is unchanged since the initial load, ``updated`` if a raw line replaced its
    values, and ``inserted`` if it comes only from raw lines.
    """

    def __init__(self, spark: SparkSession, root: str):
        # Both load and merge already range-partition by day, so the write needs no second shuffle.
        self.table = StoredTable(
            spark, f"{root}/readings", _SCHEMA, ["day"], rebalance=False
        )
        self.quarantine = StoredTable(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)

    def load(self, readings: DataFrame) -> None:
        """Initialize the table with the latest version of each reading, unless it has already been loaded."""
        latest_readings = get_latest_versions(readings, days_together=True).withColumns(
            {
                "origin": lit("stored"),
                "line_received_at": lit(None),
                "line_id": lit(None),
                "day": utc_date("ts"),
            }
        )
        self.table.replace(latest_readings, Delivery("initial load"))

    def merge_lines(self, lines: DataFrame) -> None:
        """Upsert the counting sensors' raw lines. The merge is idempotent and order-independent."""
        parsed = parse_reading_lines(
            lines.filter(col("sensor_type") == COUNTING_SENSOR_TYPE)
        )
        is_invalid = col("reason").isNotNull()
        parsed = materialize(
            parsed.withColumn("raw_line", when(is_invalid, col("raw_line")))
        )
        self.quarantine.append(
            parsed.filter(is_invalid).join(
                self.quarantine.read(), "line_id", "left_anti"
            )
        )
        valid = parsed.filter(~is_invalid).withColumns(
            {"line_received_at": col("received_at"), "day": utc_date("ts")}
        )
        self.table.merge(
            valid.groupBy(_KEY).agg(F.max(struct(*_VERSION_COLUMNS)).alias("line")),
            _upsert_lines,
        )

    def readings(self) -> DataFrame:
        """Return the current readings."""
        return self.table.read().select(
            "sensor_id", "ts", "registration", "velocity", "origin"
        )


def _upsert_lines(stored: DataFrame, winners: DataFrame) -> DataFrame:
    versions = stored.unionByName(
        winners.select(*_KEY, "line.*"), allowMissingColumns=True
    )
    prev_origin = F.max("origin")
    has_update = bool_or(col("origin").isNull())
    origin = when((prev_origin == "stored") & has_update, "updated").otherwise(
        coalesce(prev_origin, lit("inserted"))
    )
    by_key = versions.repartitionByRange(*_KEY).groupBy(_KEY)
    merged = by_key.agg(
        origin.alias("origin"), F.max(struct(*_VERSION_COLUMNS)).alias("version")
    )
    return merged.select(*_KEY, "origin", "version.*")


def readings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the counting sensors' readings, upsert the late-arriving lines and return the merged table."""
    tables = Tables(spark, data_dir)
    current = CurrentReadings(
        spark, output or create_scratch_folder(spark, "current-readings")
    )
    current.load(tables.pzs)
    current.merge_lines(tables.load("reading_lines"))
    return current.readings()


MERGED_READINGS_SQL = f"""
WITH l AS (
    FROM {PARSED_LINES_SQL} WHERE reason IS NULL AND sensor_type = 'PZS'
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT sensor_id, ts, if(line_id IS NULL, s.registration, l.registration) AS registration,
       if(line_id IS NULL, s.velocity, l.velocity) AS velocity,
       CASE WHEN line_id IS NULL THEN 'stored' WHEN s.received_at IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM {LATEST_VERSIONS_SQL} s FULL JOIN l USING (sensor_id, ts)
"""
