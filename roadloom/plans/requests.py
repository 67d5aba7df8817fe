"""Validate single-sensor run requests and execute them together in one pass over the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    lit,
    substring_index,
    upper,
    when,
)

from roadloom.domain import INTERVAL_RANGE, SENSOR_ID_RANGE, SENSOR_TYPES
from roadloom.features.table import (
    FEATURE_KEY,
    FEATURES_SQL,
    aggregate_by_interval,
    with_measures,
    with_epoch_minute,
)
from roadloom.functions.columns import first_matching_case
from roadloom.operators.enrichment import Enrichment
from roadloom.operators.segments import READINGS_SQL
from roadloom.operators.skew import Lookup
from roadloom.plans.feature_text import format_feature_line, parse_feature_line
from roadloom.plans.sensor_folders import sensor_folder_name
from roadloom.sources.scratch import create_scratch_folder
from roadloom.sources.stored_table import StoredTable
from roadloom.sources.tables import SCHEMAS, Tables, Weather
from roadloom.sources.text_folders import TextFolders

ACCEPTED = "ok"
_SENSOR_KEY = ["sensor_type", "sensor_id"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each request's first failed check, or ``ok``. Null values fail validation."""
    checks = {
        "bad_type": upper("sensor_type").isin(*SENSOR_TYPES),
        "bad_target": ~col("target_path").contains("."),
        "bad_interval": col("interval_minutes").between(*INTERVAL_RANGE),
        "bad_sensor": col("sensor_id").between(*SENSOR_ID_RANGE),
    }
    failures = {
        reason: ~is_valid.eqNullSafe(True) for reason, is_valid in checks.items()
    }
    return requests.withColumn(
        "verdict", first_matching_case(failures, otherwise=ACCEPTED)
    )


def summarise_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each request's ``verdict`` and, if accepted, its ``run_name`` and count of timestamped ``readings``."""
    counts = (
        _filter_valid_sensor_ids(readings)
        .groupBy(*_SENSOR_KEY)
        .agg(count("ts").alias("readings"))
    )
    validated = (
        validate_requests(requests)
        .withColumn("sensor_type", upper("sensor_type"))
        .join(counts, _SENSOR_KEY, "left")
    )
    is_accepted = col("verdict") == ACCEPTED
    return validated.select(
        "request_id",
        "verdict",
        when(is_accepted, sensor_folder_name(col("sensor_type"))).alias("run_name"),
        when(is_accepted, coalesce("readings", lit(0))).alias("readings"),
    )


def build_request_features(
    requests: DataFrame, readings: DataFrame, positions: DataFrame, weather: Weather
) -> DataFrame:
    """Build feature rows for each accepted request, keeping its columns. Duplicate requests are computed once."""
    run_key = [*_SENSOR_KEY, "interval_minutes"]
    # Safe to broadcast: accepted requests yield at most 2 types * 1041 sensors * 59 intervals distinct runs.
    runs = broadcast(requests.select(*run_key).distinct())
    totals = aggregate_by_interval(
        with_epoch_minute(_filter_valid_sensor_ids(readings)).join(runs, _SENSOR_KEY),
        by=["sensor_type"],
    )
    features = with_measures(
        Enrichment.of(positions, weather).attach(totals), col("interval_minutes")
    )
    return Lookup(requests, *run_key).join(features)


class RequestedRuns:
    """The output root for run requests: one ``request_<id>`` text folder per run, plus a table of ``rejected`` requests.

    A request's ``target_path`` is only validated; nothing is ever written to a path supplied by the input data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folders = TextFolders(spark, root)
        self.rejected = StoredTable(
            spark, f"{root}/_rejected", f"{SCHEMAS['run_requests']}, verdict string"
        )

    def run(
        self,
        requests: DataFrame,
        readings: DataFrame,
        positions: DataFrame,
        weather: Weather,
    ) -> None:
        """Quarantine invalid requests and execute the valid ones, skipping any completed by an earlier run."""
        validated = validate_requests(requests)
        self.rejected.merge(
            validated.filter(col("verdict") != ACCEPTED),
            lambda stored, incoming: stored.join(
                requests, "request_id", "left_anti"
            ).unionByName(incoming),
        )
        accepted = validated.filter(col("verdict") == ACCEPTED).select(
            format_string("request_%d", "request_id").alias("folder"),
            upper("sensor_type").alias("sensor_type"),
            "sensor_id",
            "interval_minutes",
        )
        pending = self._folders.unfinished(accepted)
        if not pending.isEmpty():
            features = build_request_features(pending, readings, positions, weather)
            lines = features.withColumn("line", format_feature_line(col("sensor_type")))
            self._folders.write(lines, FEATURE_KEY, even_if_empty=pending)

    def results(self) -> DataFrame:
        """Read the output of all completed requests as typed rows with their ``request_id``."""
        request_id = substring_index("folder", "_", -1).cast("long").alias("request_id")
        parsed = self._folders.read().select(
            request_id, parse_feature_line("line", "double").alias("row")
        )
        return parsed.select("request_id", "row.*")


def run_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run requests are valid and their input sizes, without executing them."""
    tables = Tables(spark, data_dir)
    return summarise_requests(tables.load("run_requests"), tables.readings)


def requested_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Execute all valid run requests and return their output rows. Rerun with the same ``output`` to resume."""
    tables = Tables(spark, data_dir)
    runs = RequestedRuns(
        spark, output or create_scratch_folder(spark, "requested-runs")
    )
    runs.run(
        tables.load("run_requests"), tables.readings, tables.positions, tables.weather
    )
    return runs.results()


def _filter_valid_sensor_ids(readings: DataFrame) -> DataFrame:
    return readings.filter(col("sensor_id").between(*SENSOR_ID_RANGE))


VALIDATED_REQUESTS_SQL = """(
    SELECT request_id, upper(sensor_type) AS sensor_type, sensor_id, interval_minutes,
           CASE WHEN sensor_type IS NULL OR upper(sensor_type) NOT IN ('PZS', 'ABA') THEN 'bad_type'
                WHEN target_path IS NULL OR target_path LIKE '%.%' THEN 'bad_target'
                WHEN interval_minutes IS NULL OR interval_minutes NOT BETWEEN 1 AND 59 THEN 'bad_interval'
                WHEN sensor_id IS NULL OR sensor_id NOT BETWEEN 182 AND 1222 THEN 'bad_sensor'
                ELSE 'ok' END AS verdict
    FROM run_requests
)"""

RUN_REQUEST_CHECK_SQL = f"""
SELECT request_id, verdict, if(verdict = 'ok', 'sensor_' || sensor_type || '_' || sensor_id, NULL) AS run_name,
       if(verdict = 'ok', count(ts), NULL) AS readings
FROM {VALIDATED_REQUESTS_SQL} LEFT JOIN {READINGS_SQL} USING (sensor_type, sensor_id)
GROUP BY request_id, verdict, sensor_type, sensor_id
"""

REQUESTED_RUNS_SQL = FEATURES_SQL.format(
    keys="request_id,",
    count_type="DOUBLE",
    readings=f"FROM {VALIDATED_REQUESTS_SQL} JOIN {READINGS_SQL} USING (sensor_type, sensor_id) WHERE verdict = 'ok'",
)
