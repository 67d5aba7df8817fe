"""Validate readings for downstream jobs and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from roadloom.domain import COUNTING_SENSOR_TYPE, SPEED_ONLY_SENSOR_TYPE
from roadloom.functions.columns import first_matching_case
from roadloom.functions.time import in_period
from roadloom.operators.segments import READINGS_SQL
from roadloom.operators.skew import Lookup
from roadloom.sources.deliveries import read_new_files
from roadloom.sources.quarantine import ValidatedTable
from roadloom.sources.scratch import create_scratch_folder
from roadloom.sources.tables import SCHEMAS, Tables


def validate_readings(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed check, or null if none fails. A count or speed of zero is valid."""
    known_sensors = positions.select(
        "sensor_id", lit(True).alias("has_position")
    ).distinct()
    rejection_rules = {
        "no_sensor": col("sensor_id").isNull(),
        "no_time": col("ts").isNull(),
        "time_out_of_range": ~in_period("ts"),
        "no_position": col("has_position").isNull(),
        "bad_count": (col("sensor_type") == COUNTING_SENSOR_TYPE)
        & (isnull("registration") | (col("registration") < 0)),
        "bad_speed": isnull("velocity") | (col("velocity") < 0),
    }
    joined = Lookup(known_sensors, "sensor_id").join(readings, "left")
    return joined.select(
        *readings.columns, first_matching_case(rejection_rules).alias("reason")
    )


def validated_readings_table(spark: SparkSession, path: str) -> ValidatedTable:
    """Return the table of valid readings at ``path`` and its quarantine, each with the columns of both sensor types."""
    return ValidatedTable(
        spark, path, f"sensor_type string, {SCHEMAS['pzs_readings']}, field_2 int"
    )


def count_validation_results(table: ValidatedTable) -> DataFrame:
    """Count ``readings`` per sensor and ``verdict``, which is ``ok`` or the quarantine reason."""
    all_readings = table.accepted().unionByName(
        table.quarantined(), allowMissingColumns=True
    )
    verdict = coalesce("reason", lit("ok")).alias("verdict")
    return all_readings.groupBy("sensor_type", "sensor_id", verdict).agg(
        count("*").alias("readings")
    )


def reading_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each reading, unchanged, to the valid or the quarantine table, and count the results per sensor."""
    tables = Tables(spark, data_dir)
    validated = validated_readings_table(
        spark, output or create_scratch_folder(spark, "validated-readings")
    )
    delivery, new_tables = read_new_files(
        validated.table, tables, "pzs_readings", "aba_readings"
    )
    speed_only = new_tables.load("aba_readings").withColumn(
        "sensor_type", lit(SPEED_ONLY_SENSOR_TYPE)
    )
    readings = new_tables.pzs.unionByName(speed_only, allowMissingColumns=True)
    validated.append(validate_readings(readings, tables.positions), delivery)
    return count_validation_results(validated)


READING_VERDICTS_SQL = f"""
SELECT sensor_type, sensor_id,
       CASE WHEN sensor_id IS NULL THEN 'no_sensor' WHEN ts IS NULL THEN 'no_time'
            WHEN year(ts) NOT BETWEEN 2009 AND 2014 THEN 'time_out_of_range'
            WHEN known IS NULL THEN 'no_position'
            WHEN registration IS NULL OR registration < 0 THEN 'bad_count'
            WHEN velocity IS NULL OR velocity < 0 THEN 'bad_speed' ELSE 'ok' END AS verdict,
       count(*) AS readings
FROM {READINGS_SQL} LEFT JOIN (SELECT DISTINCT sensor_id, true AS known FROM sensor_positions) USING (sensor_id)
GROUP BY ALL
"""
