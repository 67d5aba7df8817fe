"""Parsing of raw lines from readings files. Malformed lines never fail the job and are not silently dropped.

A valid line has at least seven fields. Field 0 is the sensor id, 1 the timestamp, 2 the vehicle count (ignored for
speed-only sensors) and 6 the speed. Count and speed may be empty. Values are not trimmed or repaired.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from roadloom.domain import SPEED_ONLY_SENSOR_TYPE
from roadloom.features.table import with_measures
from roadloom.functions.columns import evaluate_once, first_matching_case
from roadloom.functions.csv_text import (
    FIELDS_SQL,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    parse_integer,
    parse_number,
    parse_timestamp,
    split_fields,
)
from roadloom.operators.segments import (
    MEAN_SPEED_SQL,
    QUARTER_HOUR_SQL,
    aggregate_segment_totals,
)
from roadloom.sources.deliveries import read_new_files
from roadloom.sources.quarantine import ValidatedTable
from roadloom.sources.scratch import create_scratch_folder
from roadloom.sources.tables import SCHEMAS, Tables

FIELD_COUNT = 7
PARSED_COLUMNS = ("sensor_id", "ts", "registration", "velocity")

# Rejection reasons, in validation order.
SHORT_LINE, BAD_ID, BAD_TIME, BAD_VALUE = REASONS = (
    "short_line",
    "bad_id",
    "bad_time",
    "bad_value",
)


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Add the ``PARSED_COLUMNS`` and a rejection ``reason``, which is null for valid lines."""
    split_lines = lines.select("*", evaluate_once(fields=split_fields("raw_line")))
    is_counting_sensor = col("sensor_type") != SPEED_ONLY_SENSOR_TYPE
    parsed = split_lines.select(
        "*",
        evaluate_once(
            sensor_id=parse_integer(get("fields", 0), "bigint"),
            ts=parse_timestamp(get("fields", 1)),
            registration=when(
                is_counting_sensor, parse_integer(get("fields", 2), "int")
            ).otherwise(0),
            velocity=parse_number(get("fields", 6)),
        ),
    )
    has_invalid_count = col("registration").isNull() & (get("fields", 2) != "")
    has_invalid_speed = col("velocity").isNull() & (get("fields", 6) != "")
    reason = first_matching_case(
        {
            SHORT_LINE: coalesce(size("fields"), lit(0)) < FIELD_COUNT,
            BAD_ID: col("sensor_id").isNull(),
            BAD_TIME: col("ts").isNull(),
            BAD_VALUE: has_invalid_count | has_invalid_speed,
        }
    )
    return parsed.withColumn("reason", reason).drop("fields")


def get_parsed_lines_table(spark: SparkSession, path: str) -> ValidatedTable:
    """Return the parsed readings table at ``path``. Quarantined rows keep their file name, line number and raw text."""
    schema = f"{SCHEMAS['reading_lines']}, sensor_id bigint, ts timestamp_ntz, registration int, velocity double"
    return ValidatedTable(
        spark, path, schema, evidence=["file_name", "line_no", "raw_line"]
    )


def aggregate_lines_to_segments(lines: DataFrame) -> DataFrame:
    """Aggregate valid lines to vehicle count, mean speed and completeness per sensor and 15-minute segment."""
    valid_lines = parse_reading_lines(lines).filter(col("reason").isNull())
    return with_measures(
        aggregate_segment_totals(valid_lines, by=("sensor_type",))
    ).select(
        "sensor_type",
        "sensor_id",
        "segment_start",
        "registration",
        "velocity",
        "completeness",
    )


def reading_lines_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw lines of both sensor types into a typed table, quarantine invalid ones and return the accepted rows."""
    target = get_parsed_lines_table(
        spark, output or create_scratch_folder(spark, "read-outs")
    )
    delivery, new_tables = read_new_files(
        target.table, Tables(spark, data_dir), "reading_lines"
    )
    target.append(parse_reading_lines(new_tables.load("reading_lines")), delivery)
    return target.accepted().select("line_id", "sensor_type", *PARSED_COLUMNS)


def raw_lines_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment aggregates directly from raw lines, without persisting intermediate results."""
    return aggregate_lines_to_segments(Tables(spark, data_dir).load("reading_lines"))


PARSED_LINES_SQL = f"""(
    SELECT line_id, file_name, sensor_type, received_at,
           if(regexp_full_match(f[1], '{INTEGER_PATTERN}'), try_cast(f[1] AS BIGINT), NULL) AS sensor_id,
           if(regexp_full_match(f[2], '{TIMESTAMP_PATTERN}') AND f[2] >= '0001', try_cast(f[2] AS TIMESTAMP), NULL) AS ts,
           CASE WHEN sensor_type = 'ABA' THEN 0
                WHEN regexp_full_match(f[3], '{INTEGER_PATTERN}') THEN try_cast(f[3] AS INTEGER) END AS registration,
           if(regexp_full_match(f[7], '{NUMBER_PATTERN}'), try_cast(f[7] AS DOUBLE), NULL) AS velocity,
           CASE WHEN len(f) < 7 THEN 'short_line' WHEN sensor_id IS NULL THEN 'bad_id' WHEN ts IS NULL THEN 'bad_time'
                WHEN (registration IS NULL AND f[3] <> '') OR (velocity IS NULL AND f[7] <> '') THEN 'bad_value'
           END AS reason
    FROM (SELECT *, {FIELDS_SQL} AS f FROM reading_lines)
)"""

LOADED_READINGS_SQL = f"""
SELECT line_id, sensor_type, sensor_id, ts, registration, velocity FROM {PARSED_LINES_SQL} WHERE reason IS NULL
"""

LINE_SEGMENTS_SQL = f"""
SELECT sensor_type, sensor_id, {QUARTER_HOUR_SQL} AS segment_start, sum(registration)::BIGINT AS registration,
       {MEAN_SPEED_SQL} AS velocity, round(count(*)::DOUBLE / 15 * 100)::BIGINT AS completeness
FROM ({LOADED_READINGS_SQL}) GROUP BY ALL
"""
