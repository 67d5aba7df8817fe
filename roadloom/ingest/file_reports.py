"""Data quality reports for each delivered readings file, for feedback to the data provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, count, count_if, posexplode, size, when

from roadloom.functions.columns import evaluate_once, first_matching_case
from roadloom.functions.csv_text import (
    FIELDS_SQL,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    matches_pattern,
    parse_timestamp,
    split_fields,
)
from roadloom.ingest.reading_lines import (
    FIELD_COUNT,
    PARSED_LINES_SQL,
    REASONS,
    parse_reading_lines,
)
from roadloom.sources.tables import Tables

# Bit flags for the candidate types, ordered from narrowest to widest. String is the fallback for any value.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Summarize each file: valid line count, rejected line counts by first failed check, and valid time range."""
    is_valid = col("reason").isNull()
    return (
        parse_reading_lines(lines)
        .groupBy("file_name")
        .agg(
            count_if(is_valid).alias("good_lines"),
            *(
                count_if(col("reason") == reason).alias(f"{reason}s")
                for reason in REASONS
            ),
            F.min(when(is_valid, col("ts"))).alias("first_ts"),
            F.max(when(is_valid, col("ts"))).alias("last_ts"),
        )
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values per file and field. Skip lines with too few fields."""
    split_lines = lines.select(
        "file_name", evaluate_once(fields=split_fields("raw_line"))
    )
    field_values = split_lines.filter(size("fields") >= FIELD_COUNT).select(
        "file_name",
        posexplode(F.slice("fields", 1, FIELD_COUNT)).alias("field_no", "text"),
    )

    text = col("text")
    int_bit, bigint_bit, double_bit, timestamp_bit = _TYPE_BITS.values()
    integer_mask = (
        when(text.try_cast("int").isNotNull(), int_bit | bigint_bit | double_bit)
        .when(text.try_cast("bigint").isNotNull(), bigint_bit | double_bit)
        .otherwise(double_bit)
    )
    type_mask = (
        when(text == "", None)
        .when(matches_pattern(text, INTEGER_PATTERN), integer_mask)
        .when(matches_pattern(text, NUMBER_PATTERN), double_bit)
        .when(parse_timestamp(text).isNotNull(), timestamp_bit)
        .otherwise(0)
    )
    candidate_types = field_values.select(
        "file_name", "field_no", evaluate_once(possible=type_mask)
    )
    type_conditions = {
        name: bit_and("possible").bitwiseAND(bit) > 0
        for name, bit in _TYPE_BITS.items()
    }
    return candidate_types.groupBy("file_name", "field_no").agg(
        first_matching_case(type_conditions, otherwise="string").alias("field_type"),
        count("possible").alias("filled_values"),
        (count("*") - count("possible")).alias("empty_values"),
    )


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid line counts and rejection reasons for each readings file."""
    return count_line_outcomes(Tables(spark, data_dir).load("reading_lines"))


def reading_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each readings file to detect schema drift."""
    return infer_field_types(Tables(spark, data_dir).load("reading_lines"))


DELIVERY_FILE_REPORT_SQL = f"""
SELECT file_name, count(*) FILTER (reason IS NULL) AS good_lines,
       count(*) FILTER (reason = 'short_line') AS short_lines, count(*) FILTER (reason = 'bad_id') AS bad_ids,
       count(*) FILTER (reason = 'bad_time') AS bad_times, count(*) FILTER (reason = 'bad_value') AS bad_values,
       min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
FROM {PARSED_LINES_SQL} GROUP BY ALL
"""

READING_FIELD_TYPES_SQL = f"""
WITH fields AS (
    SELECT file_name, unnest(range(7))::INTEGER AS field_no, nullif(unnest(f[1:7]), '') AS v
    FROM (SELECT file_name, {FIELDS_SQL} AS f FROM reading_lines) WHERE len(f) >= 7
)
SELECT file_name, field_no,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(try_cast(v AS INTEGER)) FILTER (regexp_full_match(v, '{INTEGER_PATTERN}')) = count(v) THEN 'int'
            WHEN count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '{INTEGER_PATTERN}')) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '{NUMBER_PATTERN}')) THEN 'double'
            WHEN count(try_cast(v AS TIMESTAMP)) FILTER (regexp_full_match(v, '{TIMESTAMP_PATTERN}') AND v >= '0001') = count(v)
                THEN 'timestamp'
            ELSE 'string' END AS field_type,
       count(v) AS filled_values, count(*) - count(v) AS empty_values
FROM fields GROUP BY ALL
"""
