"""Parse raw weather file lines, using each file's header to locate the timestamp and value fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, min_by

from roadloom.functions.columns import evaluate_once, first_matching_case
from roadloom.functions.csv_text import (
    FIELDS_SQL,
    NUMBER_PATTERN,
    TIMESTAMP_SECONDS_PATTERN,
    parse_number,
    parse_timestamp,
    split_fields,
)
from roadloom.operators.skew import Lookup
from roadloom.sources.csv_files import TIME_HEADER, VALUE_HEADER
from roadloom.sources.deliveries import read_new_files
from roadloom.sources.quarantine import ValidatedTable
from roadloom.sources.scratch import create_scratch_folder
from roadloom.sources.tables import SCHEMAS, Tables


def parse_weather_lines(
    lines: DataFrame, headers_from: DataFrame | None = None
) -> DataFrame:
    """Add the parsed ``datum`` and ``wert`` columns and a rejection ``reason``, which is null for valid lines.

    An empty value is valid and yields a null ``wert``. Valid header lines are dropped; a file without a valid header
    has all its lines rejected. If ``lines`` may be missing a file's header, pass all lines as ``headers_from``.
    """
    with_positions = Lookup(
        _parse_valid_headers(headers_from or lines), "file_name"
    ).join(lines, "left")
    with_positions = with_positions.filter(
        (col("line_no") != 1) | col("time_at").isNull()
    )
    with_fields = with_positions.select(
        "*", evaluate_once(fields=split_fields("raw_line"))
    )
    time_text = get("fields", "time_at")
    value_text = get("fields", "value_at")
    parsed = with_fields.select(
        "*",
        evaluate_once(
            datum=parse_timestamp(time_text, TIMESTAMP_SECONDS_PATTERN),
            wert=parse_number(value_text),
        ),
    )
    reason = first_matching_case(
        {
            "no_header": col("time_at").isNull() | (col("line_no") < 1),
            "short_line": time_text.isNull() | value_text.isNull(),
            "bad_time": col("datum").isNull(),
            "bad_value": col("wert").isNull() & (value_text != ""),
        }
    )
    return parsed.select(*lines.columns, "datum", "wert", reason.alias("reason"))


def get_parsed_weather_table(spark: SparkSession, path: str) -> ValidatedTable:
    """Return the typed observations table at ``path``. Its quarantine records file name, line number and raw text."""
    schema = f"{SCHEMAS['weather_lines']}, datum timestamp_ntz, wert double"
    return ValidatedTable(
        spark, path, schema, evidence=["file_name", "line_no", "raw_line"]
    )


def weather_lines_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the revised weather files into a typed table, quarantine invalid lines, and return the accepted rows."""
    tables = Tables(spark, data_dir)
    target = get_parsed_weather_table(
        spark, output or create_scratch_folder(spark, "weather-revisions")
    )
    delivery, new_tables = read_new_files(target.table, tables, "weather_lines")
    target.append(
        parse_weather_lines(
            new_tables.load("weather_lines"), headers_from=tables.load("weather_lines")
        ),
        delivery,
    )
    return target.accepted().select("line_id", "series", "datum", "wert")


def _parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the field indices ``time_at`` and ``value_at`` for each ``file_name`` whose header has both fields."""

    def field_index(name: str) -> Column:
        return (array_position("names", name) - 1).cast("int")

    field_names = split_fields(min_by("raw_line", "line_id")).alias("names")
    headers = lines.filter(col("line_no") == 1).groupBy("file_name").agg(field_names)
    positions = headers.withColumns(
        {"time_at": field_index(TIME_HEADER), "value_at": field_index(VALUE_HEADER)}
    ).drop("names")
    return positions.filter((col("time_at") >= 0) & (col("value_at") >= 0))


GOOD_WEATHER_LINES_SQL = f"""
WITH split AS (SELECT *, {FIELDS_SQL} AS f FROM weather_lines),
texts AS (
    SELECT l.line_id, l.series, l.f[list_position(h.f, 'Datum')] AS d, l.f[list_position(h.f, 'Wert')] AS w
    FROM split l JOIN split h ON h.file_name = l.file_name AND h.line_no = 1 AND l.line_no > 1
)
SELECT line_id, series, try_cast(d AS TIMESTAMP) AS datum, try_cast(w AS DOUBLE) AS wert
FROM texts
WHERE regexp_full_match(d, '{TIMESTAMP_SECONDS_PATTERN}') AND d >= '0001' AND datum IS NOT NULL
  AND (w = '' OR regexp_full_match(w, '{NUMBER_PATTERN}'))
"""
