"""Strict CSV parsing for string columns.

Spark's built-in parsers are permissive: they trim spaces, accept ``NaN`` and date-only values, and don't distinguish
missing fields from empty ones. To reject malformed lines, each value must fully match a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

from roadloom.functions.columns import ColumnOrName, as_column

# Accepted value formats.
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TIMESTAMP_SECONDS_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
TIMESTAMP_PATTERN = TIMESTAMP_SECONDS_PATTERN + r"(\.[0-9]{1,6})?"

# Matches one field and its trailing comma, capturing the content without any enclosing quotes. Possessive
# quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Quotes that don't enclose a whole field are literal.

    Doubled quotes within a field are not unescaped, since valid numbers and timestamps never contain quotes.
    """
    line = as_column(line)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return as_column(text).rlike(rf"\A{pattern}\z")


def parse_integer(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as ``int`` or ``bigint``; return null if it is not an integer or overflows the type."""
    return when(
        matches_pattern(text, INTEGER_PATTERN), as_column(text).try_cast(data_type)
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double; return null unless it is a plain decimal number."""
    return when(
        matches_pattern(text, NUMBER_PATTERN), as_column(text).try_cast("double")
    )


def parse_timestamp(text: ColumnOrName, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a string as a timestamp; return null if it doesn't match ``pattern`` or the date is invalid."""
    text = as_column(text)
    return when(
        matches_pattern(text, pattern) & ~text.startswith("0000"),
        text.try_cast("timestamp_ntz"),
    )


# DuckDB SQL expression that splits ``raw_line`` into unquoted fields.
FIELDS_SQL = """[
    if(regexp_full_match(x, '(?s)".*"'), replace(x[2:-2], '""', '"'), x)
    FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""
