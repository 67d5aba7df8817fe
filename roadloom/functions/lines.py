"""Formatters for exporting features as comma-delimited or LIBSVM text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, when

from roadloom.functions.columns import ColumnOrName, as_column

NULL_TEXT = "null"


def format_timestamp(ts: ColumnOrName) -> Column:
    """A time with at least one decimal of the second, like ``2014-01-01 00:15:00.0``."""
    text = as_column(ts).cast("string")
    return concat(text, when(text.contains("."), "").otherwise(".0"))


def format_delimited_line(values: Sequence[ColumnOrName]) -> Column:
    """Format values as an unquoted, comma-delimited line, writing nulls as ``NULL_TEXT``."""
    return concat_ws(
        ",",
        *(
            coalesce(as_column(value).cast("string"), lit(NULL_TEXT))
            for value in values
        ),
    )


def format_libsvm_line(label: ColumnOrName, features: Sequence[ColumnOrName]) -> Column:
    """Format a LIBSVM line: the label, then 1-based ``index:value`` pairs. LIBSVM is sparse, so nulls are omitted."""
    entries = (
        concat(lit(f"{index}:"), as_column(value).cast("string"))
        for index, value in enumerate(features, 1)
    )
    return concat_ws(" ", as_column(label).cast("string"), *entries)
