"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    inline,
    lit,
    pmod,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none matches."""
    return coalesce(
        *(when(condition, name) for name, condition in cases.items()), lit(otherwise)
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap named expressions in a generator so a ``select`` evaluates them only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter that references it, which
    multiplies the parsing cost. Generator outputs are not inlined.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))


def floor_div(dividend: ColumnOrName, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def single_bit_mask(position: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit at the zero-based ``position`` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(position).cast("int")
    )
