"""Small helpers shared by the other column functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    rint,
    struct,
    when,
)

ColumnOrName = Column | str

BILLION = 1e9


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, column(value))


def clip_symmetric(value: ColumnOrName, limit: float) -> Column:
    """Clip the value to the range [-limit, limit]."""
    return greatest(lit(-limit), least(lit(limit), value))


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to nine decimals so floating-point summation error cannot flip a threshold check."""
    return rint(column(value) * BILLION) / BILLION


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines a derived column's whole expression into the filter. Generator
    output is not inlined, so downstream filters reuse the computed value.
    """
    values = struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", inline(array(values)))
