"""Finite value checks, strict number parsing and array literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

# Number formats allowed in text feeds. Spark's own casts also accept "inf", "2.5f" and "0x1p3".
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"


def quote_identifier(name: str) -> str:
    """Quote a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports pushdown."""
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
        or "true"
    )


def is_finite(name: str) -> Column:
    """Return true unless the column is null, NaN or infinite. Spark sorts NaN above infinity."""
    return expr(f"abs({quote_identifier(name)}) < double('inf')")


def finite_or_null(name: str) -> str:
    """Return SQL that casts the column to double, replacing NaN and infinities with null."""
    return f"if(abs({quote_identifier(name)}) < double('inf'), double({quote_identifier(name)}), NULL)"


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing surrounding spaces. Return null if invalid."""
    return when(text.rlike(rf"^ *+{INTEGER_PATTERN} *+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces. Return null if invalid."""
    value = text.try_cast("double")
    return when(
        text.rlike(rf"^ *+{DECIMAL_PATTERN} *+\z") & (F.abs(value) < float("inf")),
        value,
    )


def double_array_literal(values: Iterable[float]) -> str:
    """Return SQL for a constant array of doubles. One string plans faster than many literals."""
    values_csv = ",".join(repr(float(value)) for value in values)
    return f"cast(split('{values_csv}', ',') AS array<double>)"
