"""Numeric helpers: undisclosed salaries, exact decimals and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALARY_DECIMAL = T.DecimalType(38, 6)


# A decimal number; a plain cast would also accept type suffixes such as 50f or 1d.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def text_to_double(text: Column) -> Column:
    """The number that a text states, NULL when it is not a decimal number."""
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast(T.DoubleType()))


def zero_to_null(value: Column) -> Column:
    """A salary of 0 means undisclosed."""
    return F.when(value != 0, value)


def to_decimal(text: Column) -> Column:
    """Numeric text (or a number) to an exact decimal; NULL when it is not numeric."""
    return text.try_cast(SALARY_DECIMAL)


def ratio(part: Column, total: Column) -> Column:
    """part / total as a double, NULL when total is 0."""
    return F.try_divide(part.cast("double"), total.cast("double"))


def whole_percent(part: Column, total: Column) -> Column:
    """100 * part / total rounded half to even to a whole number; 0 when total is 0."""
    exact = F.try_divide(part.cast(T.DecimalType(38, 6)) * 100, total.cast(T.DecimalType(38, 6)))
    return F.coalesce(F.bround(exact, 0), F.lit(0)).cast("int")


def to_numeric(text: Column) -> Column:
    """Text to an exact decimal; text that is no number is an error."""
    return F.when(text.isNotNull(), F.coalesce(to_decimal(text), F.raise_error(F.concat(F.lit("not a number: "), text)).cast(SALARY_DECIMAL)))


def percent(part: Column, total: Column) -> Column:
    """Whole percent of ``part`` in ``total``, halves to even, 0 for a zero total."""
    return whole_percent(part, total)
