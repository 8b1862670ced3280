"""Numeric parsing and rounding that behave the same on every engine.

Spark's ``round(x, 3)`` rounds the shortest decimal text of ``x``; rounding
``x * 1000`` to a whole number and dividing back rounds the binary value,
which is what other SQL engines do, so the helpers here use that form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number text: optional sign, digits with an optional fraction,
# optional exponent. No surrounding spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def round_half_away(col: Column, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, on the binary value."""
    scale = float(10 ** digits)
    return F.round(col * F.lit(scale)) / F.lit(scale)


def r3(col: Column) -> Column:
    return round_half_away(col, 3)


def r2(col: Column) -> Column:
    return round_half_away(col, 2)


def number_or_null(text: Column) -> Column:
    """Text that is a decimal number as a double; anything else is NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def whole_or_null(text: Column, target: str = "bigint") -> Column:
    """Numeric text with a whole value ('3', '3.0') as an integer, else NULL."""
    value = number_or_null(text)
    whole = value.try_cast(target)
    return F.when(whole.cast("double") == value, whole)


def sentinel_int(text: Column, sentinel: str, sentinel_value: int = 0) -> Column:
    """Map an exact sentinel text to a number and whole numeric text to int."""
    return F.when(text == F.lit(sentinel), F.lit(sentinel_value)).otherwise(
        whole_or_null(text, "int")
    )


def sentinel_valid(text: Column, sentinel: str) -> Column:
    """True for NULL, the sentinel, or whole numeric text; False otherwise."""
    return (
        text.isNull()
        | (text == F.lit(sentinel))
        | whole_or_null(text, "int").isNotNull()
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
