"""Numeric parsing, and division without floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import anchor_padded_pattern, anchor_pattern
from tallyworks.functions.values import let

_PLAIN_NUMBER_PATTERN = r"[+-]?\d++(?:\.\d++)?"


def to_whole_number(text: Column) -> Column:
    """Parse a plain decimal as a bigint, truncating toward zero; null if invalid or on overflow."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(
        text.rlike(anchor_pattern(_PLAIN_NUMBER_PATTERN)),
        integer_part.try_cast("bigint"),
    )


def to_amount(text: Column) -> Column:
    """Parse a plain decimal (padding allowed), rounded to cents; null if invalid or on overflow."""
    number_text = F.regexp_extract(
        text, anchor_padded_pattern(f"({_PLAIN_NUMBER_PATTERN})"), 1
    )
    return let(
        number_text, lambda value: F.when(value != "", value.try_cast("decimal(18,2)"))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Return the decimal quotient, rounded half up, or null if the divisor is 0."""
    quotient = F.try_divide(
        dividend.cast("decimal(20,2)"), divisor.cast("decimal(18,0)")
    )
    return quotient.cast(f"decimal(18,{places})")


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient to two decimals, or 0 if the divisor is 0 or either input is null."""
    return F.coalesce(rounded_ratio(dividend, divisor), F.lit(0).cast("decimal(18,2)"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
