"""Parse and format numbers. Invalid input parses to null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    lit,
    regexp_replace,
    repeat,
    substring_index,
    when,
)

# Spark's casts also accept tabs, "1d", "NaN" and similar, so validate the string first.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint. Overflow returns null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional fraction and exponent as a double. Non-finite values return null."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def normalise_integer(text: Column) -> Column:
    """Convert an integer string to canonical form (``+007`` becomes ``7``), leaving other strings unchanged."""
    return coalesce(parse_integer(text).cast("string"), text)


def plain_decimal(number: Column) -> Column:
    """Format a double as a string, expanding scientific notation such as ``1.0E7`` or ``1.0E-4``."""
    text = number.cast("string")
    large_text = regexp_replace(
        number.try_cast("decimal(38,10)").cast("string"), r"(\.\d+?)0*\z", "$1"
    )
    zeros = repeat(lit("0"), substring_index(text, "E-", -1).try_cast("int") - 1)
    small_text = concat(
        when(number < 0, "-0.").otherwise("0."),
        zeros,
        regexp_replace(text, r"[-.]|0*E.*", ""),
    )
    return coalesce(
        when(F.abs(number) >= 1e7, large_text).when(
            (F.abs(number) < 1e-3) & (number != 0), small_text
        ),
        text,
    )


def clamp(
    number: Column, lower_bound: float | None, upper_bound: float | None
) -> Column:
    """Clamp a non-null number to the given range. A bound of None leaves that side unbounded."""
    return least(greatest(number, lit(lower_bound)), lit(upper_bound))
