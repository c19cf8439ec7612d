"""Expressions for parsing numbers from dirty strings and clamping them to a range."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when

# A decimal number with optional sign, point and exponent. A plain cast also accepts "1d", "0x1p3" and "NaN".
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# An integer guaranteed to fit in a bigint.
INTEGER_PATTERN = r"[+-]?\d{1,18}"
# A zip code. Spreadsheet tools append ".0" when the column has missing values.
ZIP_PATTERN = r"(\d{1,18})(?:\.0)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace. Return null if invalid."""
    return when(matches(text, rf"\s*+{DECIMAL_PATTERN}\s*+"), text.try_cast("double"))


def parse_zip(text: Column) -> Column:
    """Parse a zip code as a bigint. Return null if invalid."""
    return when(
        matches(text, ZIP_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
