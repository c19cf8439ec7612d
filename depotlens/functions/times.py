"""Expressions for timezone-naive timestamps. Nothing here depends on the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    substring,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
    year,
)

# The required format for exported timestamps: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
SECONDS_PER_DAY = 86_400


def parse_time(text: Column) -> Column:
    """Parse a timestamp in the exact export format. Return null if invalid."""
    is_well_formed = text.rlike(TIMESTAMP_PATTERN) & ~text.startswith("0000")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def parse_time_as(text: Column, patterns: Sequence[str]) -> Column:
    """Parse a timestamp using the first matching Spark datetime pattern. Return null if none match.

    Stricter than Spark's parser, which ignores case in quoted literals and accepts year 0 and signed years.
    """

    def try_parse(pattern: str) -> Column:
        is_valid = year(try_to_timestamp(text, lit(pattern))).between(1, 9999)
        for literal in re.findall("'([^']+)'", pattern):
            is_valid = text.contains(literal) & is_valid
        return when(is_valid, to_timestamp_ntz(text, lit(pattern)))

    return coalesce(*map(try_parse, patterns))


def time_fault(text: Column) -> Column:
    """Return the parse failure reason: 'empty', 'layout' or 'impossible'. Return null for valid or null input."""
    return (
        when(text.isNull() | parse_time(text).isNotNull(), None)
        .when(text == "", "empty")
        .when(text.rlike(TIMESTAMP_PATTERN), "impossible")
        .otherwise("layout")
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss for export.

    ``date_format`` would convert through the session time zone and shift timestamps in a daylight-saving gap.
    """
    return substring(timestamp.cast("string"), 1, 19)


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def elapsed_days(start: Column, end: Column) -> Column:
    """Return elapsed time floored to whole days: two hours across midnight is 0, and minus one hour is -1."""
    seconds = (end - start).cast("decimal(18, 6)").cast("double")
    return floor(seconds / SECONDS_PER_DAY)
