"""Line-level CSV parsing for files whose schema is only known from their header.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting, so it cannot identify
lines to reject. The regexes use possessive quantifiers, so they run in linear time on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    count,
    count_if,
    exists,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from depotlens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, matches

# Strings that represent missing values in export files.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

# One RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LOOSE_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if the line is null, empty or has malformed quoting."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ",", -1))
        .when(
            matches(line, f"{_FIELD}(?:,{_FIELD})*+"),
            transform(quoted_fields, _unquote),
        )
    )


def closes_field(line: Column) -> Column:
    """Check whether a line could close a quoted field opened on an earlier line."""
    return line.rlike(r'\A(?:[^"]++|"")*+"(?:,|\z)')


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a line starts outside a quoted field and ends inside one, or vice versa.

    An odd quote count is not sufficient: a complete record can have a quote in an unquoted field, as in 5" nail.
    """
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    return has_odd_quotes & (
        closes_field(line) | ~matches(line, f"{_LOOSE_FIELD}(?:,{_LOOSE_FIELD})*+")
    )


def opens_field(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & matches(line, f'(?:{_LOOSE_FIELD},)*+"(?:[^"]++|"")*+')


def ends_record(line: Column) -> Column:
    """Check whether a continuation line closes its quoted field without leaving another open."""
    return line.contains('"') & matches(line, f'(?:[^"]++|"")*+"(?:,{_LOOSE_FIELD})*+')


def strip_carriage_return(text: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def has_value(fields: Column) -> Column:
    """Check whether a record has at least one non-missing field."""
    return exists(fields, lambda field: ~field.isin(*NULL_MARKERS))


def infer_column_type(value: Column, n_rows: Column) -> Column:
    """Aggregate a string column to the narrowest of 'bigint', 'double' and 'string' that fits all ``n_rows`` values.

    An integer column with nulls is inferred as 'double', matching how tools without nullable integers load it.
    """
    return (
        when(n_rows == 0, "string")
        .when(count_if(matches(value, INTEGER_PATTERN)) == n_rows, "bigint")
        .when(count_if(matches(value, DECIMAL_PATTERN)) == count(value), "double")
        .otherwise("string")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
