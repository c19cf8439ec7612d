"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

from depotlens.operators.frames import column

PASSTHROUGH_PREFIX = "_carried_"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often it is referenced, even inside array functions."""
    return transform(array(expr), lambda value: func(value))[0]


def stash_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Prefix the existing columns to avoid collisions with intermediate columns, then append the named inputs."""
    passthrough_cols = [
        column(name).alias(PASSTHROUGH_PREFIX + name) for name in df.columns
    ]
    return df.select(
        *passthrough_cols, *[expr.alias(name) for name, expr in inputs.items()]
    )


def restore_columns(df: DataFrame, *outputs: str) -> DataFrame:
    """Restore the columns saved by ``stash_columns`` and append ``outputs``, which replace those of the same name."""
    stashed = [
        name.removeprefix(PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    ]
    return df.select(
        *[
            column(PASSTHROUGH_PREFIX + name).alias(name)
            for name in stashed
            if name.lower() not in outputs
        ],
        *outputs
    )


def row_hash() -> Column:
    """Hash all columns of a row, regardless of their types."""
    return xxhash64(struct("*").cast("string"))
