"""Cleaning rules for exported tables, and conversions between string and typed columns."""

import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.types import AtomicType, IntegralType, NumericType, StringType

from depotlens.errors import MissingColumnError
from depotlens.functions.numbers import finite_or_null, parse_decimal, parse_zip
from depotlens.functions.times import format_year_month, parse_time
from depotlens.operators.frames import column, quote_identifier, with_computed

DELIVERED = "delivered"

logger = logging.getLogger(__name__)


def is_delivered(orders: DataFrame) -> Column:
    """Return whether an order's status is exactly 'delivered'. Always true if ``order_status`` is not a column."""
    if "order_status" not in orders.columns:
        logger.warning(
            "the orders have no order_status column, so all of them count as delivered"
        )
        return lit(True)
    return col("order_status") == DELIVERED


def is_empty_row(df: DataFrame) -> Column:
    """Return whether a row is null in every column. Empty strings and NaN do not count as null."""
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NULL" for name in df.columns)
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates and all-null rows."""
    rows = df.filter(~is_empty_row(df))
    is_flat = all(isinstance(field.dataType, AtomicType) for field in df.schema)
    return (
        _deduplicate_within_batches(rows) if rows.isStreaming and is_flat else rows
    ).dropDuplicates()


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return the delivered orders, deduplicated on all columns. Differing rows with the same ID are all kept."""
    return deduplicate_rows(orders.filter(is_delivered(orders)))


def clean_table(table_name: str, df: DataFrame) -> DataFrame:
    """Drop duplicate and all-null rows from a shop table. For the orders table, also drop undelivered orders."""
    return delivered_orders(df) if table_name == "orders" else deduplicate_rows(df)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def as_timestamp(df: DataFrame, name: str, *, strict: bool = False) -> Column:
    """Convert a column to ``timestamp_ntz``. Malformed strings become null, or fail the job if ``strict``."""
    value = column(name)
    if not _is_string_column(df, name):
        return value.cast("timestamp_ntz")
    if not strict:
        return parse_time(value)
    parse_error = raise_error(
        concat(lit(f"malformed time in {name}: '"), value, lit("'"))
    )
    return when(value.isNotNull(), coalesce(parse_time(value), parse_error))


def with_timestamps(
    df: DataFrame, names: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Convert the named columns to ``timestamp_ntz``, skipping any that are missing."""
    return df.withColumns(
        {
            name: as_timestamp(df, name, strict=strict)
            for name in names
            if name in df.columns
        }
    )


def with_numbers(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert the named columns to numbers. Unparseable and non-finite values become null."""
    parsed = {
        name: (
            parse_decimal(column(name))
            if _is_string_column(df, name)
            else column(name).cast("double")
        )
        for name in names
    }
    return with_computed(df, parsed).withColumns(
        {name: finite_or_null(column(name)) for name in names}
    )


def with_purchase_month(orders: DataFrame) -> DataFrame:
    """Add ``year_month``, which is null if the purchase timestamp is missing or malformed."""
    return with_computed(
        orders,
        {
            "year_month": format_year_month(
                as_timestamp(orders, "order_purchase_timestamp")
            )
        },
    )


def find_zip_column(df: DataFrame, preferred_name: str) -> str:
    """Return ``preferred_name`` if that column exists, otherwise the first column name containing 'zip'."""
    if preferred_name in df.columns:
        return preferred_name
    for name in df.columns:
        if "zip" in name:
            return name
    raise MissingColumnError(f"no column name contains 'zip': {', '.join(df.columns)}")


def with_zip(df: DataFrame, preferred_name: str) -> DataFrame:
    """Add ``zip``, the postal code as a bigint, regardless of the source column's name and type."""
    name = find_zip_column(df, preferred_name)
    value = column(name)
    if _is_string_column(df, name):
        return with_computed(df, {"zip": parse_zip(value)})
    if not isinstance(df.schema[name].dataType, IntegralType):
        value = when(value % 1 == 0, value)
    return df.withColumn("zip", value.try_cast("bigint"))


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, since streaming deduplication has no map-side step before its shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)
