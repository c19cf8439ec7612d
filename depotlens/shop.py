"""Access to the raw and cleaned versions of the seven marketplace tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc

from depotlens.functions.times import parse_time, parse_time_as
from depotlens.operators.cleaning import clean_table, is_delivered, with_zip
from depotlens.operators.frames import (
    create_zstd_writer,
    literal_frame,
    map_concurrently,
    materialize_if_large,
)
from depotlens.sources import files
from depotlens.sources.csv_files import CsvPaths, read_csv
from depotlens.sources.schemas import (
    CUSTOMER_ZIP,
    GEOLOCATION_ZIP,
    ORDER_TIMESTAMP_COLUMNS,
    SCHEMAS,
    TABLES,
)

_DEFAULT_ZIP_COLUMNS = {
    "customers": CUSTOMER_ZIP,
    "sellers": CUSTOMER_ZIP,
    "geolocation": GEOLOCATION_ZIP,
}

# Columns that analyses read but do not require. Missing ones are added as nulls.
_OPTIONAL_COLUMNS = {
    "orders": ("order_purchase_timestamp", "order_delivered_customer_date"),
    "customers": ("customer_state",),
    "products": ("product_category_name",),
    "geolocation": ("geolocation_state",),
    "economic_indicators": ("date",),
}


@dataclass(frozen=True)
class TimeFormats:
    """Spark datetime patterns for exports with custom formats. They do not affect ``Shop.cleaned`` output."""

    order_times: Sequence[str] = ()
    """Fallback patterns, tried in sequence, for order timestamps that do not match the default format."""
    indicator_dates: Sequence[str] = ()
    """Patterns tried in sequence instead of the default format. Parsed dates are truncated to the month."""

    def apply(self, name: str, df: DataFrame) -> DataFrame:
        """Parse the table's string columns that these patterns apply to."""
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        if name == "orders" and self.order_times:
            for timestamp_column in set(ORDER_TIMESTAMP_COLUMNS).intersection(
                string_columns
            ):
                text = col(timestamp_column)
                df = df.withColumn(
                    timestamp_column,
                    coalesce(parse_time(text), parse_time_as(text, self.order_times)),
                )
        if (
            name == "economic_indicators"
            and self.indicator_dates
            and "date" in string_columns
        ):
            parsed_date = parse_time_as(col("date"), self.indicator_dates).cast("date")
            df = df.withColumn("date", trunc(parsed_date, "month"))
        return df


DEFAULT_TIME_FORMATS = TimeFormats()


class Shop:
    """The input tables for every analysis, each loaded lazily on first access.

    The properties return cleaned tables prepared for analysis. Address tables also have a ``zip`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        *,
        is_clean: bool = False,
        formats: TimeFormats = DEFAULT_TIME_FORMATS,
    ):
        self.spark = spark
        self._open_table = cache(open_table)
        self._is_clean, self._formats = is_clean, formats
        self._analysed = cache(
            lambda name: _prepare_for_analysis(
                name, formats.apply(name, self.cleaned(name))
            )
        )
        self._census = cache(
            lambda name: _prepare_for_analysis(
                name, formats.apply(name, self.raw(name))
            )
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Load tables stored as ``raw_<table>.parquet`` in ``data_dir``."""
        return cls(
            spark,
            lambda name: spark.read.parquet(
                files.child_path(data_dir, f"raw_{name}.parquet")
            ),
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, paths: Mapping[str, CsvPaths], **options: bool
    ) -> Shop:
        """Load CSV files with headers, passing ``options`` to ``read_csv``. Tables with no path or file are empty."""
        _validate_table_names(paths)
        return cls(
            spark,
            lambda name: read_csv(spark, paths.get(name, ()), SCHEMAS[name], **options),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Shop:
        """Create a shop from existing DataFrames. Omitted tables are empty."""
        _validate_table_names(tables)
        return cls(
            spark,
            lambda name: (
                tables[name]
                if name in tables
                else literal_frame(spark, [], SCHEMAS[name])
            ),
        )

    @classmethod
    def from_cleaned(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Load the tables written by ``store_cleaned`` without cleaning them again."""
        return cls(
            spark,
            lambda name: spark.read.parquet(files.child_path(data_dir, name)),
            is_clean=True,
        )

    def with_formats(self, formats: TimeFormats) -> Shop:
        """Return a shop over the same tables that uses the given datetime patterns for analysis."""
        return Shop(
            self.spark, self._open_table, is_clean=self._is_clean, formats=formats
        )

    def store_cleaned(self, output_dir: str) -> Shop:
        """Write the cleaned tables for reuse across analyses, overwriting any existing output."""

        def write_table(name: str) -> DataFrame:
            df = self.cleaned(name)
            path = files.child_path(output_dir, name)
            create_zstd_writer(df).mode("overwrite").parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        stored_tables = map_concurrently(self.spark, write_table, TABLES)
        return Shop(
            self.spark,
            lambda name: stored_tables[name],
            is_clean=True,
            formats=self._formats,
        )

    def raw(self, name: str) -> DataFrame:
        """Return an unmodified source table."""
        return self._open_table(name)

    def cleaned(self, name: str) -> DataFrame:
        """Return a cleaned table with exactly the same columns as its source."""
        return self.raw(name) if self._is_clean else clean_table(name, self.raw(name))

    def cleaned_tables(self) -> dict[str, DataFrame]:
        """Return all seven cleaned tables, keyed by name."""
        return map_concurrently(self.spark, self.cleaned, TABLES)

    def census(self, name: str) -> DataFrame:
        """Return an unfiltered table with its join keys. It needs no shuffle, so joins use it to detect hot keys."""
        return self._census(name)

    def with_repeats(self, name: str) -> DataFrame:
        """Return a table prepared for analysis, without dropping duplicate or empty rows.

        Use this to select distinct values: deduplicating full rows first would read and shuffle every column.
        """
        df = self.census(name)
        return df.filter(is_delivered(df)) if name == "orders" else df

    @property
    def orders(self) -> DataFrame:
        """The distinct delivered orders."""
        return self._analysed("orders")

    @property
    def customers(self) -> DataFrame:
        """The distinct customer addresses."""
        return self._analysed("customers")

    @cached_property
    def addresses(self) -> DataFrame:
        """``customer_id`` and ``zip`` of the distinct customer rows with a zip. A large table is deduplicated once."""
        customer_zips = self.customers.filter(col("zip").isNotNull()).select(
            "customer_id", "zip"
        )
        return (
            customer_zips
            if self._is_clean
            else materialize_if_large(customer_zips, self.census("customers"))
        )

    @property
    def items(self) -> DataFrame:
        """The distinct order items, regardless of order status."""
        return self._analysed("order_items")

    @property
    def products(self) -> DataFrame:
        """The distinct product rows."""
        return self._analysed("products")

    @property
    def sellers(self) -> DataFrame:
        """The distinct seller addresses."""
        return self._analysed("sellers")

    @property
    def geolocation(self) -> DataFrame:
        """The distinct geolocation rows, with unparsed coordinates."""
        return self._analysed("geolocation")

    @property
    def indicators(self) -> DataFrame:
        """The distinct rows of monthly economic indicators."""
        return self._analysed("economic_indicators")


def _prepare_for_analysis(name: str, df: DataFrame) -> DataFrame:
    for column in _OPTIONAL_COLUMNS.get(name, ()):
        if column not in df.columns:
            df = df.withColumn(column, lit(None).cast("string"))
    return (
        with_zip(df, _DEFAULT_ZIP_COLUMNS[name]) if name in _DEFAULT_ZIP_COLUMNS else df
    )


def _validate_table_names(tables: Mapping) -> None:
    if unknown := sorted(set(tables) - set(TABLES)):
        raise ValueError(f"unknown tables {unknown}; a shop has {list(TABLES)}")
