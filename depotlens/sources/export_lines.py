"""Parse CSV exports supplied as a table of raw lines, where each file has its own header.

The table has ``file_id``, ``line_no`` (1 is the header), ``dataset`` and ``line_text``. Lines are parsed independently
and joined only to their file's header, so files of any size are processed in parallel.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    count,
    count_if,
    get,
    max_by,
    posexplode,
    struct,
    when,
)

from depotlens.functions.csv_text import (
    has_value,
    infer_column_type,
    null_if_missing,
    split_record,
)
from depotlens.functions.numbers import parse_zip
from depotlens.operators.cleaning import DELIVERED
from depotlens.operators.frames import materialize_if_large, with_computed
from depotlens.operators.joins import join_lookup
from depotlens.sources import files
from depotlens.sources.schemas import SCHEMAS

ACCEPTED_STATUSES = ("complete", "short")
REJECTED_STATUSES = ("no_valid_header", "invalid_quoting", "too_many_fields")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AddressRows:
    """The result of parsing address or geolocation files."""

    rows: DataFrame
    rejected_files: DataFrame
    """The ``file_id`` and ``header`` of the files that have no zip column."""


class ExportFiles:
    """A set of CSV files stored as a DataFrame of raw lines."""

    def __init__(self, lines: DataFrame, dataset: str | None = None):
        self.dataset = dataset
        self.lines = (
            lines if dataset is None else lines.filter(col("dataset") == dataset)
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> ExportFiles:
        """Load the lines from ``raw_export_lines.parquet`` in the given directory."""
        return cls(
            spark.read.parquet(files.child_path(folder, "raw_export_lines.parquet"))
        )

    def of(self, dataset: str) -> ExportFiles:
        """Filter the files to a single dataset."""
        return self if dataset == self.dataset else ExportFiles(self.lines, dataset)

    @cached_property
    def headers(self) -> DataFrame:
        """The ``file_id`` and column names (``header``) of each file whose first line is a valid record."""
        first_lines = self.lines.filter(col("line_no") == 1)
        parsed_df = with_computed(
            first_lines, {"header": split_record(col("line_text"))}
        )
        return materialize_if_large(
            parsed_df.select("file_id", "header").dropna(), self.lines
        )

    @cached_property
    def records(self) -> DataFrame:
        """Every line with its parsed ``fields``, its file's ``header`` and a validation ``status``.

        The status is 'header', 'empty', or a value from ``REJECTED_STATUSES`` or ``ACCEPTED_STATUSES``.
        """
        joined_df = join_lookup(self.lines, self.headers, "file_id", "left")
        n_fields = array_size("fields")
        n_columns = array_size("header")
        status = (
            when(col("line_no") == 1, "header")
            .when(col("line_text").isNull() | (col("line_text") == ""), "empty")
            .when(n_columns.isNull(), "no_valid_header")
            .when(n_fields.isNull(), "invalid_quoting")
            .when(n_fields > n_columns, "too_many_fields")
            .when(n_fields < n_columns, "short")
            .otherwise("complete")
        )
        return with_computed(
            joined_df, {"fields": split_record(col("line_text"))}
        ).withColumn("status", status)

    def accepted(self) -> DataFrame:
        """Return the ``records`` that are well-formed data lines with at least one value."""
        return self.records.filter(
            col("status").isin(*ACCEPTED_STATUSES) & has_value(col("fields"))
        )

    def rejected(self) -> DataFrame:
        """Return the ``file_id``, ``line_no``, ``reason`` and ``line_text`` of every malformed data line."""
        malformed_df = self.records.filter(col("status").isin(*REJECTED_STATUSES))
        return malformed_df.select(
            "file_id", "line_no", col("status").alias("reason"), "line_text"
        )

    def audit(self) -> DataFrame:
        """Report header validity and data line counts by status for each file."""
        status = col("status")
        header_ok = count("header") > 0
        n_rejected = count_if(status.isin(*REJECTED_STATUSES))
        return self.records.groupBy("file_id").agg(
            header_ok.alias("header_ok"),
            F.max(array_size("header")).alias("n_columns"),
            count_if(status != "header").alias("n_lines"),
            count_if(status == "empty").alias("n_empty"),
            n_rejected.alias("n_rejected"),
            count_if(status == "short").alias("n_short"),
            count_if(status == "complete").alias("n_complete"),
            (header_ok & (n_rejected == 0)).alias("loadable"),
        )

    def inferred_types(self) -> DataFrame:
        """Return the non-null count, null count and narrowest compatible type for each column of each file."""
        valid_df = self.records.filter(col("status").isin("header", *ACCEPTED_STATUSES))
        exploded_df = valid_df.select(
            "*", posexplode("header").alias("position", "column_name")
        )
        is_data = col("status") != "header"
        cells = exploded_df.withColumn(
            "value", when(is_data, null_if_missing(get("fields", "position")))
        )
        n_lines = count_if(is_data)
        n_values = count("value")
        return cells.groupBy(
            "file_id", (col("position") + 1).alias("column_no"), "column_name"
        ).agg(
            n_values.alias("n_values"),
            (n_lines - n_values).alias("n_null"),
            infer_column_type(col("value"), n_lines).alias("inferred_type"),
        )

    def orders(self) -> DataFrame:
        """Return the accepted order lines with the order columns as strings and an ``is_delivered`` flag.

        If a file has no status column, all of its orders are treated as delivered.
        """
        exports = self.of("orders")
        has_status = array_contains("header", "order_status")
        _warn_about_files(
            exports.headers.filter(~has_status),
            "have no order_status; all their orders count as delivered",
        )
        is_delivered = ~has_status | _get_field("order_status").eqNullSafe(DELIVERED)
        columns = [_get_field(name).alias(name) for name in SCHEMAS["orders"].names]
        return exports.accepted().select(
            "file_id", "line_no", *columns, is_delivered.alias("is_delivered")
        )

    def addresses(self, dataset: str, zip_name: str) -> AddressRows:
        """Return the accepted lines of a dataset keyed by zip code, with the source column name in ``zip_column``.

        The source column is ``zip_name`` if present, otherwise the first column whose name contains 'zip'.
        """
        exports = self.of(dataset)
        fallback_column = get(F.filter("header", lambda name: name.contains("zip")), 0)
        zip_column = when(array_contains("header", zip_name), zip_name).otherwise(
            fallback_column
        )
        rejected_files = exports.headers.filter(zip_column.isNull())
        _warn_about_files(
            rejected_files, "are rejected because they have no zip column"
        )
        valid_df = with_computed(exports.accepted(), {"zip_column": zip_column}).dropna(
            subset="zip_column"
        )
        other_cols = [
            _get_field(name).alias(name)
            for name in SCHEMAS[dataset].names
            if name != zip_name
        ]
        zip_value = parse_zip(_get_field(col("zip_column"))).alias(zip_name)
        return AddressRows(
            valid_df.select("file_id", "line_no", "zip_column", zip_value, *other_cols),
            rejected_files,
        )


def get_latest_lines(lines: DataFrame, key: str) -> DataFrame:
    """Return the latest line for each non-null key, determined by ``file_id`` and then ``line_no``."""
    latest = max_by(struct("*"), struct("file_id", "line_no")).alias("line")
    return lines.dropna(subset=key).groupBy(key).agg(latest).select("line.*")


def _get_field(name: str | Column) -> Column:
    """Return the value of the first column with this name, or null if it is missing from the header or the line."""
    return null_if_missing(
        get("fields", array_position("header", name).cast("int") - 1)
    )


def _warn_about_files(headers: DataFrame, message: str) -> None:
    n_files, min_id, max_id = headers.agg(
        count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    if n_files:
        logger.warning(
            "%d file(s), from id %d to id %d, %s", n_files, min_id, max_id, message
        )
