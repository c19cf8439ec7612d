"""The orders table, partitioned by purchase month."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from depotlens.operators.cleaning import delivered_orders, with_purchase_month
from depotlens.operators.frames import materialize
from depotlens.sources.export_lines import ExportFiles, get_latest_lines
from depotlens.sources.schemas import SCHEMAS
from depotlens.sources.tables import PartitionedTable


class OrderTable:
    """Orders partitioned by ``year_month``. Orders without a valid purchase timestamp go to the null partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order_schema: StructType = SCHEMAS["orders"],
    ):
        schema = StructType(list(order_schema)).add("year_month", "string")
        self._table = PartitionedTable(spark, str(path), schema, "year_month")

    @classmethod
    def store(cls, orders: DataFrame, path: str) -> OrderTable:
        """Write the orders without cleaning them, overwriting any existing table."""
        order_table = cls(orders.sparkSession, path, orders.schema)
        order_table._table.replace(with_purchase_month(orders))
        return order_table

    def read(self) -> DataFrame:
        """Read the current orders, including the ``year_month`` partition column."""
        return self._table.read()

    def backfill(self, month: str, raw_orders: DataFrame) -> None:
        """Overwrite one month (yyyy-MM) with its deduplicated delivered orders, leaving other partitions untouched."""
        if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month, re.ASCII):
            raise ValueError(f"a month is written yyyy-MM, not {month!r}")
        # This filter is pushed down to the scan, so only the target month's rows are parsed and shuffled.
        candidates = raw_orders.filter(
            col("order_purchase_timestamp").cast("string").startswith(month)
        )
        self._table.replace_partition(
            month, with_purchase_month(delivered_orders(candidates))
        )

    def merge_exports(self, exports: ExportFiles) -> None:
        """Merge each order's latest exported line: upsert the order if it is delivered, otherwise delete it."""
        changes = materialize(
            with_purchase_month(get_latest_lines(exports.orders(), "order_id"))
        )
        self._table.merge(changes, "order_id", keep="is_delivered")
