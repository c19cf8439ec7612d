"""A shop's cleaned tables, updated incrementally from new export files to avoid a full reload."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from depotlens.operators.cleaning import with_zip, find_zip_column
from depotlens.operators.frames import run_concurrently, map_concurrently, materialize
from depotlens.operators.joins import join_lookup
from depotlens.shop import Shop
from depotlens.sources import files
from depotlens.sources.export_lines import ExportFiles, get_latest_lines
from depotlens.sources.layers import LayeredTable
from depotlens.sources.schemas import CUSTOMER_ZIP, GEOLOCATION_ZIP, SCHEMAS, TABLES

# Upsert keys by table. A newer record replaces the stored rows with the same key.
_KEYS = {"orders": "order_id", "customers": "customer_id"}


@dataclass(frozen=True)
class Catalog:
    """A directory with one ``LayeredTable`` per table, so a merge writes only the incoming changes."""

    spark: SparkSession
    folder: str

    def fill(self, shop: Shop, tables: Sequence[str] = TABLES) -> None:
        """Write the shop's cleaned tables to the catalog, skipping any that already exist."""

        def write_table(name: str) -> None:
            df = shop.cleaned(name)
            self._upsert(
                name,
                df.withColumn("is_delivered", lit(True)) if name == "orders" else df,
            )

        map_concurrently(
            self.spark,
            write_table,
            [name for name in tables if not self._table(name).exists()],
        )

    def shop(self) -> Shop:
        """Return the currently stored tables as a ``Shop``. Missing tables are empty."""
        tables = {
            name: self._table(name).read()
            for name in TABLES
            if self._table(name).exists()
        }
        if "orders" in tables:
            tables["orders"] = (
                tables["orders"].filter("is_delivered").drop("is_delivered")
            )
        return Shop(
            self.spark, Shop.from_frames(self.spark, **tables).raw, is_clean=True
        )

    def merge(self, exports: ExportFiles) -> None:
        """Merge new order, customer and geolocation files. Idempotent and safe to retry after an interruption.

        An order's latest record replaces its stored rows, or deletes them if it is not delivered. A customer's latest
        record becomes their only address. Geolocation rows are inserted unless an identical row exists. Records with
        no id and geolocation rows with no zip are skipped. A stored table's zip column may have any name and type.
        """

        def merge_orders() -> None:
            self._upsert("orders", get_latest_lines(exports.orders(), "order_id"))

        def merge_customers() -> None:
            incoming_df = get_latest_lines(
                exports.addresses("customers", CUSTOMER_ZIP).rows, "customer_id"
            )
            self._upsert_addresses("customers", incoming_df, CUSTOMER_ZIP)

        def merge_geolocation() -> None:
            existing_df = with_zip(self._table("geolocation").read(), GEOLOCATION_ZIP)
            existing_df = existing_df.withColumn(GEOLOCATION_ZIP, col("zip"))
            columns = [
                name
                for name in SCHEMAS["geolocation"].names
                if name in existing_df.columns
            ]
            incoming_df = exports.addresses("geolocation", GEOLOCATION_ZIP).rows.dropna(
                subset=GEOLOCATION_ZIP
            )
            incoming_df = materialize(incoming_df.select(*columns))
            self._upsert_addresses(
                "geolocation",
                incoming_df.subtract(_filter_by_row_hash(existing_df, incoming_df)),
                GEOLOCATION_ZIP,
            )

        run_concurrently(self.spark, merge_orders, merge_customers, merge_geolocation)

    def _upsert_addresses(self, name: str, df: DataFrame, default_zip_col: str) -> None:
        existing_df = self._table(name).read() if self._table(name).exists() else df
        zip_field = existing_df.schema[find_zip_column(existing_df, default_zip_col)]
        typed_df = df.withColumn(
            default_zip_col, col(default_zip_col).cast(zip_field.dataType)
        )
        self._upsert(name, typed_df.withColumnRenamed(default_zip_col, zip_field.name))

    def _upsert(self, name: str, df: DataFrame) -> None:
        self._table(name).upsert(df, _KEYS.get(name))

    def _table(self, name: str) -> LayeredTable:
        return LayeredTable(self.spark, files.child_path(self.folder, name))


def _filter_by_row_hash(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return existing rows whose hash over the incoming columns matches an incoming row.

    Only these can be duplicates, which narrows the comparison even for a zip with many rows.
    """
    row_hash = xxhash64(
        *[col(name).cast("string") for name in incoming_df.columns]
    ).alias("_digest")
    hashed_df = existing_df.select(*incoming_df.columns, row_hash)
    return join_lookup(
        hashed_df, incoming_df.select(row_hash).distinct(), "_digest", "left_semi"
    ).drop("_digest")
