"""Jobs that clean tables and write them as Parquet tables or document collections.

Each job that writes overwrites ``target``. If no target is given, it writes to a new persistent directory.
"""

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators.auditing import summarize_cleaning
from depotlens.operators.cleaning import with_timestamps
from depotlens.operators.frames import union_with_labels
from depotlens.operators.geocoding import with_valid_coordinates
from depotlens.shop import Shop
from depotlens.sources.documents import DocumentStore, as_documents
from depotlens.sources.export_lines import ExportFiles
from depotlens.sources.order_table import OrderTable
from depotlens.sources.schemas import ORDER_TIMESTAMP_COLUMNS, TABLES
from depotlens.sources.scratch import new_persistent_path


def clean_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and write all seven tables, then reconcile their raw and cleaned row counts."""
    shop = Shop.from_parquet(spark, data_dir)
    cleaned_shop = shop.store_cleaned(target or new_persistent_path(spark, "cleaned"))
    summaries = {
        name: summarize_cleaning(name, shop.raw(name), cleaned_shop.cleaned(name))
        for name in TABLES
    }
    return union_with_labels("table_name", summaries)


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated geolocation rows that have valid coordinates, parsed as numbers."""
    return with_valid_coordinates(
        Shop.from_parquet(spark, data_dir).cleaned("geolocation")
    )


def clean_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write distinct delivered orders with parsed timestamps, partitioned by purchase month, and read them back."""
    return OrderTable.store(
        _load_typed_orders(spark, data_dir),
        target or new_persistent_path(spark, "orders"),
    ).read()


def upsert_order_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the delivered orders, upsert the later order exports, and read back the merged table."""
    orders = Shop.from_parquet(spark, data_dir).cleaned("orders")
    table = OrderTable.store(orders, target or new_persistent_path(spark, "orders"))
    table.merge_exports(ExportFiles.from_parquet(spark, data_dir))
    return table.read().drop("year_month")


def publish_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    output_format: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Overwrite each table's collection with one document per cleaned row, and read the documents back."""
    shop = Shop.from_parquet(spark, data_dir)
    store = DocumentStore(
        spark,
        target or new_persistent_path(spark, "collections"),
        output_format,
        options or {},
    )
    store.publish(shop.cleaned_tables())
    return union_with_labels(
        "collection", {name: store.documents(name) for name in TABLES}
    )


def export_orders_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the typed orders as documents with string timestamps and explicit nulls, and read them back."""
    orders = _load_typed_orders(spark, data_dir)
    store = DocumentStore(spark, target or new_persistent_path(spark, "collections"))
    store.publish({"orders": orders})
    return store.read("orders", as_documents(orders).schema)


def _load_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_timestamps(
        Shop.from_parquet(spark, data_dir).cleaned("orders"), ORDER_TIMESTAMP_COLUMNS
    )
