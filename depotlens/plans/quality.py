"""Data quality checks to run on an export before relying on downstream analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from depotlens.functions.sizing import cluster_count
from depotlens.functions.statistics import total
from depotlens.operators.auditing import (
    profile_columns,
    join_coverage,
    find_key_conflicts,
    find_malformed_times,
)
from depotlens.operators.cleaning import DELIVERED
from depotlens.operators.demand import (
    count_lines_by_key,
    scale_by_listing_count,
    count_duplicate_listings,
)
from depotlens.operators.frames import (
    union_with_labels,
    map_concurrently,
    materialize,
    materialize_if_large,
    with_scalar_columns,
)
from depotlens.operators.geocoding import (
    aggregate_zip_areas,
    compute_customer_positions,
    positions,
    build_weighted_areas,
)
from depotlens.operators.joins import join_lookup
from depotlens.shop import Shop
from depotlens.sources.schemas import ORDER_TIMESTAMP_COLUMNS, TABLES

ID_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
}


def profile_tables(shop: Shop) -> DataFrame:
    """Return row counts, null counts and string lengths for each column of each raw table."""
    profiles = map_concurrently(
        shop.spark, lambda name: profile_columns(shop.raw(name)), TABLES
    )
    return union_with_labels("table_name", profiles)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders by exact status value and flag whether each status passes the delivered filter."""
    counts = (
        Shop.from_parquet(spark, data_dir)
        .raw("orders")
        .groupBy("order_status")
        .agg(count("*").alias("n_rows"))
    )
    flagged = counts.withColumn("kept", col("order_status").eqNullSafe(DELIVERED))
    with_total = with_scalar_columns(
        flagged, counts.agg(F.sum("n_rows").alias("total_rows"))
    )
    return with_total.withColumn("share", col("n_rows") / col("total_rows"))


def timestamp_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed timestamp string in the raw orders with its rejection reason."""
    return find_malformed_times(
        Shop.from_parquet(spark, data_dir).raw("orders"),
        "order_id",
        list(ORDER_TIMESTAMP_COLUMNS),
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that still have multiple rows after cleaning, which causes join fan-out and inflates counts."""
    shop = Shop.from_parquet(spark, data_dir)
    return union_with_labels(
        "table_name",
        {
            name: find_key_conflicts(shop.raw(name), key)
            for name, key in ID_COLUMNS.items()
        },
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched row counts and fan-out for each join in the warehouse job."""
    shop = Shop.from_parquet(spark, data_dir)
    coverage_by_join = {
        "customers_geolocation": join_coverage(shop.customers, shop.geolocation, "zip"),
        "orders_items": join_coverage(shop.orders, shop.items, "order_id"),
        "items_products": join_coverage(shop.items, shop.products, "product_id"),
        "orders_customers": join_coverage(shop.orders, shop.customers, "customer_id"),
    }
    return union_with_labels("link", coverage_by_join)


def allocation_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report of whether an allocation can run and its cluster count, without running clustering."""
    shop = Shop.from_parquet(spark, data_dir)
    zip_areas = materialize(aggregate_zip_areas(positions(shop)))
    geocoded_customers = compute_customer_positions(shop, zip_areas).select(
        "customer_id", lit(True).alias("is_located")
    )
    geocoded_customers = materialize_if_large(
        geocoded_customers, shop.census("customers")
    )
    orders = join_lookup(
        shop.orders,
        geocoded_customers,
        "customer_id",
        "left",
        census=shop.census("orders"),
    )
    line_counts = count_lines_by_key(shop, orders, "is_located")
    by_product = line_counts.groupBy("product_id", "is_located").agg(
        F.sum("n_lines").alias("n_lines")
    )
    coverage = with_scalar_columns(
        build_weighted_areas(shop, zip_areas).agg(total("n_points").alias("n_points")),
        geocoded_customers.agg(count("*").alias("n_located_customers")),
        scale_by_listing_count(
            by_product,
            count_duplicate_listings(shop),
            "n_lines",
            shop.census("order_items"),
        ).agg(
            total("n_lines").alias("n_lines"),
            total(when(col("is_located"), col("n_lines"))).alias("n_located_lines"),
        ),
    )
    passed = (col("n_points") > 0) & (col("n_located_lines") > 0)
    return coverage.withColumns(
        {"n_clusters": cluster_count(col("n_points")), "passed": passed}
    )
