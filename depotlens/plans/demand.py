"""Demand jobs: order lines and demand by product, category and customer state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from depotlens.functions.numbers import finite_or_null
from depotlens.functions.statistics import total, weighted_mean
from depotlens.operators.demand import count_lines_by_key, order_lines
from depotlens.operators.economics import (
    GROWTH_INDICATORS,
    correlate_with_counts,
    get_dated_orders,
    with_indicators,
)
from depotlens.operators.frames import union_all
from depotlens.operators.ranking import frequent_items
from depotlens.operators.series import fill_calendar, fit_trend
from depotlens.operators.states import with_customer_state
from depotlens.shop import Shop


def delivered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of all delivered orders, with customer ID and product category."""
    return order_lines(Shop.from_parquet(spark, data_dir)).select(
        "order_id",
        "customer_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "product_category_name",
    )


def state_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer row count, item count (all order statuses) and items per customer for each state."""
    shop = Shop.from_parquet(spark, data_dir)
    all_orders = shop.raw("orders").select("order_id", "customer_id").distinct()
    order_states = (
        with_customer_state(all_orders, shop)
        .select("order_id", "customer_state")
        .distinct()
    )
    order_sizes = shop.items.groupBy("order_id").agg(count("*").alias("n_items"))
    addresses = shop.customers.select(
        "customer_state", lit(1).alias("n_addresses")
    ).dropna()
    return (
        union_all([addresses, order_states.join(order_sizes, "order_id")])
        .groupBy("customer_state")
        .agg(
            total("n_addresses").alias("total_customers"),
            total("n_items").alias("total_items"),
        )
        .withColumn(
            "items_per_customer_avg", col("total_items") / col("total_customers")
        )
    )


def product_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's monthly order line count to identify rising or falling demand."""
    lines = _get_monthly_product_lines(Shop.from_parquet(spark, data_dir))
    trends = fit_trend(
        _count_lines_per_month(lines, "product_id"), "n_lines", ["product_id"]
    )
    return trends.select(
        "product_id", "n_months", col("total").alias("n_lines"), "slope", "trend"
    )


def product_price_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean price for every month with orders, forward-filling and then backfilling gaps."""
    shop = Shop.from_parquet(spark, data_dir)
    priced_lines = _get_monthly_product_lines(shop).filter(
        finite_or_null(col("price")).isNotNull()
    )
    monthly_prices = priced_lines.groupBy("product_id", "year_month").agg(
        weighted_mean("price", "n_lines").alias("price")
    )
    return fill_calendar(
        monthly_prices, get_dated_orders(shop.with_repeats("orders")), ["product_id"]
    )


def category_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's monthly order line count with the growth indicators, using 0 for months with no sales."""
    shop = Shop.from_parquet(spark, data_dir)
    category_col = "product_category_name"
    categories = (
        shop.with_repeats("products")
        .select("product_id", category_col)
        .dropna()
        .distinct()
    )
    product_counts = _count_lines_per_month(
        _get_monthly_product_lines(shop), "product_id"
    )
    category_counts = _count_lines_per_month(
        product_counts.join(categories, "product_id"), category_col
    )
    series = fill_calendar(
        category_counts, get_dated_orders(shop.with_repeats("orders")), [category_col]
    ).withColumn(
        "n_lines", when(col("fill_kind") == "observed", col("n_lines")).otherwise(0)
    )
    joined = with_indicators(series, shop.indicators)
    return correlate_with_counts(
        joined, "n_lines", GROWTH_INDICATORS, [category_col]
    ).withColumn("r", F.round("r", 6))


def approx_top_products(
    spark: SparkSession, data_dir: str, share: float = 0.015, error: float = 0.004
) -> DataFrame:
    """Return the products that exceed approximately ``share`` of each customer state's order lines.

    ``error`` bounds the error of each estimated count, as a fraction of the state's order lines.
    """
    shop = Shop.from_parquet(spark, data_dir)
    lines = count_lines_by_key(
        shop, with_customer_state(shop.orders, shop), "customer_state"
    )
    return frequent_items(
        lines, "customer_state", "product_id", "n_lines", share=share, error=error
    ).select(
        "customer_state",
        "product_id",
        col("estimate").alias("est_lines"),
        col("group_weight").alias("state_lines"),
    )


def _get_monthly_product_lines(shop: Shop) -> DataFrame:
    return count_lines_by_key(shop, get_dated_orders(shop.orders), "year_month").filter(
        col("product_id").isNotNull()
    )


def _count_lines_per_month(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key, "year_month").agg(F.sum("n_lines").alias("n_lines"))
