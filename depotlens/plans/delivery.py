"""Delivery time reports: national, by customer state and by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from depotlens.operators.cleaning import with_purchase_month
from depotlens.operators.delivery import (
    QUARTILES,
    SPEEDS,
    days_histogram,
    days_quartiles,
    delivery_summary,
    mean_days,
    speed_distribution,
    speed_share,
    summarize_days_by_group,
    with_delivery_days,
    with_delivery_speed,
)
from depotlens.operators.frames import materialize_summary, with_scalar_columns
from depotlens.operators.states import build_delivery_histograms, with_customer_state
from depotlens.shop import Shop


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean and quartiles of delivery days and the shares of fast, medium and slow orders."""
    return delivery_summary(
        days_histogram(with_delivery_days(Shop.from_parquet(spark, data_dir).orders))
    )


def order_delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's delivery days, labelled fast, medium or slow using the overall quartiles."""
    orders = with_delivery_days(Shop.from_parquet(spark, data_dir).orders)
    return with_delivery_speed(
        orders.select("order_id", "customer_id", "delivery_days"),
        days_histogram(orders),
    )


def delivery_state_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return mean and median delivery days per customer state, along with the national speed shares.

    If ``strict`` is set, invalid timestamps raise an error.
    """
    by_state, national = build_delivery_histograms(
        Shop.from_parquet(spark, data_dir), strict=strict
    )
    shares = with_delivery_speed(national, national).agg(*map(speed_share, SPEEDS))
    return with_scalar_columns(
        summarize_days_by_group(by_state, "customer_state"), shares
    )


def delivery_speed_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of fast, medium and slow deliveries per customer state, using national thresholds."""
    by_state, national = build_delivery_histograms(Shop.from_parquet(spark, data_dir))
    return speed_distribution(by_state, "customer_state", national)


def monthly_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and quartiles of delivery days and the share of slow orders per purchase month.

    The slow threshold is computed across all months.
    """
    orders = with_purchase_month(
        with_delivery_days(Shop.from_parquet(spark, data_dir).orders)
    )
    histogram = materialize_summary(days_histogram(orders, "year_month"))
    return (
        with_delivery_speed(histogram, histogram)
        .groupBy("year_month")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            mean_days().alias("avg_delivery_days"),
            *days_quartiles(),
            speed_share("slow"),
        )
    )


def approx_delivery_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate delivery day quartiles per customer state with a fixed-size sketch, to within ``rank_error``."""
    shop = Shop.from_parquet(spark, data_dir)
    sketch = percentile_approx(
        col("delivery_days").cast("double"),
        list(QUARTILES.values()),
        round(1 / rank_error),
    )
    quartiles = [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]
    orders = with_customer_state(with_delivery_days(shop.orders), shop)
    return orders.groupBy("customer_state").agg(
        count("*").alias("n_orders"), *quartiles
    )
