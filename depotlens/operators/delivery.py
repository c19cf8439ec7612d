"""Delivery time metrics.

Delivery days are integers, so any number of orders aggregates to a small histogram that yields exact means and
quartiles. A histogram has ``delivery_days``, ``n_orders`` and any grouping columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, percentile, when

from depotlens.functions.statistics import total, weighted_mean, weighted_share
from depotlens.functions.times import elapsed_days
from depotlens.operators.cleaning import as_timestamp
from depotlens.operators.frames import with_computed, with_scalar_columns

DELIVERY_TIMES = ("order_purchase_timestamp", "order_delivered_customer_date")
SPEEDS = ("fast", "medium", "slow")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def delivery_days(orders: DataFrame) -> Column:
    """Return whole days from purchase to delivery (may be negative), or null if either time is missing or malformed."""
    return elapsed_days(*[as_timestamp(orders, name) for name in DELIVERY_TIMES])


def with_delivery_days(orders: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``delivery_days`` and drop orders where it is null. If ``strict``, a malformed timestamp fails the job."""
    if strict:
        orders = with_computed(
            orders,
            {name: as_timestamp(orders, name, strict=True) for name in DELIVERY_TIMES},
        )
    return with_computed(orders, {"delivery_days": delivery_days(orders)}).dropna(
        subset="delivery_days"
    )


def days_histogram(orders: DataFrame, *keys: str) -> DataFrame:
    """Count orders by ``keys`` and ``delivery_days``."""
    return orders.groupBy(*keys, "delivery_days").agg(count("*").alias("n_orders"))


def mean_days() -> Column:
    """Return an aggregate expression for the mean delivery days of a histogram."""
    return weighted_mean("delivery_days", "n_orders")


def days_quantile(q: float) -> Column:
    """Return an aggregate expression for an exact, linearly interpolated quantile of a histogram's delivery days."""
    return percentile("delivery_days", q, col("n_orders"))


def days_quartiles() -> list[Column]:
    """Return aggregate expressions for a histogram's ``p25``, ``p50`` and ``p75``."""
    return [days_quantile(q).alias(name) for name, q in QUARTILES.items()]


def speed_share(speed: str) -> Column:
    """Return an aggregate expression for the fraction of a histogram's orders with the given ``delivery_speed``."""
    return weighted_share(col("delivery_speed") == speed, "n_orders").alias(
        f"{speed}_share"
    )


def with_delivery_speed(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``delivery_speed``: fast up to the baseline histogram's p25, medium up to its p75, otherwise slow."""
    days = col("delivery_days")
    limits = baseline.agg(
        days_quantile(0.25).alias("_fast_limit"),
        days_quantile(0.75).alias("_medium_limit"),
    )
    speed = when(days <= col("_fast_limit"), "fast").when(
        days <= col("_medium_limit"), "medium"
    )
    return (
        with_scalar_columns(df, limits)
        .withColumn("delivery_speed", speed.otherwise("slow"))
        .drop(*limits.columns)
    )


def delivery_summary(histogram: DataFrame) -> DataFrame:
    """Return one row with the order count, mean days (3 decimal places), quartiles and share of each speed."""
    return with_delivery_speed(histogram, histogram).agg(
        total("n_orders").alias("n_orders"),
        bround(mean_days(), 3).alias("avg_delivery_days"),
        *days_quartiles(),
        *map(speed_share, SPEEDS),
    )


def summarize_days_by_group(histogram: DataFrame, key: str) -> DataFrame:
    """Return the order count and the mean and median delivery days for each group in a histogram."""
    return histogram.groupBy(key).agg(
        F.sum("n_orders").alias("n_orders"),
        mean_days().alias("mean_days"),
        days_quantile(0.5).alias("median_days"),
    )


def speed_distribution(
    histogram: DataFrame, key: str, baseline: DataFrame
) -> DataFrame:
    """Return the order count and share for each group and speed. Speeds with no orders get a row with 0."""
    counts = [
        total(when(col("delivery_speed") == speed, col("n_orders"))).alias(speed)
        for speed in SPEEDS
    ]
    return (
        with_delivery_speed(histogram, baseline)
        .groupBy(key)
        .agg(F.sum("n_orders").alias("group_orders"), *counts)
        .unpivot([key, "group_orders"], list(SPEEDS), "delivery_speed", "n_orders")
        .select(
            key,
            "delivery_speed",
            "n_orders",
            (col("n_orders") / col("group_orders")).alias("share"),
        )
    )
