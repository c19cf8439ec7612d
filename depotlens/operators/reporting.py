"""Summary metrics and the nested result document for a run."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_divide,
    when,
)

from depotlens.operators.allocation import (
    CLUSTERING_METHOD,
    Allocation,
    customers_per_warehouse,
)
from depotlens.operators.cleaning import with_purchase_month
from depotlens.operators.delivery import (
    QUARTILES,
    SPEEDS,
    days_histogram,
    delivery_days,
    delivery_summary,
)
from depotlens.operators.economics import (
    GROWTH_INDICATORS,
    OrderTrend,
    fit_order_trend,
    with_growth_projection,
)
from depotlens.operators.frames import materialize_summary, with_scalar_columns
from depotlens.shop import Shop

SPLIT_NOTE = "One of several sites that share a dense cluster"
UNSPLIT_NOTE = "The only site of its cluster"


@dataclass(frozen=True)
class Metrics:
    """Run metrics computed before warehouse allocation."""

    timestamp: str
    """The time of the run in UTC, as ISO 8601 without an offset."""
    totals: DataFrame
    delivery: DataFrame
    economy: OrderTrend

    def headline(self) -> DataFrame:
        """Return the totals, delivery statistics, indicator correlations and order trend as a single row."""
        return with_scalar_columns(
            self.totals,
            self.delivery.drop("n_orders"),
            self.economy.correlations,
            self.economy.trend,
        )


def compute_shop_totals(shop: Shop, addresses: DataFrame | None = None) -> DataFrame:
    """Return one row with the cleaned customer and item row counts, regardless of delivery status.

    Also includes the average items per customer, rounded half-even to 2 decimal places.
    If the shop's ``addresses`` are provided, only customer rows with a null zip still need cleaning.
    """
    zips = shop.customers.select("zip")
    if addresses is not None:
        zips = addresses.select("zip").union(zips.filter(col("zip").isNull()))
    customer_totals = zips.agg(count("*").alias("total_customers"))
    totals = with_scalar_columns(
        customer_totals, shop.items.agg(count("*").alias("total_items"))
    )
    return totals.withColumn(
        "items_per_customer_avg",
        bround(try_divide("total_items", "total_customers"), 2),
    )


def measure(shop: Shop, run_time: datetime | None = None) -> Metrics:
    """Compute a shop's metrics in a single pass over its orders. A naive ``run_time`` is treated as UTC."""
    run_time = run_time or datetime.now(timezone.utc)
    if run_time.tzinfo:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    orders = with_purchase_month(shop.orders).withColumn(
        "delivery_days", delivery_days(shop.orders)
    )
    histogram = materialize_summary(days_histogram(orders, "year_month"))
    monthly_orders = (
        histogram.dropna(subset="year_month")
        .groupBy("year_month")
        .agg(F.sum("n_orders").alias("orders_count"))
    )
    return Metrics(
        timestamp=run_time.isoformat(),
        totals=compute_shop_totals(shop),
        delivery=delivery_summary(histogram.dropna(subset="delivery_days")),
        economy=fit_order_trend(monthly_orders, shop.indicators),
    )


def build_result_document(metrics: Metrics, allocation: Allocation) -> DataFrame:
    """Build the run result as one nested row. Array sizes are bounded by the number of months and clusters."""
    warehouses = with_growth_projection(
        allocation.warehouses, metrics.economy.correlations
    )
    return with_scalar_columns(metrics.headline(), allocation.sizes).select(
        lit(metrics.timestamp).alias("timestamp"),
        struct(
            *metrics.totals.columns, "total_warehouses", customers_per_warehouse()
        ).alias("metrics"),
        struct(
            _build_map_column({name: f"r_{name}" for name in GROWTH_INDICATORS}).alias(
                "national_correlations"
            ),
            _collect_sorted_records(
                metrics.economy.months, ["year_month"], ["*"]
            ).alias("monthly_orders_joined"),
            struct("slope", "trend").alias("trend_estimate"),
        ).alias("economic_analysis"),
        struct(
            col("avg_delivery_days").alias("avg_current_delivery_days"),
            _build_map_column({speed: f"{speed}_share" for speed in SPEEDS}).alias(
                "speed_distribution"
            ),
            struct(*QUARTILES).alias("percentiles"),
        ).alias("delivery_stats"),
        _warehouse_list(warehouses).alias("warehouses"),
        _collect_sorted_records(allocation.log, ["cluster_id"], ["*"]).alias(
            "cluster_logs"
        ),
        struct(
            lit(CLUSTERING_METHOD).alias("clustering_method"),
            lit(allocation.n_clusters).alias("n_clusters"),
        ).alias("notes"),
    )


def _warehouse_list(warehouses: DataFrame) -> Column:
    fields = [
        "warehouse_id",
        "latitude",
        "longitude",
        "customer_count",
        "density_ratio",
        "warehouse_size",
        col("improvement_pct").alias("estimated_delivery_improvement_pct"),
        "top_items",
        when(col("is_split"), SPLIT_NOTE).otherwise(UNSPLIT_NOTE).alias("note"),
        col("customers_1y").alias("estimated_customer_growth_1y"),
        col("customers_2y").alias("estimated_customer_growth_2y"),
    ]
    return _collect_sorted_records(warehouses, ["cluster_id", "sub_cluster"], fields)


def _build_map_column(columns: dict[str, str]) -> Column:
    return map_from_arrays(lit(list(columns)), array(*columns.values()))


def _collect_sorted_records(
    df: DataFrame, sort_keys: list[str], fields: list[Column | str]
) -> Column:
    entries = df.select(
        struct(*sort_keys, struct(*fields).alias("record")).alias("entry")
    )
    return entries.agg(
        sort_array(collect_list("entry")).record.alias("records")
    ).scalar()
