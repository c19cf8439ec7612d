"""Streaming jobs over orders and order items. ``shop`` provides the static tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depotlens.functions.sizing import DEFAULT_POLICY
from depotlens.operators.cleaning import delivered_orders, deduplicate_rows
from depotlens.operators.cohorts import Cohorts
from depotlens.operators.delivery import (
    days_histogram,
    summarize_days_by_group,
    with_delivery_days,
)
from depotlens.operators.demand import (
    build_demand_routes,
    scale_by_listing_count,
    count_duplicate_listings,
    rank_top_products,
)
from depotlens.operators.economics import (
    GROWTH_INDICATORS,
    count_by_month,
    get_dated_orders,
    with_indicators,
)
from depotlens.operators.frames import run_concurrently, materialize, union_all
from depotlens.operators.geocoding import aggregate_region_areas
from depotlens.operators.joins import StaticLookup
from depotlens.operators.states import get_customer_states
from depotlens.shop import Shop
from depotlens.streaming.joins import join_streams
from depotlens.streaming.relay import Job
from depotlens.streaming.runtime import Destination

HISTOGRAM_COLUMNS = "customer_state string, delivery_days bigint, n_orders bigint"
WEIGHT_DELTA_COLUMNS = "region string, product_id string, weight bigint"
RANKING_COLUMNS = "region string, product_rank int, product_id string, weight bigint"


def keep_clean_orders(orders: DataFrame, destination: Destination) -> StreamingQuery:
    """Append deduplicated delivered orders to the table exactly once."""
    return destination.append(delivered_orders(orders))


def keep_monthly_orders(
    orders: DataFrame, shop: Shop, destination: Destination
) -> StreamingQuery:
    """Maintain monthly order counts and growth indicators in a table partitioned by ``year``."""
    months = with_indicators(
        count_by_month(get_dated_orders(delivered_orders(orders))), shop.indicators
    )
    monthly_orders = months.select("year_month", "orders_count", *GROWTH_INDICATORS)
    year = substring("year_month", 1, 4).cast("int")
    return destination.upsert(
        monthly_orders.withColumn("year", year), "year_month", "year"
    )


def keep_delivery_by_state(
    orders: DataFrame, shop: Shop, destination: Destination
) -> StreamingQuery:
    """Maintain the exact mean and median delivery days per customer state, using a running histogram.

    Each batch is pre-aggregated by customer before the customer join, which reduces a hot key to a few rows.
    """
    state_lookup = StaticLookup(get_customer_states(shop), "customer_id")

    def merge_counts(histogram: DataFrame, batch: DataFrame) -> DataFrame:
        batch_histogram = state_lookup.join(days_histogram(batch, "customer_id"))
        counts = union_all([histogram, batch_histogram]).groupBy(
            "customer_state", "delivery_days"
        )
        return counts.agg(F.sum("n_orders").alias("n_orders"))

    durations = with_delivery_days(delivered_orders(orders)).select(
        "customer_id", "delivery_days"
    )
    schema = StructType.fromDDL(HISTOGRAM_COLUMNS)
    return destination.fold(
        durations,
        "append",
        schema,
        merge_counts,
        lambda df: summarize_days_by_group(df, "customer_state"),
    )


def keep_order_lines(
    orders: DataFrame, items: DataFrame, destination: Destination
) -> Job:
    """Join delivered orders to their items and append each match exactly once, regardless of arrival order.

    Whenever an order id becomes hot on either side, its subsequent rows are salted across several partitions.
    """
    orders = delivered_orders(orders).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    items = deduplicate_rows(items).select(
        "order_id", "order_item_id", "product_id", "price"
    )
    return join_streams(orders, items, "order_id", destination, destination.append)


def keep_region_top_products(
    items: DataFrame,
    shop: Shop,
    destination: Destination,
    n: int = DEFAULT_POLICY.n_top_products,
) -> Job:
    """Maintain the top ``n`` products per region.

    Each batch is pre-aggregated by cohort and product before fanning out to regions, and its hot orders and cohorts
    are salted. Weights only increase, so only the previous top products and those the batch updated need reranking.
    """
    cohorts = Cohorts(shop)
    routes = build_demand_routes(
        cohorts, cohorts.positions(aggregate_region_areas(shop), "region"), "region"
    )
    cohort_lookup, region_lookup, listing_counts = run_concurrently(
        shop.spark,
        lambda: StaticLookup(routes.orders, "order_id"),
        lambda: StaticLookup(routes.reach, "cohort"),
        lambda: materialize(count_duplicate_listings(shop)),
    )

    def compute_deltas(batch: DataFrame, _: int) -> DataFrame:
        lines = cohort_lookup.join(batch, census=batch)
        aggregated = lines.groupBy("cohort", "product_id").agg(
            F.sum("n_versions").alias("n_items")
        )
        counts = materialize(aggregated, compact=True)
        weight = F.sum(col("n_items") * col("weight_each"))
        return (
            region_lookup.join(counts, census=counts)
            .groupBy("region", "product_id")
            .agg(weight.alias("weight"))
        )

    def rerank(ranking: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = union_all(
            [ranking, scale_by_listing_count(updates, listing_counts, "weight")]
        )
        latest = candidates.groupBy("region", "product_id").agg(
            F.max("weight").alias("weight")
        )
        return rank_top_products(latest, "region", n)

    def start_ranking_query(deltas: DataFrame) -> StreamingQuery:
        demand = deltas.groupBy("region", "product_id").agg(
            F.sum("weight").alias("weight")
        )
        return destination.fold(
            demand,
            "update",
            StructType.fromDDL(RANKING_COLUMNS),
            rerank,
            lambda ranking: ranking,
        )

    valid_items = deduplicate_rows(items.dropna(subset=["order_id", "product_id"]))
    return destination.in_two_steps(
        valid_items,
        compute_deltas,
        destination.relay(shop.spark, "gains", WEIGHT_DELTA_COLUMNS),
        start_ranking_query,
    )
