"""Product demand, computed from the items of delivered orders.

A *line* is an item joined to a delivered row of its order. Where only line counts are needed, rows with the
same order ID are pre-aggregated to avoid fan-out in the join with the items.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from depotlens.operators.cohorts import Cohorts
from depotlens.operators.frames import (
    fits_in_broadcast,
    materialize,
    materialize_if_large,
)
from depotlens.operators.joins import find_hot_keys, join_lookup, join_salted
from depotlens.operators.ranking import top_n_per_group
from depotlens.shop import Shop

# Name prefix for a pool: a synthetic cohort that represents all rows of a hot order ID.
_POOL = "order "


def order_lines(shop: Shop) -> DataFrame:
    """Return order lines with their category: one row per matching catalog row, or a single row if unmatched."""
    categories = shop.products.select("product_id", "product_category_name")
    return join_salted(
        shop.orders,
        join_lookup(
            shop.items,
            categories,
            "product_id",
            "left",
            census=shop.census("order_items"),
        ),
        "order_id",
        left_hot=find_hot_keys(shop.census("orders"), "order_id"),
        right_hot=find_hot_keys(shop.census("order_items"), "order_id"),
    )


def count_lines_by_key(shop: Shop, orders: DataFrame, key: str) -> DataFrame:
    """Join the shop's items to ``n_lines``, the order row count per ``order_id`` and ``key``."""
    order_counts = orders.groupBy("order_id", key).agg(count("*").alias("n_lines"))
    return join_lookup(
        shop.items, order_counts, "order_id", census=shop.census("order_items")
    )


def get_buyer_ids(shop: Shop) -> DataFrame:
    """Return the distinct ``customer_id`` values of delivered orders with at least one item."""
    orders = shop.with_repeats("orders").select("order_id", "customer_id").dropna()
    if find_hot_keys(shop.census("orders"), "order_id").keys() - {None}:
        # Deduplicate first: identical rows of a hot order get the same salt, so salting cannot spread them.
        orders = orders.distinct()
    item_order_ids = shop.with_repeats("order_items").select("order_id").distinct()
    orders_with_items = join_lookup(
        orders, item_order_ids, "order_id", "left_semi", census=shop.census("orders")
    )
    return orders_with_items.select("customer_id").distinct()


@dataclass(frozen=True)
class DemandRoutes:
    """The order-to-cohort and cohort-to-cluster mappings used to attribute items to clusters."""

    orders: DataFrame
    """The delivered row count, ``n_versions``, per ``order_id`` and ``cohort``."""
    reach: DataFrame
    """The contribution of one item, ``lines_each`` and ``weight_each``, per ``cohort`` and cluster."""

    def pooled(self, shop: Shop, cluster_col: str) -> "DemandRoutes":
        """Collapse each hot order ID into one cohort to avoid a many-to-many join between its rows and items."""
        orders, pools = _pool_hot_orders(shop, self.orders)
        return DemandRoutes(orders, _add_pool_weights(self.reach, pools, cluster_col))


class Purchases:
    """A shop's purchases, aggregated by cohort.

    These do not depend on clusters, so they can be computed during cluster fitting and reused across clusterings.
    """

    def __init__(self, shop: Shop):
        self._shop = shop
        self._bought: DataFrame | None = None
        self._pools: DataFrame | None = None
        self._buying: DataFrame | None = None

    @cached_property
    def cohorts(self) -> Cohorts:
        """The shop's customer cohorts."""
        return Cohorts(self._shop)

    def count_items(self) -> None:
        """Join orders to items and materialize item counts by cohort and product, if not already done."""
        if self._bought is None:
            orders, pools = _pool_hot_orders(
                self._shop, _count_order_versions_by_cohort(self.cohorts)
            )
            self._pools = None if pools is None else materialize(pools)
            self._bought = materialize(
                _bought(self._shop, orders, count_duplicate_listings(self._shop)),
                compact=True,
            )

    def find_buyers(self) -> None:
        """Materialize ``buying_cohorts``, if not already done. This is cheaper than ``count_items``."""
        if self._buying is None:
            self._buying = materialize(self.buying_cohorts(), compact=True)

    def buying_cohorts(self) -> DataFrame:
        """Return each ``cohort`` with an order line. Skips the orders scan after ``find_buyers`` or ``count_items``."""
        if self._buying is not None:
            return self._buying
        if self._bought is None:
            return (
                self.cohorts.label(get_buyer_ids(self._shop))
                .select("cohort")
                .distinct()
            )
        cohort_ids = self._bought.select("cohort")
        if self._pools is None:
            return cohort_ids.distinct()
        is_pool = col("cohort").startswith(_POOL)
        # Safe to broadcast: there are at most MOST_HOT_KEYS pools.
        pool_ids = broadcast(cohort_ids.filter(is_pool).distinct().toDF("pool"))
        return (
            cohort_ids.filter(~is_pool)
            .union(self._pools.join(pool_ids, "pool").select("cohort"))
            .distinct()
        )

    def demand(self, members: DataFrame, cluster_col: str) -> DataFrame:
        """Compute the same result as ``aggregate_product_demand`` from the materialized item counts."""
        self.count_items()
        cohort_weights = _add_pool_weights(
            _build_cohort_weights(members, cluster_col), self._pools, cluster_col
        )
        return _aggregate_by_cluster(
            join_lookup(self._bought, cohort_weights, "cohort"), cluster_col
        )


def build_demand_routes(
    cohorts: Cohorts, members: DataFrame, cluster_col: str
) -> DemandRoutes:
    """Build routes from the ``Cohorts.positions`` in ``members``, weighting each line by its customer's point count."""
    return DemandRoutes(
        _count_order_versions_by_cohort(cohorts),
        _build_cohort_weights(members, cluster_col),
    ).pooled(cohorts.shop, cluster_col)


def count_duplicate_listings(shop: Shop) -> DataFrame:
    """Return ``n_listings`` for each product that appears more than once in the catalog."""
    products = shop.products.filter(col("product_id").isNotNull())
    duplicates = (
        products.groupBy("product_id")
        .agg(count("*").alias("n_listings"))
        .filter(col("n_listings") > 1)
    )
    return materialize_if_large(duplicates, shop.census("products"))


def scale_by_listing_count(
    demand: DataFrame,
    listings: DataFrame,
    value_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Multiply ``value_col`` by each product's catalog row count, defaulting to 1 if it is not in ``listings``."""
    joined = join_lookup(demand, listings, "product_id", "left", census=source)
    return joined.withColumn(
        value_col, col(value_col) * coalesce("n_listings", lit(1))
    ).select(*demand.columns)


def aggregate_product_demand(
    cohorts: Cohorts, members: DataFrame, cluster_col: str
) -> DataFrame:
    """Aggregate ``n_lines`` and their ``weight`` in customer points by cluster and ``product_id``, including null."""
    shop = cohorts.shop
    return aggregate_demand_by_route(
        shop,
        build_demand_routes(cohorts, members, cluster_col),
        cluster_col,
        count_duplicate_listings(shop),
    )


def aggregate_demand_by_route(
    shop: Shop,
    routes: DemandRoutes,
    cluster_col: str,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Aggregate product demand using the given routes. Without ``listings``, duplicate catalog rows are ignored."""
    item_counts = _bought(shop, routes.orders, listings)
    if fits_in_broadcast(shop.census("order_items")):
        return _aggregate_by_cluster(
            item_counts.join(routes.reach, "cohort"), cluster_col
        )
    # No stored table shows which cohorts are skewed, so materialize the counts for hot key detection.
    return _aggregate_by_cluster(
        join_lookup(materialize(item_counts), routes.reach, "cohort"), cluster_col
    )


def rank_top_products(demand: DataFrame, cluster_col: str, n: int) -> DataFrame:
    """Return each cluster's top ``n`` products by ``weight``, with their ``product_rank``."""
    ranked = top_n_per_group(demand, cluster_col, "product_id", "weight", n)
    return ranked.select(
        cluster_col, col("rank").alias("product_rank"), "product_id", "weight"
    )


def build_stock_lists(demand: DataFrame, cluster_col: str, n: int) -> DataFrame:
    """Collect each cluster's top ``n`` products into a ``top_items`` array, ordered by descending weight."""
    in_rank_order = sort_array(collect_list(struct("product_rank", "product_id")))
    return (
        rank_top_products(demand, cluster_col, n)
        .groupBy(cluster_col)
        .agg(in_rank_order.product_id.alias("top_items"))
    )


def _count_order_versions_by_cohort(cohorts: Cohorts) -> DataFrame:
    orders = cohorts.shop.orders.filter(col("order_id").isNotNull())
    if _find_hot_order_ids(cohorts.shop):
        labelled = cohorts.label(orders)
    else:
        # Repartition by order_id so this aggregation and the join with the items share one shuffle.
        labelled = cohorts.label(orders.select("order_id", "customer_id")).repartition(
            "order_id"
        )
    return labelled.groupBy("order_id", "cohort").agg(count("*").alias("n_versions"))


def _find_hot_order_ids(shop: Shop) -> list:
    hot_keys = find_hot_keys(shop.census("orders"), "order_id", even_if_small=True)
    return [order_id for order_id in hot_keys if order_id is not None]


def _build_cohort_weights(members: DataFrame, cluster_col: str) -> DataFrame:
    return members.select(
        "cohort",
        cluster_col,
        lit(1).alias("lines_each"),
        col("n_points").alias("weight_each"),
    )


def _pool_hot_orders(
    shop: Shop, orders: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the orders with one row per hot ID, and the pool-to-cohort mapping (None if there are no hot IDs)."""
    hot_ids = _find_hot_order_ids(shop)
    if not hot_ids:
        return orders, None
    is_hot = col("order_id").isin(hot_ids)
    pool = concat(lit(_POOL), "order_id")
    collapsed = (
        orders.filter(is_hot)
        .select("order_id", pool.alias("cohort"), lit(1).alias("n_versions"))
        .distinct()
    )
    pools = orders.filter(is_hot).select(pool.alias("pool"), "cohort", "n_versions")
    return orders.filter(~is_hot).unionByName(collapsed), pools


def _add_pool_weights(
    cohort_weights: DataFrame, pools: DataFrame | None, cluster_col: str
) -> DataFrame:
    if pools is None:
        return cohort_weights
    aggregates = F.sum("n_versions").alias("lines_each"), expr(
        "sum(n_versions * weight_each)"
    ).alias("weight_each")
    pool_weights = (
        pools.join(cohort_weights, "cohort")
        .groupBy("pool", cluster_col)
        .agg(*aggregates)
    )
    return cohort_weights.unionByName(pool_weights.withColumnRenamed("pool", "cohort"))


def _bought(shop: Shop, orders: DataFrame, listings: DataFrame | None) -> DataFrame:
    source = shop.census("order_items")
    lines = join_lookup(shop.items, orders, "order_id", census=source)
    item_counts = lines.groupBy("cohort", "product_id").agg(
        F.sum("n_versions").alias("n_items")
    )
    return (
        item_counts
        if listings is None
        else scale_by_listing_count(item_counts, listings, "n_items", source)
    )


def _aggregate_by_cluster(weighted_items: DataFrame, cluster_col: str) -> DataFrame:
    return weighted_items.groupBy(cluster_col, "product_id").agg(
        F.sum(col("n_items") * col("lines_each")).alias("n_lines"),
        F.sum(col("n_items") * col("weight_each")).alias("weight"),
    )
