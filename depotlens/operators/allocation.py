"""Warehouse allocation: propose one site per cluster with demand, or several for a dense cluster."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    row_number,
    when,
)
from pyspark.sql.types import IntegralType

from depotlens.errors import CoverageError
from depotlens.functions.sizing import DEFAULT_POLICY, SIZES, SitePolicy
from depotlens.operators.clusters import Clusters, customer_share
from depotlens.operators.demand import Purchases, build_stock_lists
from depotlens.operators.frames import (
    run_concurrently,
    materialize,
    materialize_summary,
    union_all,
)
from depotlens.operators.geocoding import build_weighted_points
from depotlens.operators.joins import join_lookup
from depotlens.operators.kmeans import (
    DEFAULT_SETTINGS,
    KMeansSettings,
    choose_cluster_count,
    fit_centres,
)
from depotlens.operators.nearest import with_nearest_site
from depotlens.operators.point_tiles import PointTiles
from depotlens.operators.splitting import (
    split_dense_clusters,
    aggregate_sub_cluster_areas,
    describe_sub_clusters_from_areas,
)
from depotlens.shop import Shop
from depotlens.sources.results import deliver

CLUSTERING_METHOD = "KMeans"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Allocation:
    """The warehouse plan for one set of clusters. Its outputs are computed lazily and are mutually consistent."""

    clusters: Clusters
    n_clusters: int | None = None
    """The number of clusters requested from k-means, or None for predefined clusters."""
    settings: KMeansSettings = DEFAULT_SETTINGS

    @cached_property
    def warehouses(self) -> DataFrame:
        """The ``sites`` with ``top_items``, the products to stock first. Sub-clusters share their parent's list."""
        return self._stocked(lambda: self.sites).withColumn(
            "is_split", col("sub_cluster").isNotNull()
        )

    @property
    def unsplit_warehouses(self) -> DataFrame:
        """The ``unsplit_sites`` with their ``top_items``."""
        return self._stocked(lambda: self.unsplit_sites)

    @cached_property
    def sites(self) -> DataFrame:
        """Site locations and sizes. Each is at its cluster's untrimmed centroid or, if split, its sub-cluster's."""
        key = self.clusters.key
        active = self.clusters.active
        sub_clusters = describe_sub_clusters_from_areas(
            self.clusters, self._divided_areas
        ).join(active.select(key, "located_customers"), key)
        sites = active.filter("NOT needs_split").unionByName(
            sub_clusters, allowMissingColumns=True
        )
        return materialize_summary(
            sites.select(
                key, "sub_cluster", self._warehouse_id(), *self._site_columns()
            )
        )

    @property
    def unsplit_sites(self) -> DataFrame:
        """The sites without cluster splitting. ``needs_split`` flags clusters that need more than one site."""
        return self.clusters.active.select(
            self.clusters.key, *self._site_columns(), "needs_split"
        )

    @cached_property
    def divided_points(self) -> DataFrame:
        """The inlier points of the dense clusters, labelled with their ``sub_cluster``."""
        return split_dense_clusters(
            self.clusters, self.clusters.active.filter("needs_split"), self.settings
        )

    @property
    def sizes(self) -> DataFrame:
        """One row with the number of sites in each size tier."""
        return count_warehouses_by_size(self.sites)

    @property
    def log(self) -> DataFrame:
        """One audit record per cluster with demand: centroid, outlier count, customer count and split decision."""
        clusters, key = self.clusters, self.clusters.key
        outliers = clusters.zip_parts.groupBy(key).agg(
            F.sum("n_outliers").alias("outliers_removed")
        )
        return clusters.active.join(outliers, key).select(
            key,
            "n_points",
            col("latitude").alias("lat_mean"),
            col("longitude").alias("lon_mean"),
            "outliers_removed",
            col("customer_count").alias("total_customers"),
            _density_ratio(),
            when(col("needs_split"), clusters.policy.split_into)
            .otherwise(0)
            .alias("subclusters"),
        )

    @property
    def catchments(self) -> DataFrame:
        """The ``n_points`` served per ``warehouse_id`` and ``zip``, with an ``is_primary`` flag.

        A site serves the inliers of its own cluster or sub-cluster. Outliers and points in clusters without a site are
        assigned to the nearest site. A zip's primary site serves the most points there, with ties broken by lowest ID.
        """
        clusters, key = self.clusters, self.clusters.key
        split_flags = clusters.active.select(key, "needs_split")
        points = join_lookup(
            clusters.marked_points, split_flags, key, "left", census=clusters.points
        )
        inliers = clusters.zip_parts.filter("is_kept").select(
            key, "zip", col("n_kept").alias("n_points")
        )
        unsplit_areas = join_lookup(
            inliers, split_flags.filter("NOT needs_split"), key, census=clusters.points
        )
        assigned = union_all([unsplit_areas, self._divided_areas])
        reassigned = with_nearest_site(
            points.filter("is_outlier OR needs_split IS NULL"),
            self.sites,
            "warehouse_id",
        )
        served = union_all(
            [assigned.select(self._warehouse_id(), "zip", "n_points"), reassigned]
        )
        areas = served.groupBy("warehouse_id", "zip").agg(
            F.sum("n_points").alias("n_points")
        )
        rank = row_number().over(
            Window.partitionBy("zip").orderBy(desc("n_points"), "warehouse_id")
        )
        return areas.withColumn("is_primary", rank == 1)

    def report(self, output_dir: str | None = None) -> None:
        """Write ``cluster_log`` and ``sizes`` to the output directory and log them at INFO level."""
        sizes, log = deliver(
            output_dir, "allocation", sizes=self.sizes, cluster_log=self.log
        )
        if logger.isEnabledFor(logging.INFO):
            for entry in log.toLocalIterator():
                logger.info("cluster audit: %s", entry.asDict())
            sizes = sizes.first()
            logger.info(
                "proposed %d small, %d medium and %d large sites",
                sizes.n_small,
                sizes.n_medium,
                sizes.n_large,
            )

    @cached_property
    def _divided_areas(self) -> DataFrame:
        return aggregate_sub_cluster_areas(self.clusters, self.divided_points)

    def _stocked(self, build_sites: Callable[[], DataFrame]) -> DataFrame:
        clusters = self.clusters
        key = self.clusters.key
        spark = self.clusters.shop.spark
        run_concurrently(
            spark, clusters.purchases.count_items, lambda: clusters.zip_parts
        )
        members = clusters.members

        def compute_stock_lists() -> DataFrame:
            demand = clusters.purchases.demand(members, key)
            return materialize_summary(
                build_stock_lists(demand, key, clusters.policy.n_top_products)
            )

        sites, stock_lists = run_concurrently(spark, build_sites, compute_stock_lists)
        return sites.join(stock_lists, key, "left").withColumn(
            "top_items", coalesce("top_items", array())
        )

    def _site_columns(self) -> list[Column | str]:
        policy = self.clusters.policy
        return [
            "latitude",
            "longitude",
            "customer_count",
            _density_ratio(),
            policy.size(customer_share()).alias("warehouse_size"),
            policy.delivery_gain_pct(
                col("customer_count"), col("located_customers")
            ).alias("improvement_pct"),
        ]

    def _warehouse_id(self) -> Column:
        """Build the ID, e.g. '7_0' for a sub-cluster of cluster 7. Unsplit clusters use their name or 1-based index."""
        key = self.clusters.key
        cluster = col(key)
        sub_cluster = col("sub_cluster")
        unsplit_id = (
            cluster + 1
            if isinstance(self.clusters.points.schema[key].dataType, IntegralType)
            else cluster
        )
        id_col = when(sub_cluster.isNull(), unsplit_id.cast("string")).otherwise(
            concat_ws("_", cluster, sub_cluster)
        )
        return id_col.alias("warehouse_id")


def allocate(
    shop: Shop,
    n_clusters: int | None = None,
    policy: SitePolicy = DEFAULT_POLICY,
    settings: KMeansSettings = DEFAULT_SETTINGS,
    *,
    prepare_stock: bool = True,
) -> Allocation:
    """Cluster all customer points with k-means, choosing the number of clusters automatically unless one is given.

    Purchased items are counted concurrently with the fit. Callers that do not need the stock lists in ``warehouses``
    can skip that work with ``prepare_stock=False``, which only identifies the buyers during the fit. The results are
    the same either way.

    Raises ``CoverageError`` if no customer has coordinates or no delivered order line has a cluster.
    """
    points = materialize(build_weighted_points(shop).drop("region"))
    tiles = PointTiles.of(points, census=points)
    k = choose_cluster_count(tiles, n_clusters)
    purchases = Purchases(shop)

    def fit_clusters() -> Clusters:
        labelled = with_nearest_site(
            points, fit_centres(tiles, k, settings), "cluster_id"
        )
        return Clusters(shop, labelled, "cluster_id", policy, purchases)

    clusters, _ = run_concurrently(
        shop.spark,
        fit_clusters,
        purchases.count_items if prepare_stock else purchases.find_buyers,
    )
    if clusters.active.isEmpty():
        raise CoverageError(
            "no delivered order line belongs to a customer with coordinates"
        )
    return Allocation(clusters, k, settings)


def count_warehouses_by_size(sites: DataFrame) -> DataFrame:
    """Return one row with ``n_large``, ``n_medium``, ``n_small`` and ``total_warehouses``."""
    tier_counts = [
        count_if(col("warehouse_size") == size).alias(f"n_{size}") for size in SIZES
    ]
    return sites.agg(*tier_counts, count("*").alias("total_warehouses"))


def customers_per_warehouse() -> Column:
    """Integer-divide ``total_customers`` by ``total_warehouses``, returning null if there are no warehouses."""
    return expr("total_customers div nullif(total_warehouses, 0)").alias(
        "avg_customers_per_warehouse"
    )


def _density_ratio() -> Column:
    return bround(customer_share(), 4).alias("density_ratio")
