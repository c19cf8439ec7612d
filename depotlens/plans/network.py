"""Regional warehouse network jobs: opening order, shipping distance savings, peak load and plan refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, sqrt, when, zeroifnull

from depotlens.catalog import Catalog
from depotlens.errors import VersionError
from depotlens.functions.geometry import distance_to_centre, squared_distance_to
from depotlens.functions.statistics import weighted_mean, weighted_share
from depotlens.operators.allocation import Allocation
from depotlens.operators.cleaning import as_timestamp
from depotlens.operators.clusters import Clusters
from depotlens.operators.delivery import DELIVERY_TIMES
from depotlens.operators.frames import materialize, materialize_summary, with_computed
from depotlens.operators.joins import find_hot_keys, join_lookup, join_salted
from depotlens.operators.plan_changes import compare_plans
from depotlens.operators.point_tiles import PointTiles
from depotlens.operators.rollout import compute_opening_order
from depotlens.operators.routing import RegionalNetwork, compute_monthly_peaks
from depotlens.shop import Shop
from depotlens.sources import files
from depotlens.sources.export_lines import ExportFiles
from depotlens.sources.scratch import new_persistent_path
from depotlens.sources.versions import VersionedStore

PLANNING_TABLES = ("orders", "customers", "order_items", "products", "geolocation")
# Tolerance in degrees: a site counts as closer than a seller only if the difference exceeds this value.
CLOSER_BY = 1e-6


def warehouse_opening_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily rank regional sites for opening to minimize mean customer distance, reporting it after each step."""
    regions = Clusters.of_regions(Shop.from_parquet(spark, data_dir))
    sites = regions.centres.withColumnRenamed("region", "site_region")
    return compute_opening_order(
        PointTiles.of(regions.points), sites, "site_region"
    ).select(
        "site_region",
        "opening_rank",
        "latitude",
        "longitude",
        bround("mean_distance", 6).alias("mean_distance"),
    )


def shipping_distance_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean shipping distance from sellers and from each site, with the share of lines where the site is closer."""
    shop = Shop.from_parquet(spark, data_dir)
    network = RegionalNetwork(shop)
    coordinate_cols = ["latitude", "longitude", "centre_lat", "centre_lng"]
    grouped_orders = network.route(shop.orders, *coordinate_cols).groupBy(
        "order_id", "site_region", *coordinate_cols
    )
    item_counts = shop.items.groupBy("order_id", "seller_id").agg(
        count("*").alias("n_items")
    )
    shipments = join_salted(
        grouped_orders.agg(count("*").alias("n_versions")),
        join_lookup(
            item_counts,
            materialize(network.sellers),
            "seller_id",
            "left",
            census=shop.census("order_items"),
        ),
        "order_id",
        left_hot=find_hot_keys(shop.census("orders"), "order_id"),
        right_hot=find_hot_keys(shop.census("order_items"), "order_id"),
    )
    n_lines = col("n_versions") * col("n_items")
    site_distance = distance_to_centre()
    seller_distance = sqrt(squared_distance_to(col("seller_lat"), col("seller_lng")))
    return (
        shipments.withColumn("n_compared", when(seller_distance.isNotNull(), n_lines))
        .groupBy("site_region")
        .agg(
            F.sum(n_lines).alias("n_lines"),
            zeroifnull(F.sum("n_compared")).alias("n_compared"),
            bround(weighted_mean(seller_distance, "n_compared"), 6).alias(
                "seller_distance"
            ),
            bround(weighted_mean(site_distance, "n_compared"), 6).alias(
                "site_distance"
            ),
            bround(
                weighted_share(
                    seller_distance - site_distance > CLOSER_BY, "n_compared"
                ),
                6,
            ).alias("closer_share"),
        )
    )


def warehouse_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchased and peak concurrent order lines per site and month, routing each order to its nearest site."""
    shop = Shop.from_parquet(spark, data_dir)
    purchased_at, delivered_at = (
        as_timestamp(shop.orders, name) for name in DELIVERY_TIMES
    )
    valid_orders = with_computed(
        shop.orders, {"opened": purchased_at, "closed": delivered_at}
    ).filter("opened < closed")
    order_sizes = shop.items.groupBy("order_id").agg(count("*").alias("n_lines"))
    intervals = join_lookup(
        RegionalNetwork(shop).route(valid_orders),
        order_sizes,
        "order_id",
        census=shop.census("orders"),
    )
    return compute_monthly_peaks(intervals, "site_region")


def refresh_warehouse_plan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge incremental exports into the stored catalog, recompute the regional plan, and return the changes per site.

    ``target`` contains ``catalog``, initialized from the raw tables on the first run, and ``plan``, a versioned store
    of ``sites`` and ``changes``. Each run diffs against the last published plan, so an interrupted run is safe
    to retry.
    """
    target = target or new_persistent_path(spark, "warehouse-plan")
    catalog = Catalog(spark, files.child_path(target, "catalog"))
    store = VersionedStore(spark, files.child_path(target, "plan"), "parquet")

    def compute_sites() -> DataFrame:
        return materialize_summary(
            Allocation(Clusters.of_regions(catalog.shop())).unsplit_warehouses
        )

    catalog.fill(Shop.from_parquet(spark, data_dir), PLANNING_TABLES)
    try:
        previous_sites = store.read("sites")
    except VersionError:
        store.publish({"sites": (previous_sites := compute_sites())})
    catalog.merge(ExportFiles.from_parquet(spark, data_dir))
    updated_sites = compute_sites()
    store.publish(
        {
            "sites": updated_sites,
            "changes": compare_plans(previous_sites, updated_sites, "region"),
        }
    )
    return store.read("changes")
