"""Jobs for clustering customer points and allocating warehouses to the clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from depotlens.functions.geometry import distance_to_centre
from depotlens.operators.allocation import Allocation, allocate
from depotlens.operators.clusters import Clusters
from depotlens.operators.frames import union_all
from depotlens.operators.geocoding import build_weighted_points
from depotlens.operators.kmeans import (
    DEFAULT_SETTINGS,
    KMeansSettings,
    choose_cluster_count,
    cluster_cost,
    describe_clusters,
    fit_centres,
    fit_cluster_counts,
)
from depotlens.operators.nearest import relocate_sites, with_nearest_site
from depotlens.operators.point_tiles import PointTiles
from depotlens.operators.splitting import describe_sub_clusters, split_dense_clusters
from depotlens.shop import Shop
from depotlens.sources.scratch import new_persistent_path


def geo_kmeans(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SETTINGS.seed
) -> DataFrame:
    """Return the k-means centres of all customer points, choosing k automatically. Fails if there are no points."""
    points = _build_point_tiles(spark, data_dir)
    k = choose_cluster_count(points)
    clusters = describe_clusters(
        points.points(), fit_centres(points, k, KMeansSettings(seed=seed))
    )
    return clusters.select(
        "cluster_id",
        "latitude",
        "longitude",
        "n_points",
        "sse",
        lit(k).alias("k"),
        "total_points",
    )


def geo_kmeans_labels(
    spark: SparkSession, data_dir: str, n_clusters: int = 40, model: str | None = None
) -> DataFrame:
    """Fit k-means, write the centres to the new directory ``model`` and reload them to label each customer position."""
    points = _build_point_tiles(spark, data_dir)
    model = model or new_persistent_path(spark, "model")
    centres = fit_centres(points, choose_cluster_count(points, n_clusters))
    centres.write.parquet(model)
    labelled = with_nearest_site(
        points.points(), spark.read.schema(centres.schema).parquet(model), "cluster_id"
    )
    return labelled.withColumn("distance", distance_to_centre())


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (30, 60, 90, 120)
) -> DataFrame:
    """Evaluate customer distance to the nearest centre for each cluster count in ``ks``."""
    tiles = _build_point_tiles(spark, data_dir)
    points = tiles.points()
    centres = fit_cluster_counts(tiles, ks)
    assignments = union_all(
        with_nearest_site(
            points, centres.filter(col("k") == k), "cluster_id"
        ).withColumn("k", lit(k))
        for k in ks
    )
    clusters = assignments.groupBy("k", "cluster_id").agg(
        F.sum("n_points").alias("n_points"),
        cluster_cost().alias("sse"),
        F.sum(col("n_points") * distance_to_centre()).alias("travel"),
    )
    fits = clusters.groupBy("k").agg(
        struct(
            F.sum("n_points").alias("n_points"),
            count("*").cast("int").alias("n_clusters"),
            F.sum("sse").alias("sse"),
            (F.sum("travel") / F.sum("n_points")).alias("mean_distance"),
            (F.max("n_points") / F.sum("n_points")).alias("max_cluster_share"),
        ).alias("fit")
    )
    # k is an upper bound, so reuse the fit for a smaller k if it has a lower SSE.
    best_fit = min_by("fit", "fit.sse").over(Window.orderBy("k"))
    return fits.select("k", best_fit.alias("fit")).select("k", "fit.*")


def refine_sites(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Refine the regional sites by iteratively moving each to the centre of the customers nearest to it."""
    regions = Clusters.of_regions(Shop.from_parquet(spark, data_dir))
    sites = regions.centres.withColumnRenamed("region", "site_region")
    return relocate_sites(regions.points, sites, "site_region", steps)


def split_dense_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three warehouse sites for each region with over 8% of all customers after outlier trimming."""
    regions = Clusters.of_regions(Shop.from_parquet(spark, data_dir))
    sub_clusters = describe_sub_clusters(
        regions, split_dense_clusters(regions, regions.density.filter("needs_split"))
    )
    region_sizes = regions.density.select(
        "region", col("customer_count").alias("region_customers")
    )
    return sub_clusters.join(region_sizes, "region").select(
        "region",
        "sub_cluster",
        col("centre_lat").alias("latitude"),
        col("centre_lng").alias("longitude"),
        "n_points",
        "customer_count",
        "sse",
        F.sum("n_points").over(Window.partitionBy("region")).alias("region_points"),
        "region_customers",
    )


def allocate_warehouses(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the proposed warehouse sites with their size, estimated delivery improvement and top products to stock.

    Also writes ``cluster_log`` and ``sizes`` (site counts by size) to ``target``.
    """
    allocation = allocate(Shop.from_parquet(spark, data_dir), n_clusters)
    warehouses = allocation.warehouses.drop("cluster_id", "sub_cluster")
    allocation.report(target)
    return warehouses


def allocation_cluster_log(
    spark: SparkSession, data_dir: str, n_clusters: int = 40
) -> DataFrame:
    """Return the allocation audit log: each active cluster's centre, customers, trimmed outliers and split decision."""
    return allocate(
        Shop.from_parquet(spark, data_dir), n_clusters, prepare_stock=False
    ).log


def allocate_region_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate warehouses using regions as clusters, splitting dense regions and selecting stock for every site."""
    return Allocation(
        Clusters.of_regions(Shop.from_parquet(spark, data_dir))
    ).warehouses.drop("sub_cluster")


def warehouse_catchments(
    spark: SparkSession, data_dir: str, n_clusters: int | None = None
) -> DataFrame:
    """Return the postal areas served by each proposed warehouse, with one primary site per area for order routing."""
    return allocate(
        Shop.from_parquet(spark, data_dir), n_clusters, prepare_stock=False
    ).catchments


def _build_point_tiles(spark: SparkSession, data_dir: str) -> PointTiles:
    shop = Shop.from_parquet(spark, data_dir)
    return PointTiles.of(build_weighted_points(shop), census=shop.raw("geolocation"))
