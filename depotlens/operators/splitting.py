"""Split clusters that are too dense for one site, using a single grouped k-means fit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from depotlens.operators.clusters import Clusters
from depotlens.operators.frames import materialize
from depotlens.operators.kmeans import (
    DEFAULT_SETTINGS,
    KMeansSettings,
    cluster_cost,
    fit_groups,
)
from depotlens.operators.nearest import with_nearest_site_in_group

_AXES = ("latitude", "longitude")


def split_dense_clusters(
    clusters: Clusters,
    dense_clusters: DataFrame,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the inlier points of ``dense_clusters``, each with its assigned ``sub_cluster`` and sub-cluster centre."""
    n_sub_clusters = clusters.policy.split_into
    inliers = materialize(clusters.kept_points(dense_clusters))
    centres = fit_groups(
        inliers, dense_clusters.select(clusters.key), n_sub_clusters, settings
    )
    return with_nearest_site_in_group(
        inliers, centres, clusters.key, "sub_cluster", n_sub_clusters
    )


def describe_sub_clusters(clusters: Clusters, assignments: DataFrame) -> DataFrame:
    """Summarise the output of ``split_dense_clusters`` per sub-cluster.

    Returns the centre, total point weight, mean position, ``sse`` and ``customer_count``.
    """
    return describe_sub_clusters_from_areas(
        clusters, aggregate_sub_cluster_areas(clusters, assignments)
    )


def aggregate_sub_cluster_areas(
    clusters: Clusters, assignments: DataFrame
) -> DataFrame:
    """Aggregate the output of ``split_dense_clusters`` by ``zip`` and sub-cluster.

    The sums are materialized so that the points are scanned only once.
    """
    weighted_sums = [
        F.sum(col(axis) * col("n_points")).alias(f"{axis}_sum") for axis in _AXES
    ]
    areas = assignments.groupBy(
        "zip", clusters.key, "sub_cluster", "centre_lat", "centre_lng"
    )
    return materialize(
        areas.agg(
            F.sum("n_points").alias("n_points"),
            *weighted_sums,
            cluster_cost().alias("sse"),
        )
    )


def describe_sub_clusters_from_areas(clusters: Clusters, areas: DataFrame) -> DataFrame:
    """Compute the ``describe_sub_clusters`` result from the output of ``aggregate_sub_cluster_areas``."""
    keys = [clusters.key, "sub_cluster"]
    sub_clusters = areas.groupBy(*keys, "centre_lat", "centre_lng").agg(
        F.sum("n_points").alias("n_points"),
        *[
            try_divide(F.sum(f"{axis}_sum"), F.sum("n_points")).alias(axis)
            for axis in _AXES
        ],
        F.sum("sse").alias("sse"),
    )
    cohorts = (
        clusters.cohorts.in_areas(areas.select("zip", *keys)).drop("zip").distinct()
    )
    customer_counts = cohorts.groupBy(*keys).agg(
        F.sum("n_customers").alias("customer_count")
    )
    return sub_clusters.join(customer_counts, keys, "left").fillna(
        {"customer_count": 0}
    )
