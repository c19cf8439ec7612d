"""Statistics for clusters of customer points: centroids, outliers and customer counts.

Clusters can be fitted by k-means or predefined, such as regions. Downstream steps are the same for both.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, count, explode, lit, when

from depotlens.functions.geometry import distance_to_centre, mean_position
from depotlens.functions.sizing import DEFAULT_POLICY, SitePolicy
from depotlens.functions.statistics import total
from depotlens.operators.cohorts import Cohorts
from depotlens.operators.demand import Purchases
from depotlens.operators.frames import materialize, materialize_summary
from depotlens.operators.geocoding import (
    as_centres,
    filter_with_region,
    build_weighted_points,
)
from depotlens.operators.joins import join_lookup
from depotlens.operators.quantiles import weighted_quantile
from depotlens.shop import Shop

# Floating-point tolerance, in degrees, when comparing distances that are mathematically equal.
_ROUNDING_TOLERANCE = 1e-12


class Clusters:
    """Weighted customer points with a non-null cluster label in the ``key`` column.

    The points are materialized once. Each step is computed lazily and reused by downstream steps. No step collects
    a cluster's points into a single task. Multiple clusterings of the same shop can share ``purchases``.
    """

    def __init__(
        self,
        shop: Shop,
        points: DataFrame,
        key: str,
        policy: SitePolicy = DEFAULT_POLICY,
        purchases: Purchases | None = None,
    ):
        self.shop = shop
        self.key = key
        self.policy = policy
        self.purchases = purchases or Purchases(shop)
        self.points = materialize(
            points.select(key, "zip", "latitude", "longitude", "n_points")
        )

    @classmethod
    def of_regions(cls, shop: Shop, policy: SitePolicy = DEFAULT_POLICY) -> Clusters:
        """Create one cluster per ``region``, the state in which a position was recorded."""
        return cls(
            shop, filter_with_region(build_weighted_points(shop)), "region", policy
        )

    @property
    def cohorts(self) -> Cohorts:
        """The customer cohorts that the points represent."""
        return self.purchases.cohorts

    @cached_property
    def centres(self) -> DataFrame:
        """Each cluster's ``n_points`` and mean ``latitude`` and ``longitude``, before outlier trimming."""
        return materialize_summary(self.points.groupBy(self.key).agg(*mean_position()))

    def radii(self, rank_error: float = 0.0) -> DataFrame:
        """Return the ``centres`` with each cluster's trimming ``radius``, which is exact when ``rank_error`` is 0."""
        renames = {
            "n_points": "group_weight",
            "latitude": "centre_lat",
            "longitude": "centre_lng",
        }
        quantiles = weighted_quantile(
            self.points,
            self.centres.withColumnsRenamed(renames),
            self.key,
            distance_to_centre(),
            "n_points",
            self.policy.trim_quantile,
            rank_error=rank_error,
        )
        return quantiles.toDF(*self.centres.columns, "radius")

    @cached_property
    def marked_points(self) -> DataFrame:
        """The points with centroid ``distance``, cluster ``radius`` and ``is_outlier`` (strictly beyond the radius)."""
        with_radius = join_lookup(
            self.points, as_centres(self.radii(), self.key, "radius"), self.key
        )
        with_distance = with_radius.select(
            *self.points.columns, distance_to_centre().alias("distance"), "radius"
        )
        return with_distance.withColumn(
            "is_outlier", col("distance") > col("radius") + _ROUNDING_TOLERANCE
        )

    @cached_property
    def zip_parts(self) -> DataFrame:
        """Per ``zip`` and cluster: ``n_positions``, their mean, ``n_outliers``, ``n_kept``, ``is_kept`` (any inlier)."""
        is_outlier = col("is_outlier")
        return materialize(
            self.marked_points.groupBy("zip", self.key).agg(
                count("*").alias("n_positions"),
                avg("latitude").alias("latitude"),
                avg("longitude").alias("longitude"),
                total(when(is_outlier, col("n_points"))).alias("n_outliers"),
                total(when(~is_outlier, col("n_points"))).alias("n_kept"),
                bool_or(~is_outlier).alias("is_kept"),
            )
        )

    @cached_property
    def density(self) -> DataFrame:
        """The ``centres`` of clusters with customers, their ``customer_count`` after trimming, and ``needs_split``.

        The overall ``located_customers`` on each row counts every customer once, even those in several clusters.
        """
        return self._density(self._residents().withColumn("is_buyer", lit(False))).drop(
            "has_demand"
        )

    @cached_property
    def active(self) -> DataFrame:
        """The ``density`` of the clusters in which some customer has a delivered order line."""
        buyer_cohorts = self.purchases.buying_cohorts().withColumn(
            "is_buyer", lit(True)
        )
        cluster_cohorts = self._residents().join(buyer_cohorts, "cohort", "left")
        return self._density(cluster_cohorts).filter("has_demand").drop("has_demand")

    @cached_property
    def members(self) -> DataFrame:
        """The ``Cohorts.positions`` within each cluster, outliers included."""
        return self.cohorts.positions(self.zip_parts, self.key)

    def kept_points(self, clusters: DataFrame) -> DataFrame:
        """Return the points of the given clusters, excluding outliers."""
        inliers = self.marked_points.filter("NOT is_outlier").select(
            *self.points.columns
        )
        return join_lookup(
            inliers, clusters.select(self.key), self.key, census=self.points
        )

    def _residents(self) -> DataFrame:
        """Return one row per cohort and cluster it has points in, with ``is_kept`` set if any of them is an inlier.

        Each cohort also gets a row with a null cluster key, so the same shuffle produces the grand total.
        """
        return (
            self.cohorts.in_areas(self.zip_parts)
            .withColumn(self.key, explode(array(self.key, lit(None))))
            .groupBy(self.key, "cohort", "n_customers")
            .agg(bool_or("is_kept").alias("is_kept"))
        )

    def _density(self, cluster_cohorts: DataFrame) -> DataFrame:
        counts = materialize_summary(
            cluster_cohorts.groupBy(self.key)
            .agg(
                F.sum("n_customers").alias("located_customers"),
                total(when(col("is_kept"), col("n_customers"))).alias("customer_count"),
                bool_or("is_buyer").alias("has_demand"),
            )
            .join(self.centres, self.key, "left")
        )
        is_total = col(self.key).isNull()
        total_row = counts.filter(is_total).first()
        located_customers = lit(total_row.located_customers if total_row else 0).cast(
            "bigint"
        )
        clusters = counts.filter(~is_total).withColumn(
            "located_customers", located_customers
        )
        return clusters.withColumn(
            "needs_split", self.policy.needs_split(customer_share())
        )


def customer_share() -> Column:
    """Return ``customer_count`` as a fraction of all ``located_customers``."""
    return col("customer_count") / col("located_customers")
