"""Warehouse planning with one predefined cluster per region, where a region is the geolocation record's state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from depotlens.functions.geometry import distance_to_centre
from depotlens.functions.sizing import DEFAULT_POLICY
from depotlens.operators.allocation import (
    Allocation,
    customers_per_warehouse,
    count_warehouses_by_size,
)
from depotlens.operators.clusters import Clusters
from depotlens.operators.cohorts import Cohorts
from depotlens.operators.delivery import with_delivery_days
from depotlens.operators.demand import (
    get_buyer_ids,
    aggregate_product_demand,
    rank_top_products,
)
from depotlens.operators.economics import (
    compute_activity_correlations,
    count_by_month,
    get_dated_orders,
    with_growth_projection,
)
from depotlens.operators.frames import (
    materialize,
    materialize_summary,
    with_scalar_columns,
)
from depotlens.operators.geocoding import (
    as_centres,
    aggregate_region_areas,
    compute_region_centres,
)
from depotlens.operators.joins import join_lookup
from depotlens.operators.regression import fit_weighted_regression
from depotlens.operators.series import fit_trend
from depotlens.shop import Shop

# Log2 of the number of buckets in a HyperLogLog sketch, giving a standard error of about 0.6%.
SKETCH_BITS = 15
FEWEST_ORDERS_TO_FIT = 3


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's customer-weighted centroid, 95th percentile radius and maximum point distance."""
    regions = _load_region_clusters(spark, data_dir)
    distance_stats = regions.marked_points.groupBy("region").agg(
        F.round(F.max("radius"), 6).alias("radius_p95"),
        F.round(F.max("distance"), 6).alias("max_distance"),
    )
    return regions.centres.join(distance_stats, "region")


def approx_region_radius(
    spark: SparkSession, data_dir: str, rank_error: float = 0.004
) -> DataFrame:
    """Return each region's centroid and approximate p95 radius, with relative rank error at most ``rank_error``."""
    regions = _load_region_clusters(spark, data_dir)
    return regions.radii(rank_error).withColumnRenamed("radius", "radius_p95")


def region_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer positions trimmed as outliers for being too far from their region's centroid."""
    outliers = _load_region_clusters(spark, data_dir).marked_points.filter("is_outlier")
    return outliers.groupBy("region", "zip", "latitude", "longitude").agg(
        F.sum("n_points").alias("n_points"),
        F.max("distance").alias("distance"),
        F.max("radius").alias("radius_p95"),
    )


def region_cluster_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation log for regions with demand: centroid, outlier and customer counts, and split decision."""
    return Allocation(_load_region_clusters(spark, data_dir)).log.drop("n_points")


def region_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warehouse per region with demand, with its location, size and estimated delivery improvement."""
    return Allocation(_load_region_clusters(spark, data_dir)).unsplit_sites


def warehouse_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the regional plan in one row: warehouses per size tier and customers per warehouse."""
    shop = Shop.from_parquet(spark, data_dir)
    size_counts = count_warehouses_by_size(
        Allocation(Clusters.of_regions(shop)).unsplit_sites
    )
    customer_total = shop.customers.agg(count("*").alias("total_customers"))
    return with_scalar_columns(size_counts, customer_total).select(
        "*", customers_per_warehouse()
    )


def warehouse_growth_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each regional warehouse's customer count one and two years ahead from the economic indicators."""
    shop = Shop.from_parquet(spark, data_dir)
    sites = Clusters.of_regions(shop).active.select("region", "customer_count")
    return with_growth_projection(sites, compute_activity_correlations(shop.indicators))


def approx_region_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct customer count and share with HyperLogLog sketches, for initial sizing."""
    shop = Shop.from_parquet(spark, data_dir)
    addresses = shop.with_repeats("customers").select("customer_id", "zip").distinct()
    customer_regions = join_lookup(
        addresses,
        aggregate_region_areas(shop).select("zip", "region"),
        "zip",
        census=shop.census("customers"),
    )
    # Add a prefix because the sketch ignores empty strings, which are valid IDs.
    prefixed_id = concat(lit("#"), "customer_id")
    sketches = customer_regions.groupBy("region").agg(
        hll_sketch_agg(prefixed_id, SKETCH_BITS).alias("sketch")
    )
    estimates = with_scalar_columns(
        sketches.select(
            "region", hll_sketch_estimate("sketch").alias("customer_count")
        ),
        sketches.agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("total_customers")
        ),
    )
    return estimates.withColumn(
        "density_ratio", try_divide("customer_count", "total_customers")
    )


def region_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered order lines (unweighted and point-weighted), buyers and products per region with demand."""
    shop = Shop.from_parquet(spark, data_dir)
    cohorts = Cohorts(shop)
    cohort_regions = materialize(
        cohorts.positions(aggregate_region_areas(shop), "region")
    )
    buyer_counts = (
        cohorts.label(get_buyer_ids(shop))
        .groupBy("cohort")
        .count()
        .join(cohort_regions, "cohort")
    )
    return (
        aggregate_product_demand(cohorts, cohort_regions, "region")
        .groupBy("region")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("weight").alias("n_weighted_lines"),
            count("product_id").alias("n_products"),
        )
        .join(
            buyer_counts.groupBy("region").agg(F.sum("count").alias("n_buyers")),
            "region",
        )
        .select("region", "n_lines", "n_weighted_lines", "n_buyers", "n_products")
    )


def region_top_products(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_POLICY.n_top_products
) -> DataFrame:
    """Return the top ``n`` products by demand for each regional warehouse to stock."""
    shop = Shop.from_parquet(spark, data_dir)
    cohorts = Cohorts(shop)
    return rank_top_products(
        aggregate_product_demand(
            cohorts, cohorts.positions(aggregate_region_areas(shop), "region"), "region"
        ),
        "region",
        n,
    )


def region_order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each region's monthly order counts to show where demand is growing."""
    shop = Shop.from_parquet(spark, data_dir)
    cohorts = Cohorts(shop)
    monthly_counts = (
        count_by_month(cohorts.label(get_dated_orders(shop.orders)), "cohort")
        .join(cohorts.positions(aggregate_region_areas(shop), "region"), "cohort")
        .groupBy("region", "year_month")
        .agg(F.sum("orders_count").alias("orders_count"))
    )
    trends = fit_trend(monthly_counts, "orders_count", ["region"])
    return trends.select(
        "region", "n_months", col("total").alias("n_orders"), "slope", "trend"
    )


def region_delivery_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's mean delivery days before and after its warehouse's estimated improvement."""
    regions = _load_region_clusters(spark, data_dir)
    improvement_pct = regions.policy.delivery_gain_pct(
        col("customer_count"), col("located_customers")
    )
    return (
        _aggregate_deliveries_by_cohort(regions.cohorts)
        .join(regions.members, "cohort")
        .groupBy("region")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            (F.sum("total_days") / F.sum("n_orders")).alias("current_days"),
        )
        .join(
            regions.density.select("region", improvement_pct.alias("improvement_pct")),
            "region",
        )
        .withColumn(
            "expected_days", col("current_days") * (1 - col("improvement_pct") / 100)
        )
    )


def delivery_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delivery days on customer-to-warehouse distance per region to test the assumed improvement."""
    shop = Shop.from_parquet(spark, data_dir)
    cohorts = Cohorts(shop)
    zip_areas = materialize(aggregate_region_areas(shop))
    centroids = materialize_summary(
        as_centres(compute_region_centres(shop, zip_areas), "region")
    )
    cohort_positions = cohorts.positions(
        join_lookup(zip_areas, centroids, "region"), *centroids.columns
    )
    deliveries = _aggregate_deliveries_by_cohort(cohorts).join(
        cohort_positions, "cohort"
    )
    # Distances are rounded to six decimals, so in microdegrees they are whole numbers with no floating-point error.
    distance = F.round(F.round(distance_to_centre(), 6) * 1e6)
    fits = fit_weighted_regression(
        deliveries, "region", distance, col("total_days") / col("n_orders"), "n_orders"
    )
    has_enough_orders = col("n_orders") >= FEWEST_ORDERS_TO_FIT
    return fits.select(
        "region",
        "n_orders",
        when(has_enough_orders, F.round(col("slope") * 1e6, 6)).alias(
            "days_per_degree"
        ),
        when(has_enough_orders, F.round("intercept", 6)).alias("base_days"),
    )


def _load_region_clusters(spark: SparkSession, data_dir: str) -> Clusters:
    return Clusters.of_regions(Shop.from_parquet(spark, data_dir))


def _aggregate_deliveries_by_cohort(cohorts: Cohorts) -> DataFrame:
    orders = cohorts.label(with_delivery_days(cohorts.shop.orders))
    return orders.groupBy("cohort").agg(
        count("*").alias("n_orders"), F.sum("delivery_days").alias("total_days")
    )
