"""Streaming jobs over customers and geolocation data. ``shop`` provides the static tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log2,
    pi,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depotlens.functions.geometry import mean_position, squared_distance_to_centre
from depotlens.functions.sizing import DEFAULT_POLICY, SitePolicy
from depotlens.operators.cleaning import deduplicate_rows, with_numbers, with_zip
from depotlens.operators.frames import (
    materialize,
    materialize_sorted,
    union_all,
    with_scalar_columns,
)
from depotlens.operators.geocoding import (
    COORDINATES,
    filter_with_region,
    positions,
    aggregate_region_areas,
)
from depotlens.operators.joins import StaticLookup, join_lookup
from depotlens.operators.kmeans import DEFAULT_SETTINGS, KMeansSettings, fit_centres
from depotlens.operators.nearest import with_nearest_site
from depotlens.shop import Shop
from depotlens.sources.schemas import CUSTOMER_ZIP, GEOLOCATION_ZIP
from depotlens.streaming.relay import Job
from depotlens.streaming.runtime import Destination

MEMBERSHIP_COLUMNS = "customer_id string, region string"
# Batches with at most this many zips push them down as an IN filter, so the positions scan skips the rest.
MAX_FILTER_ZIPS = 2_000
# Past points are summarized in this many angular sectors per centre, with one ring per doubling of squared distance.
SECTORS = 8
CLUSTER_STATE_COLUMNS = "cluster_id int, centre_lat double, centre_lng double, n_points bigint, latitude double, longitude double"


def keep_zip_centroids(
    geolocation: DataFrame, destination: Destination
) -> StreamingQuery:
    """Maintain each zip's centroid and its valid and invalid row counts in a ``LayeredTable``.

    Each batch writes only the zips that changed.
    """
    locations = with_zip(deduplicate_rows(geolocation), GEOLOCATION_ZIP).filter(
        col("zip").isNotNull()
    )
    latitude, longitude = map(col, COORDINATES)
    is_valid = latitude.isNotNull() & longitude.isNotNull()
    centroids = (
        with_numbers(locations, COORDINATES)
        .groupBy("zip")
        .agg(
            count_if(is_valid).alias("n_positions"),
            count_if(~is_valid).alias("n_invalid"),
            avg(when(is_valid, latitude)).alias("latitude"),
            avg(when(is_valid, longitude)).alias("longitude"),
        )
    )
    return destination.upsert_in_layers(centroids, "zip")


def keep_region_sizes(
    customers: DataFrame,
    shop: Shop,
    destination: Destination,
    policy: SitePolicy = DEFAULT_POLICY,
) -> Job:
    """Maintain each region's distinct customer count, share of all geocoded customers, and resulting size tier.

    Hot zips are detected per batch and spread across several tasks.
    """
    # Also map every zip to the null region, which serves as the grand total.
    rollup_region = explode(array("region", lit(None))).alias("region")
    region_lookup = StaticLookup(
        aggregate_region_areas(shop).select("zip", rollup_region).distinct(), "zip"
    )

    def assign_regions(batch: DataFrame, _: int) -> DataFrame:
        return (
            region_lookup.join(batch.distinct(), census=batch)
            .select("customer_id", "region")
            .distinct()
        )

    def compute_region_sizes(counts: DataFrame) -> DataFrame:
        total = counts.filter(col("region").isNull()).select(
            col("customer_count").alias("located_customers")
        )
        share = col("customer_count") / col("located_customers")
        return with_scalar_columns(filter_with_region(counts), total).select(
            "region",
            "customer_count",
            share.alias("density_ratio"),
            policy.size(share).alias("warehouse_size"),
            policy.needs_split(share).alias("needs_split"),
        )

    def start_count_query(memberships: DataFrame) -> StreamingQuery:
        counts = (
            memberships.dropDuplicates()
            .groupBy("region")
            .agg(count("*").alias("customer_count"))
        )
        return destination.refresh(counts, compute_region_sizes)

    addresses = (
        with_zip(customers, CUSTOMER_ZIP)
        .select(col("customer_id").cast("string"), "zip")
        .dropna()
    )
    relay = destination.relay(shop.spark, "memberships", MEMBERSHIP_COLUMNS)
    return destination.in_two_steps(addresses, assign_regions, relay, start_count_query)


def keep_cluster_centres(
    customers: DataFrame,
    shop: Shop,
    destination: Destination,
    k: int = 30,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain up to ``k`` proposed warehouse centres.

    Each batch refits k-means on its own points plus a summary of past points: their weight and mean position per
    cluster, sector and ring. This avoids rereading past customers without letting the earliest batches lock the
    centres in place.
    """
    zip_positions = materialize_sorted(
        positions(shop).drop("region"), "zip", "latitude", "longitude"
    )

    def update_clusters(state: DataFrame, addresses: DataFrame) -> DataFrame:
        batch_points = build_batch_points(addresses, zip_positions)
        points = materialize(
            union_all([state, batch_points]).select("latitude", "longitude", "n_points")
        )
        labelled = with_nearest_site(
            points, fit_centres(points, k, settings), "cluster_id"
        )
        bearing = atan2(
            col("latitude") - col("centre_lat"), col("longitude") - col("centre_lng")
        )
        sector = floor(bearing / (2 * pi()) * SECTORS)
        ring = floor(log2(squared_distance_to_centre()))
        cells = labelled.groupBy("cluster_id", "centre_lat", "centre_lng", sector, ring)
        return cells.agg(*mean_position()).select(*state.columns)

    def extract_centres(state: DataFrame) -> DataFrame:
        return state.selectExpr(
            "cluster_id", "centre_lat AS latitude", "centre_lng AS longitude"
        ).distinct()

    new_zips = with_zip(deduplicate_rows(customers), CUSTOMER_ZIP).select("zip")
    return destination.fold(
        new_zips,
        "append",
        StructType.fromDDL(CLUSTER_STATE_COLUMNS),
        update_clusters,
        extract_centres,
    )


def build_batch_points(addresses: DataFrame, zip_positions: DataFrame) -> DataFrame:
    """Return the weighted points for a batch of addresses. ``zip_positions`` should be stored sorted by zip."""
    weights = materialize(
        addresses.dropna().groupBy("zip").agg(count("*").alias("n_points"))
    )
    zips = [str(row.zip) for row in weights.take(MAX_FILTER_ZIPS + 1)]
    pruned = (
        zip_positions
        if len(zips) > MAX_FILTER_ZIPS
        else zip_positions.filter(f"zip IN ({', '.join(zips) or 'NULL'})")
    )
    return join_lookup(pruned, weights, "zip", census=zip_positions)
