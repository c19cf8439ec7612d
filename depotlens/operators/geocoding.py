"""Geocode customers by zip code.

A customer has one *point* for every position recorded in their zip code, so the point count of a dense zip
grows quadratically with the data. To avoid this fan-out, each position is weighted by the number of customers
in its zip, ``n_points``, and customers are joined only to zip-level aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from depotlens.functions.geometry import mean_position
from depotlens.operators.cleaning import with_numbers
from depotlens.operators.frames import materialize_if_large
from depotlens.operators.joins import join_lookup
from depotlens.shop import Shop

COORDINATES = ["geolocation_lat", "geolocation_lng"]


def with_valid_coordinates(geolocation: DataFrame) -> DataFrame:
    """Cast the coordinates to double and keep only rows where both are finite."""
    return with_numbers(geolocation, COORDINATES).dropna(subset=COORDINATES)


def positions(shop: Shop) -> DataFrame:
    """Return ``zip``, ``region``, ``latitude`` and ``longitude`` for each distinct, valid geolocation row."""
    return with_valid_coordinates(
        shop.geolocation.filter(col("zip").isNotNull())
    ).select(
        "zip",
        col("geolocation_state").alias("region"),
        col("geolocation_lat").alias("latitude"),
        col("geolocation_lng").alias("longitude"),
    )


def filter_with_region(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``region``."""
    return df.filter(col("region").isNotNull())


def aggregate_zip_areas(positions_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the position count, ``n_positions``, and mean coordinates by ``zip`` and ``keys``."""
    return positions_df.groupBy("zip", *keys).agg(
        count("*").alias("n_positions"),
        avg("latitude").alias("latitude"),
        avg("longitude").alias("longitude"),
    )


def aggregate_region_areas(shop: Shop) -> DataFrame:
    """Aggregate the shop's positions by ``zip`` and ``region``, excluding null regions."""
    return aggregate_zip_areas(filter_with_region(positions(shop)), "region")


def count_addresses_per_zip(shop: Shop) -> DataFrame:
    """Count distinct customer rows per ``zip`` as ``n_addresses``, including rows with a null ID."""
    return shop.addresses.groupBy("zip").agg(count("*").alias("n_addresses"))


def build_weighted_points(shop: Shop) -> DataFrame:
    """Return the ``positions`` in zips that have customers, weighted by the zip's address count as ``n_points``."""
    weights = count_addresses_per_zip(shop).withColumnRenamed("n_addresses", "n_points")
    weights = materialize_if_large(weights, shop.census("customers"))
    return join_lookup(
        positions(shop), weights, "zip", census=shop.census("geolocation")
    )


def build_weighted_areas(shop: Shop, zip_areas: DataFrame) -> DataFrame:
    """Return the zip areas that have customers, weighted by ``n_points`` (positions times addresses)."""
    customer_areas = zip_areas.join(count_addresses_per_zip(shop), "zip")
    return customer_areas.withColumn(
        "n_points", col("n_positions") * col("n_addresses")
    )


def compute_region_centres(shop: Shop, zip_areas: DataFrame) -> DataFrame:
    """Compute ``n_points`` and their mean coordinates per ``region`` from the output of ``aggregate_region_areas``."""
    return build_weighted_areas(shop, zip_areas).groupBy("region").agg(*mean_position())


def compute_customer_positions(
    shop: Shop, zip_areas: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join addresses to ``zip_areas`` and compute ``n_points`` and their mean coordinates per ``customer_id``."""
    return _compute_positions_by_key(
        "customer_id", shop.customers, shop.census("customers"), zip_areas, how
    )


def compute_seller_positions(shop: Shop, zip_areas: DataFrame) -> DataFrame:
    """Compute positions per ``seller_id``, as in ``compute_customer_positions``."""
    return _compute_positions_by_key(
        "seller_id", shop.sellers, shop.census("sellers"), zip_areas, "inner"
    )


def _compute_positions_by_key(
    key: str, addresses: DataFrame, source: DataFrame, zip_areas: DataFrame, how: str
) -> DataFrame:
    geocoded = join_lookup(
        addresses.dropna(subset=key), zip_areas, "zip", how, census=source
    )
    return (
        geocoded.withColumnRenamed("n_positions", "n_points")
        .groupBy(key)
        .agg(*mean_position())
    )


def as_centres(locations: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the coordinates as ``centre_lat`` and ``centre_lng`` to avoid name clashes in joins."""
    return locations.select(
        *keep_cols,
        col("latitude").alias("centre_lat"),
        col("longitude").alias("centre_lng")
    )
