"""Geocoding jobs for customers and sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from depotlens.functions.geometry import distance_to_centre
from depotlens.operators.geocoding import (
    aggregate_zip_areas,
    compute_customer_positions,
    positions,
)
from depotlens.operators.joins import join_lookup
from depotlens.operators.routing import RegionalNetwork
from depotlens.shop import Shop


def customer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points used for clustering: each zip's coordinates, with point and customer counts."""
    shop = Shop.from_parquet(spark, data_dir)
    customer_counts = shop.customers.groupBy("zip").agg(
        count("*").alias("n_addresses"),
        count_distinct("customer_id").alias("n_customers"),
    )
    return (
        join_lookup(
            positions(shop), customer_counts, "zip", census=shop.census("geolocation")
        )
        .groupBy("zip", "latitude", "longitude")
        .agg(
            F.sum("n_addresses").alias("n_points"),
            F.max("n_customers").alias("n_customers"),
        )
    )


def geocode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each customer to the centroid of their points. Unmatched customers get null coordinates."""
    shop = Shop.from_parquet(spark, data_dir)
    return compute_customer_positions(
        shop, aggregate_zip_areas(positions(shop)), how="left"
    ).fillna({"n_points": 0})


def geocode_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each seller address to its zip centroid. The zip column is detected by name."""
    shop = Shop.from_parquet(spark, data_dir)
    geocoded = join_lookup(
        shop.sellers,
        aggregate_zip_areas(positions(shop)),
        "zip",
        "left",
        census=shop.census("sellers"),
    )
    return geocoded.fillna({"n_positions": 0}).select(
        "seller_id",
        "zip",
        "seller_city",
        "seller_state",
        "n_positions",
        "latitude",
        "longitude",
    )


def customer_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest regional site for each geocoded customer, which may be outside their own region."""
    assignments = RegionalNetwork(Shop.from_parquet(spark, data_dir)).customers
    return assignments.select(
        "customer_id", "site_region", F.round(distance_to_centre(), 6).alias("distance")
    )
