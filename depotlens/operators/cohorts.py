"""Group customers that share the same points into cohorts.

A dense zip code can hold a third of the customers and overlap every cluster. Joining each of its customers
to each cluster would multiply the row count by the number of clusters. Instead, all single-address customers in
a zip form one *cohort*, and each of the few multi-address customers forms a separate cohort. Counts and
orders are pre-aggregated by cohort before the join with the clusters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from depotlens.functions.geometry import mean_position
from depotlens.operators.frames import materialize_if_large
from depotlens.operators.joins import join_lookup
from depotlens.shop import Shop


class Cohorts:
    """Cohort assignments for a shop's customers with a non-null ID and zip."""

    def __init__(self, shop: Shop):
        self.shop = shop
        addresses = shop.addresses.dropna()
        customers = materialize_if_large(
            addresses.groupBy("customer_id").agg(
                when(count("*") == 1, F.max("zip")).alias("only_zip")
            ),
            shop.census("customers"),
        )
        zip_key = concat(lit("zip "), "only_zip")
        customer_key = concat(lit("customer "), "customer_id")
        self._of_customer = customers.select(
            "customer_id", coalesce(zip_key, customer_key).alias("cohort")
        )

        zip_cohorts = (
            customers.dropna(subset="only_zip")
            .groupBy("only_zip")
            .agg(count("*").alias("n_customers"))
            .select(
                zip_key.alias("cohort"), "n_customers", col("only_zip").alias("zip")
            )
        )
        # Materialize this small subset for an accurate size estimate, so the semi join need not shuffle all addresses.
        multi_zip_ids = materialize_if_large(
            customers.filter("only_zip IS NULL"), shop.census("customers")
        )
        multi_zip = join_lookup(
            addresses,
            multi_zip_ids,
            "customer_id",
            "left_semi",
            census=shop.census("customers"),
        )
        self._addresses = materialize_if_large(
            zip_cohorts.unionByName(
                multi_zip.select(
                    customer_key.alias("cohort"), lit(1).alias("n_customers"), "zip"
                )
            ),
            shop.census("customers"),
        )

    def label(self, orders: DataFrame) -> DataFrame:
        """Add the ``cohort`` of each order's customer, dropping orders whose customer has no cohort."""
        return join_lookup(
            orders, self._of_customer, "customer_id", census=self.shop.census("orders")
        )

    def in_areas(self, zip_areas: DataFrame) -> DataFrame:
        """Join each cohort address, with its ``cohort`` and ``n_customers``, to ``zip_areas`` on ``zip``."""
        return join_lookup(
            self._addresses, zip_areas, "zip", census=self.shop.census("customers")
        )

    def positions(self, zip_areas: DataFrame, *keys: str) -> DataFrame:
        """Return ``n_customers``, ``n_points`` per customer and the mean position by ``cohort`` and ``keys``."""
        geocoded = self.in_areas(zip_areas).withColumnRenamed("n_positions", "n_points")
        return geocoded.groupBy("cohort", "n_customers", *keys).agg(*mean_position())
