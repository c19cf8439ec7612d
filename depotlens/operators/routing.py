"""Route each customer's orders to the nearest regional site and measure the resulting site load."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, trunc

from depotlens.functions.geometry import mean_position
from depotlens.functions.times import format_year_month
from depotlens.operators.frames import materialize
from depotlens.operators.geocoding import (
    compute_customer_positions,
    aggregate_region_areas,
    compute_region_centres,
    compute_seller_positions,
)
from depotlens.operators.joins import join_lookup
from depotlens.operators.nearest import with_nearest_site
from depotlens.shop import Shop


class RegionalNetwork:
    """A network with one site at each region's untrimmed centroid. Geocoding ignores positions without a region."""

    def __init__(self, shop: Shop):
        zip_areas = materialize(aggregate_region_areas(shop))
        self._shop = shop
        self._zips = zip_areas.groupBy("zip").agg(*mean_position("n_positions"))
        self.sites = compute_region_centres(shop, zip_areas).withColumnRenamed(
            "region", "site_region"
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Each geocoded ``customer_id`` with its position, its nearest ``site_region`` and that site's coordinates."""
        return with_nearest_site(
            compute_customer_positions(self._shop, self._zips).drop("n_points"),
            self.sites,
            "site_region",
        )

    @property
    def sellers(self) -> DataFrame:
        """Each geocoded ``seller_id`` with its ``seller_lat`` and ``seller_lng``."""
        positions = compute_seller_positions(self._shop, self._zips)
        return positions.selectExpr(
            "seller_id", "latitude AS seller_lat", "longitude AS seller_lng"
        )

    def route(self, orders: DataFrame, *extra_cols: str) -> DataFrame:
        """Add ``site_region`` and ``extra_cols`` from ``customers``, dropping orders without a geocoded customer."""
        customer_sites = materialize(
            self.customers.select("customer_id", "site_region", *extra_cols)
        )
        return join_lookup(
            orders, customer_sites, "customer_id", census=self._shop.census("orders")
        )


def compute_monthly_peaks(intervals: DataFrame, key: str) -> DataFrame:
    """Return incoming ``n_lines``, ``peak_lines`` and the earliest ``peak_at`` per key and ``year_month`` with intake.

    Each row's ``n_lines`` are active over the half-open interval [``opened``, ``closed``). Load is the running sum of
    these changes, computed within each day and then across days so that no task sorts all events of a hot key.
    """

    def build_event(timestamp: Column, change: Column, intake: Column) -> Column:
        return struct(
            timestamp.alias("at"), change.alias("change"), intake.alias("intake")
        )

    n_lines = col("n_lines")
    zero = lit(0).cast("bigint")
    # Emit an event at the start of the month, since the peak may be the load carried over from the previous month.
    month_start = trunc(col("opened").cast("date"), "month").cast("timestamp_ntz")
    events = [
        (col("opened"), n_lines, n_lines),
        (col("closed"), -n_lines, zero),
        (month_start, zero, zero),
    ]
    sums = [F.sum(name).alias(name) for name in ("change", "intake")]
    event_totals = (
        intervals.select(key, inline(array(*[build_event(*event) for event in events])))
        .groupBy(key, "at")
        .agg(*sums)
    )
    daily_peaks = (
        event_totals.withColumn("day", col("at").cast("date"))
        .withColumn(
            "load", F.sum("change").over(Window.partitionBy(key, "day").orderBy("at"))
        )
        .groupBy(key, "day")
        .agg(*sums, *_first_peak_aggregates())
    )
    carryover = F.sum("change").over(Window.partitionBy(key).orderBy("day")) - col(
        "change"
    )
    by_month = daily_peaks.withColumn("load", carryover + col("load")).groupBy(
        key, format_year_month(col("day")).alias("year_month")
    )
    peaks = by_month.agg(
        F.sum("intake").alias("n_lines"), *_first_peak_aggregates()
    ).filter("n_lines > 0")
    return peaks.withColumnsRenamed({"load": "peak_lines", "at": "peak_at"})


def _first_peak_aggregates() -> list[Column]:
    return [
        F.max("load").alias("load"),
        F.min(struct(-col("load"), "at"))["at"].alias("at"),
    ]
