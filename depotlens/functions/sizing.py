"""Business rules for sizing warehouses from customer counts."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from depotlens.functions.numbers import clamp

SIZES = ("large", "medium", "small")

# The automatic cluster count is sqrt(n_points) / divisor, clamped to the range.
CLUSTER_COUNT_DIVISOR = 15
CLUSTER_COUNT_RANGE = (30, 120)
MIN_CLUSTERS = 5

# Weights applied to each indicator's correlation with economic activity to estimate annual customer growth.
GROWTH_WEIGHTS = {
    "econ_act": Decimal("0.5"),
    "peo_debt": Decimal("-0.2"),
    "inflation": Decimal("-0.1"),
    "interest_rate": Decimal("-0.1"),
}


@dataclass(frozen=True)
class SitePolicy:
    """Thresholds for warehouse planning. A share is a site's fraction of all geolocated customers."""

    trim_quantile: float = 0.95
    """Points beyond this quantile of their cluster's distances are outliers."""
    split_share: float = 0.08
    """A cluster above this share is too dense for one site."""
    split_into: int = 3
    large_share: float = 0.04
    medium_share: float = 0.015
    least_gain_pct: float = 10.0
    most_gain_pct: float = 25.0
    full_gain_share: float = 0.1
    """The share at which a site reaches the maximum delivery time reduction."""
    n_top_products: int = 5

    def size(self, share: Column) -> Column:
        """Return the size tier of a site."""
        return (
            when(share > self.large_share, "large")
            .when(share > self.medium_share, "medium")
            .otherwise("small")
        )

    def needs_split(self, share: Column) -> Column:
        """Check whether a cluster is too dense for one site."""
        return share > self.split_share

    def delivery_gain_pct(self, n_customers: Column, n_geolocated: Column) -> Column:
        """Return the assumed delivery time reduction, linear in the share and rounded half-even to 2 decimals."""
        gain_per_share = (
            self.most_gain_pct - self.least_gain_pct
        ) / self.full_gain_share
        # Divide last so that a result such as 10.125 remains an exact rounding tie.
        gain = try_divide(
            self.least_gain_pct * n_geolocated + gain_per_share * n_customers,
            n_geolocated,
        )
        return bround(clamp(gain, self.least_gain_pct, self.most_gain_pct), 2)


DEFAULT_POLICY = SitePolicy()


def cluster_count(n_points: Column, requested: int | None = None) -> Column:
    """Return the requested or automatic cluster count, with a fallback when there are fewer points than clusters."""
    auto_k = clamp(floor(sqrt(n_points) / CLUSTER_COUNT_DIVISOR), *CLUSTER_COUNT_RANGE)
    target_k = auto_k if requested is None else lit(requested)
    fallback_k = greatest(lit(MIN_CLUSTERS), floor(n_points / 2))
    return when(n_points < target_k, fallback_k).otherwise(target_k).cast("int")


def growth_factor(correlations: dict[str, Column]) -> Column:
    """Return annual customer growth as an exact decimal. Negative and undefined correlations count as 0."""
    terms = (
        lit(weight) * clamp(zeroifnull(correlations[name]), 0, 1).cast("decimal(4, 3)")
        for name, weight in GROWTH_WEIGHTS.items()
    )
    return sum(terms).cast("decimal(5, 4)")


def projected_customers(n_customers: Column, growth_rate: Column, years: int) -> Column:
    """Return the truncated customer count after compound growth. Decimals keep 100 * 1.15 from truncating to 114."""
    projected = n_customers
    for _ in range(years):
        projected = projected * (1 + growth_rate)
    return projected.cast("bigint")
