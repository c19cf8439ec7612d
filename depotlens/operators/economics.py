"""Monthly order volume and its correlation with economic indicators."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    trunc,
    try_to_date,
)

from depotlens.functions.numbers import finite_or_null
from depotlens.functions.sizing import (
    GROWTH_WEIGHTS,
    growth_factor,
    projected_customers,
)
from depotlens.functions.statistics import pearson
from depotlens.functions.times import format_year_month
from depotlens.operators.cleaning import numeric_columns, with_purchase_month
from depotlens.operators.frames import (
    column,
    fits_in_broadcast,
    literal_frame,
    materialize_summary,
    union_all,
    with_scalar_columns,
)
from depotlens.operators.series import fill_nulls, fit_trend, with_month_index

INDICATOR_DATE_FORMAT = "dd/MM/yyyy"
GROWTH_INDICATORS = tuple(GROWTH_WEIGHTS)
# A month counts as covered by the indicators if it has at least one of these.
COVERAGE_INDICATORS = ("econ_act", "inflation", "interest_rate")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class OrderTrend:
    """Monthly order counts joined to the published indicators, without imputation."""

    months: DataFrame
    """``year_month``, ``orders_count``, ``month_idx`` and the columns of that month's indicator row."""
    trend: DataFrame
    """One row with ``slope`` and ``trend``, both null if there are fewer than three months."""
    correlations: DataFrame
    """The single-row result of ``compute_activity_correlations``."""


@dataclass(frozen=True)
class FilledSeries:
    """Monthly order counts joined to imputed indicators, limited to months with indicator coverage."""

    volumes: DataFrame
    """The monthly order counts before filtering by coverage."""
    months: DataFrame
    """``year_month``, ``orders_count``, ``month_idx`` and the imputed indicators."""
    trend: DataFrame
    """``slope`` and ``trend``; a single-month series is classified as stable."""
    correlations: DataFrame
    """``indicator``, ``n_months`` and ``r``, the indicator's correlation with the order count."""


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Add the purchase ``year_month``, dropping orders without a valid purchase timestamp."""
    return with_purchase_month(orders).dropna(subset="year_month")


def count_by_month(orders: DataFrame, *keys: str) -> DataFrame:
    """Return ``orders_count`` by ``keys`` and ``year_month``. Months without orders are omitted."""
    return orders.groupBy(*keys, "year_month").agg(count("*").alias("orders_count"))


def with_indicators(
    series: DataFrame, indicators: DataFrame, date_format: str = INDICATOR_DATE_FORMAT
) -> DataFrame:
    """Left join a monthly series to the indicator rows dated the first day of each month.

    Indicator rows with any other date are dropped with a warning. Multiple rows for a month duplicate that month.
    """
    by_month = get_monthly_indicators(indicators, date_format)
    return series.join(
        broadcast(by_month) if fits_in_broadcast(by_month) else by_month,
        "year_month",
        "left",
    )


def get_monthly_indicators(
    indicators: DataFrame, date_format: str = INDICATOR_DATE_FORMAT
) -> DataFrame:
    """The indicator rows that are dated the first day of a month, with that ``year_month``. It warns of the others."""
    date = col("date")
    if dict(indicators.dtypes)["date"] == "string":
        first_day = trunc(try_to_date(date, date_format), "month")
        is_month_start = F.date_format(first_day, date_format) == date
    else:
        first_day = trunc(date.cast("date"), "month")
        is_month_start = first_day == date
    if n_invalid := indicators.filter(~is_month_start.eqNullSafe(True)).count():
        logger.warning(
            "%d indicator rows are not dated the first day of a month, and are left out",
            n_invalid,
        )
    return indicators.filter(is_month_start).withColumn(
        "year_month", format_year_month(first_day)
    )


def compute_activity_correlations(indicators: DataFrame, *keys: str) -> DataFrame:
    """Compute each growth indicator's correlation with economic activity as ``r_<name>``.

    Returns one row, or one per group if ``keys`` are given, rounded half-even to 3 decimal places. Missing,
    non-numeric or constant indicators yield null. Order data is not used.
    """
    activity = _finite_indicator(indicators, "econ_act")
    return indicators.groupBy(*keys).agg(
        *[
            bround(pearson(activity, _finite_indicator(indicators, name)), 3).alias(
                f"r_{name}"
            )
            for name in GROWTH_INDICATORS
        ]
    )


def correlate_with_counts(
    series: DataFrame, count_col: str, names: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_months`` with a finite value and Pearson's ``r`` with ``count_col``, per series and ``indicator``."""
    values = create_map(
        *[
            part
            for name in names
            for part in (lit(name), _finite_indicator(series, name))
        ]
    )
    pairs = series.select(
        *keys,
        count_col,
        explode(values.cast("map<string, double>")).alias("indicator", "value"),
    )
    if not keys:
        # Without grouping keys, emit a row for each indicator even if the series is empty.
        pairs = union_all(
            [pairs, literal_frame(series.sparkSession, zip(names), "indicator string")]
        )
    return pairs.groupBy(*keys, "indicator").agg(
        count("value").alias("n_months"),
        pearson(col(count_col), col("value")).alias("r"),
    )


def fit_order_trend(
    volumes: DataFrame, indicators: DataFrame, date_format: str = INDICATOR_DATE_FORMAT
) -> OrderTrend:
    """Join monthly order counts to the indicators and fit their trend."""
    volumes = materialize_summary(volumes)
    return OrderTrend(
        months=with_indicators(with_month_index(volumes), indicators, date_format),
        trend=fit_trend(volumes, "orders_count").select("slope", "trend"),
        correlations=compute_activity_correlations(indicators),
    )


def build_filled_series(
    volumes: DataFrame,
    indicators: DataFrame,
    keys: Sequence[str] = (),
    date_format: str = INDICATOR_DATE_FORMAT,
) -> FilledSeries:
    """Drop months without indicator coverage, impute remaining nulls, and compute trend and correlations per series."""
    names = numeric_columns(indicators)
    volumes = materialize_summary(volumes)
    joined = with_indicators(volumes, indicators, date_format)
    is_covered = coalesce(
        *[_finite_indicator(joined, name) for name in COVERAGE_INDICATORS]
    ).isNotNull()
    covered = joined.filter(is_covered).withColumns(
        {name: _finite_indicator(joined, name) for name in names}
    )
    months = materialize_summary(
        fill_nulls(with_month_index(covered, keys), names, keys)
    )
    return FilledSeries(
        volumes=volumes,
        months=months.select(
            *keys, "year_month", "orders_count", "month_idx", *map(column, names)
        ),
        trend=fit_trend(months, "orders_count", keys, fewest_months=0).select(
            *keys, "slope", "trend"
        ),
        correlations=correlate_with_counts(months, "orders_count", names, keys),
    )


def with_growth_projection(sites: DataFrame, correlations: DataFrame) -> DataFrame:
    """Add ``growth_factor`` and one- and two-year customer projections, based on ``compute_activity_correlations``."""
    growth = correlations.select(
        growth_factor({name: col(f"r_{name}") for name in GROWTH_INDICATORS}).alias(
            "growth_factor"
        )
    )
    factor = col("growth_factor")
    customers = col("customer_count")
    return with_scalar_columns(sites, growth).withColumns(
        {
            "growth_factor": factor.cast("double"),
            "customers_1y": projected_customers(customers, factor, 1),
            "customers_2y": projected_customers(customers, factor, 2),
        }
    )


def _finite_indicator(df: DataFrame, name: str) -> Column:
    value = column(name) if name in numeric_columns(df) else lit(None)
    return finite_or_null(value.cast("double"))
