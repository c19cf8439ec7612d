"""Jobs for monthly order volume, its trend and its correlation with economic indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from depotlens.operators.cleaning import with_numbers, with_purchase_month
from depotlens.operators.economics import (
    GROWTH_INDICATORS,
    FilledSeries,
    count_by_month,
    get_dated_orders,
    build_filled_series,
    fit_order_trend,
    with_indicators,
)
from depotlens.operators.frames import materialize_summary, with_scalar_columns
from depotlens.operators.regression import with_least_squares_fit
from depotlens.operators.series import fit_trend, with_month_index
from depotlens.operators.states import with_customer_state
from depotlens.shop import Shop
from depotlens.sources.results import deliver


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per purchase month. Unparseable purchase timestamps are grouped under a null month."""
    return with_month_index(
        count_by_month(with_purchase_month(Shop.from_parquet(spark, data_dir).orders))
    )


def economic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders and indicators, with the order trend and indicator correlations with economic activity."""
    shop = Shop.from_parquet(spark, data_dir)
    analysis = fit_order_trend(
        count_by_month(get_dated_orders(shop.orders)), shop.indicators
    )
    return with_scalar_columns(
        analysis.months.drop("date"), analysis.trend, analysis.correlations
    )


def economic_filled_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the gap-filled series and order trend for the months that have indicator data.

    Also writes ``monthly_volumes`` (all months) and the indicator ``correlations`` with order volume to ``target``.
    """
    analysis = build_national_series(Shop.from_parquet(spark, data_dir))
    deliver(
        target,
        "economy",
        monthly_volumes=analysis.volumes,
        correlations=analysis.correlations,
    )
    return with_scalar_columns(analysis.months, analysis.trend)


def order_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly order volume with each numeric indicator, after filling missing indicator values."""
    return build_national_series(Shop.from_parquet(spark, data_dir)).correlations


def state_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each customer state's monthly order volume with each indicator. Gaps are filled per state."""
    shop = Shop.from_parquet(spark, data_dir)
    analysis = build_filled_series(
        _count_monthly_orders_by_state(shop), shop.indicators, ["customer_state"]
    )
    return analysis.correlations.withColumn("r", F.round("r", 6))


def state_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each customer state's linear order trend 12 and 24 months past its last observed month."""
    trends = fit_trend(
        _count_monthly_orders_by_state(Shop.from_parquet(spark, data_dir)),
        "orders_count",
        ["customer_state"],
    )
    last_month_idx = col("n_months") - 1
    return trends.drop("total").withColumns(
        {
            f"orders_{years}y": col("intercept")
            + col("slope") * (last_month_idx + 12 * years)
            for years in (1, 2)
        }
    )


def demand_indicator_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress monthly order volume on the month index and growth indicators, using only months with complete data."""
    shop = Shop.from_parquet(spark, data_dir)
    joined = with_indicators(
        count_by_month(get_dated_orders(shop.orders)), shop.indicators
    )
    complete_months = with_numbers(joined, GROWTH_INDICATORS).dropna(
        subset=GROWTH_INDICATORS
    )
    predictors = ["month_idx", *GROWTH_INDICATORS]
    training_data = materialize_summary(
        with_month_index(complete_months).select(
            "year_month", "orders_count", *predictors
        )
    )
    fitted = with_least_squares_fit(training_data, "orders_count", predictors)
    return fitted.drop(*GROWTH_INDICATORS).withColumnRenamed("fitted", "fitted_orders")


def build_national_series(shop: Shop) -> FilledSeries:
    """Build the national gap-filled series, along with its unfilled volumes, trend and correlations."""
    return build_filled_series(
        count_by_month(get_dated_orders(shop.orders)), shop.indicators
    )


def _count_monthly_orders_by_state(shop: Shop) -> DataFrame:
    return count_by_month(
        with_customer_state(get_dated_orders(shop.orders), shop), "customer_state"
    )
