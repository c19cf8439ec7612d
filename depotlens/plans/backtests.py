"""Backtests of the planning rules on historical data, using regions as clusters."""

from pyspark.sql import DataFrame, SparkSession

from depotlens.functions.sizing import DEFAULT_POLICY
from depotlens.operators.backtests import backtest_growth, backtest_stocking
from depotlens.operators.cohorts import Cohorts
from depotlens.operators.geocoding import aggregate_region_areas
from depotlens.shop import Shop


def stock_plan_backtest(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_POLICY.n_top_products
) -> DataFrame:
    """Select stock for each region and year from prior years' sales, and count the lines and orders it would fill."""
    return backtest_stocking(*_load_regional_cohorts(spark, data_dir), "region", n)


def growth_projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare projected and actual buyer counts at one- and two-year horizons, per region and year."""
    return backtest_growth(*_load_regional_cohorts(spark, data_dir), "region")


def _load_regional_cohorts(
    spark: SparkSession, data_dir: str
) -> tuple[Cohorts, DataFrame]:
    cohorts = Cohorts(Shop.from_parquet(spark, data_dir))
    return cohorts, cohorts.positions(aggregate_region_areas(cohorts.shop), "region")
