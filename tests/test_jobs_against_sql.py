"""Check that every job with a SQL equivalent matches it on realistic, adversarial and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from depotlens import scratch_scope
from depotlens.plans import (
    backtests,
    backtests_sql,
    delivery,
    delivery_sql,
    demand,
    demand_sql,
    economics,
    economics_sql,
    etl,
    etl_sql,
    geography,
    geography_sql,
    ingestion,
    ingestion_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    regions,
    regions_sql,
    storage,
    storage_sql,
)
from depotlens.session import temporary_settings
from tests import modes
from tests.compare import assert_matches_sql

SQL_MODULES = {
    backtests: backtests_sql,
    delivery: delivery_sql,
    demand: demand_sql,
    economics: economics_sql,
    etl: etl_sql,
    geography: geography_sql,
    ingestion: ingestion_sql,
    network: network_sql,
    quality: quality_sql,
    regions: regions_sql,
    storage: storage_sql,
}

JOBS_WITH_SQL = {
    name: (job, getattr(sql_module, name.upper()))
    for job_module, sql_module in SQL_MODULES.items()
    for name, job in vars(job_module).items()
    if getattr(job, "__module__", None) == job_module.__name__
    and hasattr(sql_module, name.upper())
}

DATASET_SETTINGS = {
    "sample_dir": lambda spark: temporary_settings(spark, modes.COMPILED),
    "hostile_dir": modes.paths_for_large_data,
    "empty_dir": lambda spark: temporary_settings(spark, modes.NO_CODEGEN_CONFIG),
}


@pytest.fixture(scope="module", params=DATASET_SETTINGS)
def comparisons(spark, request):
    """Return a future for each job's SQL comparison on one export. The jobs are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(job, sql):
        with scratch_scope(spark):
            assert_matches_sql(job(spark, data_dir), sql, data_dir)

    with DATASET_SETTINGS[request.param](spark), ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        return {
            name: pool.submit(compare_with_sql, *job_and_sql)
            for name, job_and_sql in JOBS_WITH_SQL.items()
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_comparison_detects_wrong_values_and_missing_rows(spark, hostile_dir):
    counts_df = quality.order_status_counts(spark, hostile_dir)
    for incorrect_df in (
        counts_df.withColumn("share", counts_df.share * 1.000001),
        counts_df.dropna(),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(
                incorrect_df, quality_sql.ORDER_STATUS_COUNTS, hostile_dir
            )
