"""End-to-end batch ETL from CSV exports to published collections, plus run summary reports."""

import os
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StructType

from depotlens.operators.allocation import (
    CLUSTERING_METHOD,
    allocate,
    customers_per_warehouse,
)
from depotlens.operators.economics import GROWTH_INDICATORS
from depotlens.operators.frames import (
    run_concurrently,
    materialize,
    materialize_summary,
    with_scalar_columns,
)
from depotlens.operators.reporting import (
    measure,
    build_result_document,
    compute_shop_totals,
)
from depotlens.shop import DEFAULT_TIME_FORMATS, Shop, TimeFormats
from depotlens.sources import files
from depotlens.sources.csv_files import CsvPaths, as_path_list
from depotlens.sources.documents import DocumentStore
from depotlens.sources.results import deliver
from depotlens.sources.schemas import TABLES
from depotlens.sources.scratch import new_scratch_path, scratch_scope

RESULTS_COLLECTION = "processed_results"
COLLECTIONS = (*TABLES, RESULTS_COLLECTION)


def run_etl(
    spark: SparkSession,
    paths: Mapping[str, CsvPaths],
    output: str | os.PathLike | DocumentStore,
    n_clusters: int | None = None,
    *,
    infer_types: bool = False,
    pad_short: bool = False,
    formats: TimeFormats = DEFAULT_TIME_FORMATS,
) -> dict[str, int]:
    """Load, clean and analyse the CSV files, overwrite the eight collections, and return their document counts.

    All results are computed before publishing, so a failure during computation leaves the collections unchanged.
    A failed write raises ``PublishError``. With ``infer_types``, undeclared columns that contain only numbers are
    published as numeric types. With ``pad_short``, missing trailing fields are padded with nulls.
    ``formats`` sets the timestamp formats parsed by the analysis; published values keep their original format.
    """
    store = (
        output
        if isinstance(output, DocumentStore)
        else DocumentStore(spark, os.fspath(output))
    )
    _check_inputs_not_overwritten(paths, store)
    with scratch_scope(spark):
        raw_shop = Shop.from_csv(
            spark, paths, infer_types=infer_types, pad_short=pad_short
        )
        shop = raw_shop.with_formats(formats).store_cleaned(
            new_scratch_path(spark, "cleaned")
        )
        document = materialize(analyse(shop, n_clusters))
        return store.publish({**shop.cleaned_tables(), RESULTS_COLLECTION: document})


def analyse(
    shop: Shop, n_clusters: int | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Compute shop metrics, warehouse allocation and growth projections as a single nested row."""
    metrics, allocation = run_concurrently(
        shop.spark, lambda: measure(shop, run_time), lambda: allocate(shop, n_clusters)
    )
    return build_result_document(metrics, allocation)


def read_published_months(store: DocumentStore) -> DataFrame:
    """Read monthly order counts, growth indicators and run-level metrics from the published result."""
    month_ddl = "year_month string, orders_count bigint, " + ", ".join(
        f"{name} double" for name in GROWTH_INDICATORS
    )
    schema = StructType.fromDDL(
        f"economic_analysis struct<monthly_orders_joined array<struct<{month_ddl}>>>, "
        "metrics struct<total_customers bigint, total_items bigint>, "
        "delivery_stats struct<avg_current_delivery_days double>"
    )
    return store.read(RESULTS_COLLECTION, schema).select(
        inline("economic_analysis.monthly_orders_joined"),
        "metrics.*",
        col("delivery_stats.avg_current_delivery_days").alias("avg_delivery_days"),
    )


def etl_result_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result document: timestamp, metrics, economic analysis, delivery stats, warehouses, logs and notes."""
    return analyse(Shop.from_parquet(spark, data_dir))


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run summary: totals, warehouse counts by size and customers per warehouse."""
    shop = Shop.from_parquet(spark, data_dir)
    totals = compute_shop_totals(shop, shop.addresses)

    def compute_size_counts() -> DataFrame:
        allocation = allocate(shop, prepare_stock=False)
        return allocation.sizes.withColumn("n_clusters", lit(allocation.n_clusters))

    return with_scalar_columns(
        *run_concurrently(
            spark, compute_size_counts, lambda: materialize_summary(totals)
        )
    ).select(
        "total_customers",
        "total_items",
        "n_clusters",
        "total_warehouses",
        "n_large",
        "n_medium",
        "n_small",
        customers_per_warehouse(),
        lit(CLUSTERING_METHOD).alias("clustering_method"),
    )


def metrics_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the run's key metrics in one row: totals, delivery statistics, indicator correlations and order trend.

    Also writes ``report`` (with a UTC ``timestamp``) and ``monthly_orders`` (with indicators) to ``target``.
    """
    metrics = measure(Shop.from_parquet(spark, data_dir))
    timestamped_report = metrics.headline().withColumn(
        "timestamp", lit(metrics.timestamp)
    )
    report, _ = deliver(
        target,
        "metrics",
        report=timestamped_report,
        monthly_orders=metrics.economy.months,
    )
    return report.drop("timestamp")


def _check_inputs_not_overwritten(
    paths: Mapping[str, CsvPaths], store: DocumentStore
) -> None:
    output_dirs = tuple(
        files.qualify_path(store.spark, files.child_path(store.folder, name)) + "/"
        for name in COLLECTIONS
    )
    for table_paths in paths.values():
        for path in as_path_list(table_paths):
            if (files.qualify_path(store.spark, path) + "/").startswith(output_dirs):
                raise ValueError(
                    f"publishing to {store.folder} would replace the input {path}"
                )
