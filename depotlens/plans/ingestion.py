"""Jobs that validate and ingest incremental CSV files received after the initial export.

``quarantine`` is a new directory for rejected lines or files. It defaults to a persistent path in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators.cleaning import with_timestamps
from depotlens.operators.delivery import DELIVERY_TIMES
from depotlens.operators.geocoding import with_valid_coordinates
from depotlens.sources.export_lines import ExportFiles
from depotlens.sources.schemas import CUSTOMER_ZIP, GEOLOCATION_ZIP
from depotlens.sources.scratch import new_persistent_path


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header validity and its counts of complete, short, empty and malformed lines."""
    return ExportFiles.from_parquet(spark, data_dir).audit()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its lines, to identify numeric columns and detect schema drift."""
    return ExportFiles.from_parquet(spark, data_dir).inferred_types()


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that ingestion would reject, with location and reason, for reporting to the data producer."""
    return ExportFiles.from_parquet(spark, data_dir).rejected()


def ingest_orders_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Ingest delivered orders and parse their timestamps. Malformed lines are written to ``quarantine``."""
    exports = ExportFiles.from_parquet(spark, data_dir).of("orders")
    _write_quarantine(exports.rejected(), quarantine)
    delivered = with_timestamps(exports.orders().filter("is_delivered"), DELIVERY_TIMES)
    return delivered.select(
        "file_id", "line_no", "order_id", "customer_id", "order_status", *DELIVERY_TIMES
    )


def ingest_customers_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Ingest customer rows, detecting each file's zip column. Files without one are listed in ``quarantine``."""
    loaded = ExportFiles.from_parquet(spark, data_dir).addresses(
        "customers", CUSTOMER_ZIP
    )
    _write_quarantine(loaded.rejected_files, quarantine)
    return loaded.rows


def ingest_geolocation_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Ingest valid geolocation coordinates as numbers. Files without a zip column are listed in ``quarantine``."""
    loaded = ExportFiles.from_parquet(spark, data_dir).addresses(
        "geolocation", GEOLOCATION_ZIP
    )
    _write_quarantine(loaded.rejected_files, quarantine)
    return with_valid_coordinates(loaded.rows)


def _write_quarantine(rejected: DataFrame, quarantine: str | None) -> None:
    rejected.write.parquet(
        quarantine or new_persistent_path(rejected.sparkSession, "quarantine")
    )
