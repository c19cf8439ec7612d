"""DuckDB SQL reference queries for the cleaning and storage jobs."""

from depotlens.plans.common_sql import (
    CLEAN_CTES,
    POINT_CTES,
    build_query,
    parse_timestamp_sql,
)
from depotlens.plans.ingestion_sql import IS_DELIVERED, field, records
from depotlens.sources.schemas import ORDER_TIMESTAMP_COLUMNS, SCHEMAS, TABLES


def _row_reconciliation_sql(table: str) -> str:
    filtered_source = (
        "raw_orders WHERE order_status = 'delivered'"
        if table == "orders"
        else f"raw_{table}"
    )
    return f"""
SELECT '{table}' AS table_name, rows_read, rows_read - n_passed AS rows_filtered,
       n_passed - n_distinct AS rows_repeated, n_distinct - rows_kept AS rows_empty, rows_kept
FROM (SELECT (SELECT count(*) FROM raw_{table}) AS rows_read, (SELECT count(*) FROM {filtered_source}) AS n_passed,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {filtered_source})) AS n_distinct,
             (SELECT count(*) FROM clean_{table}) AS rows_kept)"""


_TYPED_TIMES = ", ".join(
    f"{parse_timestamp_sql(name)} AS {name}" for name in ORDER_TIMESTAMP_COLUMNS
)
_VALID_TEXTS = ", ".join(
    f"CASE WHEN {parse_timestamp_sql(name)} IS NOT NULL THEN {name} END AS {name}"
    for name in ORDER_TIMESTAMP_COLUMNS
)

CLEAN_CATALOG = build_query(
    CLEAN_CTES, select="\nUNION ALL".join(map(_row_reconciliation_sql, TABLES))
)

CLEAN_GEOLOCATION = build_query(
    CLEAN_CTES,
    POINT_CTES,
    select="""
SELECT zip AS geolocation_zip_code_prefix, lat AS geolocation_lat, lng AS geolocation_lng, geolocation_city,
       region AS geolocation_state
FROM positions""",
)

CLEAN_ORDERS = build_query(
    CLEAN_CTES,
    select=f"""
SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS year_month
FROM (SELECT order_id, customer_id, order_status, {_TYPED_TIMES} FROM clean_orders)""",
)

EXPORT_ORDERS_TEXT = build_query(
    CLEAN_CTES,
    select=f"SELECT order_id, customer_id, order_status, {_VALID_TEXTS} FROM clean_orders",
)

UPSERT_ORDER_EXPORTS = build_query(
    CLEAN_CTES,
    records("dataset = 'orders'"),
    f"""
winners AS (
    SELECT {", ".join(f"{field(name)} AS {name}" for name in SCHEMAS["orders"].names)}, {IS_DELIVERED} AS is_stored
    FROM accepted WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC, line_no DESC) = 1)""",
    select="""
SELECT * FROM clean_orders ANTI JOIN winners USING (order_id)
UNION ALL SELECT * EXCLUDE (is_stored) FROM winners WHERE is_stored""",
)
