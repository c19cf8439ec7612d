"""DuckDB SQL reference queries for the data quality jobs."""

from depotlens.plans.common_sql import (
    CLEAN_CTES,
    ORDER_LINE_CTES,
    POINT_CTES,
    build_query,
    parse_timestamp_sql,
)
from depotlens.sources.schemas import ORDER_TIMESTAMP_COLUMNS, SCHEMAS


def _key_conflicts_sql(table: str, key: str) -> str:
    columns = SCHEMAS[table].names
    conflict_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
        for column in columns
    )
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_rows,
       count(DISTINCT row({", ".join(columns)})) AS n_versions, concat_ws(',', {conflict_exprs}) AS differing_columns
FROM raw_{table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING n_versions > 1"""


def _join_coverage_sql(
    join_name: str, left: str, left_key: str, right: str, right_key: str
) -> str:
    return f"""
SELECT '{join_name}' AS link, count(*) AS n_left, count(*) - count(key) AS n_null_key,
       count(key) FILTER (n = 0) AS n_unmatched, count(*) FILTER (n > 0) AS n_matched,
       coalesce(sum(n), 0)::BIGINT AS n_pairs, coalesce(max(n), 0) AS max_matches
FROM (SELECT l.{left_key} AS key, (SELECT count(*) FROM clean_{right} r WHERE r.{right_key} = l.{left_key}) AS n
      FROM clean_{left} l)"""


ORDER_STATUS_COUNTS = """
SELECT order_status, count(*) AS n_rows, order_status IS NOT DISTINCT FROM 'delivered' AS kept,
       (SELECT count(*) FROM raw_orders) AS total_rows, count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders GROUP BY order_status"""

TIMESTAMP_VALIDATION = rf"""
SELECT order_id, column_name, bad_text,
       CASE WHEN bad_text = '' THEN 'empty'
            WHEN regexp_full_match(bad_text, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'impossible'
            ELSE 'layout' END AS reason,
       count(*) AS n_rows
FROM raw_orders UNPIVOT (bad_text FOR column_name IN ({", ".join(ORDER_TIMESTAMP_COLUMNS)}))
WHERE {parse_timestamp_sql("bad_text")} IS NULL GROUP BY ALL"""

CONFLICTING_KEYS = "\nUNION ALL".join(
    [
        _key_conflicts_sql("orders", "order_id"),
        _key_conflicts_sql("customers", "customer_id"),
        _key_conflicts_sql("products", "product_id"),
        _key_conflicts_sql("sellers", "seller_id"),
    ]
)

JOIN_COVERAGE_AUDIT = build_query(
    CLEAN_CTES,
    select="\nUNION ALL".join(
        [
            _join_coverage_sql(
                "customers_geolocation",
                "customers",
                "customer_zip_code_prefix",
                "geolocation",
                "geolocation_zip_code_prefix",
            ),
            _join_coverage_sql(
                "orders_items", "orders", "order_id", "order_items", "order_id"
            ),
            _join_coverage_sql(
                "items_products", "order_items", "product_id", "products", "product_id"
            ),
            _join_coverage_sql(
                "orders_customers", "orders", "customer_id", "customers", "customer_id"
            ),
        ]
    ),
)

ALLOCATION_COVERAGE_CHECK = build_query(
    CLEAN_CTES,
    POINT_CTES,
    ORDER_LINE_CTES,
    """
counts AS (
    SELECT count(*) AS n_points, count(DISTINCT customer_id) AS n_located_customers,
           (SELECT count(*) FROM lines) AS n_lines,
           (SELECT count(*) FROM lines SEMI JOIN points USING (customer_id)) AS n_located_lines,
           least(greatest(floor(sqrt(count(*)) / 15), 30), 120) AS wanted
    FROM points)""",
    select="""
SELECT * EXCLUDE (wanted),
       (CASE WHEN n_points < wanted THEN greatest(5, n_points // 2) ELSE wanted END)::INT AS n_clusters,
       n_points > 0 AND n_located_lines > 0 AS passed
FROM counts""",
)
