"""DuckDB SQL reference queries for the CSV ingestion jobs."""

from depotlens.plans.common_sql import (
    DECIMAL_PATTERN,
    parse_number_sql,
    build_query,
    parse_timestamp_sql,
)

_FIELD = '("([^"]|"")*"|[^",]*)'
_UNQUOTED = """CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END"""
_MISSING = "('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None')"


def records(condition: str = "true") -> str:
    """Build the ``headers``, ``data_lines`` and ``accepted`` CTEs for the export lines matching ``condition``."""
    return f"""
parsed AS (
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*')
                   THEN [{_UNQUOTED} FOR f IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)] END AS texts
    FROM raw_export_lines WHERE {condition}),
headers AS (SELECT file_id, texts AS header FROM parsed WHERE line_no = 1 AND texts IS NOT NULL),
data_lines AS (
    SELECT *, [CASE WHEN f NOT IN {_MISSING} THEN f END FOR f IN texts] AS fields,
           CASE WHEN coalesce(line_text, '') = '' THEN 'empty' WHEN header IS NULL THEN 'no_valid_header'
                WHEN texts IS NULL THEN 'invalid_quoting' WHEN len(texts) > len(header) THEN 'too_many_fields'
                WHEN len(texts) < len(header) THEN 'short' ELSE 'complete' END AS status
    FROM parsed LEFT JOIN headers USING (file_id) WHERE line_no <> 1),
accepted AS (FROM data_lines WHERE status IN ('short', 'complete'))"""


def field(name: str) -> str:
    """Return a SQL expression that extracts a field from an accepted line by header name."""
    return f"fields[list_position(header, '{name}')]"


def addresses(zip_col: str) -> str:
    return rf"""
named AS (
    SELECT *, CASE WHEN list_contains(header, '{zip_col}') THEN '{zip_col}'
                   ELSE [name FOR name IN header IF contains(name, 'zip')][1] END AS zip_column
    FROM accepted WHERE list_count(fields) > 0),
addresses AS (
    SELECT *, try_cast(regexp_extract(fields[list_position(header, zip_column)], '^(\d{{1,18}})(\.0)?$', 1) AS BIGINT)
              AS {zip_col}
    FROM named WHERE zip_column IS NOT NULL)"""


IS_DELIVERED = f"(NOT list_contains(header, 'order_status') OR {field('order_status')} = 'delivered')"

CSV_FILE_AUDIT = build_query(
    records(),
    select="""
SELECT file_id, headers.header IS NOT NULL AS header_ok, len(headers.header)::INT AS n_columns,
       count(status) AS n_lines, count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status NOT IN ('empty', 'short', 'complete')) AS n_rejected,
       count(*) FILTER (status = 'short') AS n_short, count(*) FILTER (status = 'complete') AS n_complete,
       header_ok AND n_rejected = 0 AS loadable
FROM (SELECT DISTINCT file_id FROM parsed) LEFT JOIN headers USING (file_id) LEFT JOIN data_lines USING (file_id)
GROUP BY file_id, headers.header""",
)

CSV_SCHEMA_INFERENCE = build_query(
    records(),
    """
cells AS (
    SELECT file_id, column_no, column_name, line_no, fields[column_no] AS value
    FROM (SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no FROM headers)
    LEFT JOIN accepted USING (file_id))""",
    select=rf"""
SELECT file_id, column_no, column_name, count(value) AS n_values, count(line_no) - count(value) AS n_null,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN n_null = 0 AND bool_and(regexp_full_match(value, '[+-]?\d{{1,18}}')) THEN 'bigint'
            WHEN coalesce(bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')), true) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_id, column_no, column_name""",
)

CSV_REJECTED_LINES = build_query(
    records(),
    select="""
SELECT file_id, line_no, status AS reason, line_text
FROM data_lines WHERE status NOT IN ('empty', 'short', 'complete')""",
)

INGEST_ORDERS_CSV = build_query(
    records("dataset = 'orders'"),
    select=f"""
SELECT file_id, line_no, {field("order_id")} AS order_id, {field("customer_id")} AS customer_id,
       {field("order_status")} AS order_status,
       {parse_timestamp_sql(field("order_purchase_timestamp"))} AS order_purchase_timestamp,
       {parse_timestamp_sql(field("order_delivered_customer_date"))} AS order_delivered_customer_date
FROM accepted WHERE list_count(fields) > 0 AND {IS_DELIVERED}""",
)

INGEST_CUSTOMERS_CSV = build_query(
    records("dataset = 'customers'"),
    addresses("customer_zip_code_prefix"),
    select=f"""
SELECT file_id, line_no, zip_column, customer_zip_code_prefix, {field("customer_id")} AS customer_id,
       {field("customer_city")} AS customer_city, {field("customer_state")} AS customer_state
FROM addresses""",
)

INGEST_GEOLOCATION_CSV = build_query(
    records("dataset = 'geolocation'"),
    addresses("geolocation_zip_code_prefix"),
    select=f"""
SELECT file_id, line_no, zip_column, geolocation_zip_code_prefix,
       {parse_number_sql(field("geolocation_lat"))} AS geolocation_lat,
       {parse_number_sql(field("geolocation_lng"))} AS geolocation_lng,
       {field("geolocation_city")} AS geolocation_city, {field("geolocation_state")} AS geolocation_state
FROM addresses WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL""",
)
