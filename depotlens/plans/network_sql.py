"""DuckDB SQL reference queries for the regional warehouse network jobs."""

from depotlens.plans.common_sql import (
    CLEAN_CTES,
    ORDER_CTES,
    POINT_CTES,
    REGION_CTES,
    round_ratio_half_even,
    build_query,
    parse_timestamp_sql,
)
from depotlens.plans.ingestion_sql import (
    INGEST_CUSTOMERS_CSV,
    addresses,
    field,
    records,
)
from depotlens.plans.regions_sql import REGION_TOP_PRODUCTS, REGION_WAREHOUSES
from depotlens.plans.storage_sql import UPSERT_ORDER_EXPORTS
from depotlens.sources.schemas import GEOLOCATION_ZIP, SCHEMAS

_SERVED = """
homes AS (SELECT customer_id, avg(lat) AS lat, avg(lng) AS lng FROM regional WHERE customer_id IS NOT NULL GROUP BY 1),
served AS (
    SELECT homes.*, region AS site_region, sqrt((lat - latitude) ** 2 + (lng - longitude) ** 2) AS from_site
    FROM homes, centres QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY from_site, region) = 1)"""

SHIPPING_DISTANCE_SAVINGS = build_query(
    CLEAN_CTES,
    POINT_CTES,
    REGION_CTES,
    _SERVED,
    """
origins AS (
    SELECT seller_id, avg(lat) AS seller_lat, avg(lng) AS seller_lng
    FROM clean_sellers JOIN positions ON seller_zip_code_prefix = zip WHERE region IS NOT NULL GROUP BY seller_id),
trips AS (
    SELECT site_region, from_site, sqrt((lat - seller_lat) ** 2 + (lng - seller_lng) ** 2) AS from_seller
    FROM clean_orders JOIN clean_order_items USING (order_id) JOIN served USING (customer_id)
    LEFT JOIN origins USING (seller_id))""",
    select=f"""
SELECT site_region, count(*) AS n_lines, count(from_seller) AS n_compared,
       round_even(avg(from_seller), 6) AS seller_distance,
       round_even(avg(from_site) FILTER (from_seller IS NOT NULL), 6) AS site_distance,
       {round_ratio_half_even("count(*) FILTER (from_seller - from_site > 0.000001)", "count(from_seller)", 6)} AS closer_share
FROM trips GROUP BY site_region""",
)

WAREHOUSE_PEAK_LOAD = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    POINT_CTES,
    REGION_CTES,
    _SERVED,
    f"""
spans AS MATERIALIZED (
    SELECT site_region, year_month, bought, {parse_timestamp_sql("order_delivered_customer_date")} AS received
    FROM dated JOIN clean_order_items USING (order_id) JOIN served USING (customer_id) WHERE bought < received),
instants AS (
    SELECT site_region, year_month, bought AS instant FROM spans
    UNION SELECT site_region, year_month, date_trunc('month', bought)::TIMESTAMP FROM spans),
loads AS (
    SELECT i.site_region, i.year_month, instant, count(*) AS under_way
    FROM instants i JOIN spans s ON s.site_region = i.site_region AND bought <= instant AND instant < received
    GROUP BY ALL),
intake AS (SELECT site_region, year_month, count(*) AS n_lines FROM spans GROUP BY ALL)""",
    select="""
SELECT site_region, year_month, n_lines, under_way AS peak_lines, instant AS peak_at
FROM loads JOIN intake USING (site_region, year_month)
QUALIFY row_number() OVER (PARTITION BY site_region, year_month ORDER BY under_way DESC, instant) = 1""",
)

_STOCKED_SITES = f"""
SELECT sites.*, coalesce(stock, []) AS stock
FROM ({REGION_WAREHOUSES}) sites LEFT JOIN (
    SELECT region, list(product_id ORDER BY product_rank) AS stock FROM ({REGION_TOP_PRODUCTS}) GROUP BY region
) USING (region)"""

_LATER_POSITIONS = build_query(
    records("dataset = 'geolocation'"),
    addresses(GEOLOCATION_ZIP),
    select=f"""
SELECT {GEOLOCATION_ZIP}, {", ".join(map(field, SCHEMAS["geolocation"].names[1:]))}
FROM addresses WHERE {GEOLOCATION_ZIP} IS NOT NULL""",
)


def _rewrite_for_merged_tables(query: str) -> str:
    for table_name in ("orders", "customers", "geolocation"):
        query = query.replace(f"raw_{table_name}", f"merged_{table_name}")
    return query


REFRESH_WAREHOUSE_PLAN = build_query(
    f"""
merged_orders AS MATERIALIZED (SELECT * REPLACE ('delivered' AS order_status) FROM ({UPSERT_ORDER_EXPORTS})),
moves AS MATERIALIZED (
    SELECT {", ".join(SCHEMAS["customers"].names)} FROM ({INGEST_CUSTOMERS_CSV}) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC, line_no DESC) = 1),
merged_customers AS MATERIALIZED (FROM raw_customers ANTI JOIN moves USING (customer_id) UNION ALL FROM moves),
merged_geolocation AS MATERIALIZED (FROM raw_geolocation UNION ALL ({_LATER_POSITIONS})),
earlier AS MATERIALIZED ({_STOCKED_SITES}),
later AS MATERIALIZED ({_rewrite_for_merged_tables(_STOCKED_SITES)}),
compared AS (
    SELECT region, a, b, round(sqrt((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2), 6) AS way,
           [p FOR p IN coalesce(b.stock, []) IF NOT list_contains(coalesce(a.stock, []), p)] AS stock_added,
           [p FOR p IN coalesce(a.stock, []) IF NOT list_contains(coalesce(b.stock, []), p)] AS stock_dropped
    FROM earlier a FULL JOIN later b USING (region))""",
    select="""
SELECT region,
       [change FOR change IN [
           if(a.stock IS NULL, 'appeared', NULL), if(b.stock IS NULL, 'vanished', NULL), if(way > 0.001, 'moved', NULL),
           if(a.warehouse_size <> b.warehouse_size, 'resized', NULL),
           if(list_sort(a.stock) <> list_sort(b.stock), 'restocked', NULL)
       ] IF change IS NOT NULL] AS changes,
       coalesce(b.latitude, a.latitude) AS latitude, coalesce(b.longitude, a.longitude) AS longitude,
       way AS moved_degrees, a.customer_count AS customers_before, b.customer_count AS customers_after,
       a.warehouse_size AS size_before, b.warehouse_size AS size_after, stock_added, stock_dropped
FROM compared""",
)
