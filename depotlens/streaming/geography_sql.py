"""DuckDB reference queries for the final output of the customer and geolocation streaming jobs."""

from depotlens.plans.common_sql import CLEAN_CTES, POINT_CTES, build_query
from depotlens.plans.regions_sql import UNTRIMMED_REGION_CUSTOMERS

UNTRIMMED_REGION_SIZES = f"""
SELECT region, customer_count, customer_count / total_customers AS density_ratio,
       CASE WHEN density_ratio > 0.04 THEN 'large' WHEN density_ratio > 0.015 THEN 'medium' ELSE 'small' END
           AS warehouse_size,
       density_ratio > 0.08 AS needs_split
FROM ({UNTRIMMED_REGION_CUSTOMERS}) WHERE customer_count > 0"""

ZIP_CENTROIDS = build_query(
    CLEAN_CTES,
    POINT_CTES,
    select="""
SELECT zip, count(*) FILTER (is_valid) AS n_positions, count(*) FILTER (NOT is_valid) AS n_invalid,
       avg(lat) FILTER (is_valid) AS latitude, avg(lng) FILTER (is_valid) AS longitude
FROM (SELECT *, lat IS NOT NULL AND lng IS NOT NULL AS is_valid FROM recorded) WHERE zip IS NOT NULL GROUP BY zip""",
)
