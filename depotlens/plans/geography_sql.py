"""DuckDB SQL reference queries for the geocoding jobs."""

from depotlens.plans.common_sql import CLEAN_CTES, POINT_CTES, REGION_CTES, build_query

CUSTOMER_POINTS = build_query(
    CLEAN_CTES,
    POINT_CTES,
    select="""
SELECT zip, lat AS latitude, lng AS longitude, count(*) AS n_points, count(DISTINCT customer_id) AS n_customers
FROM points GROUP BY zip, lat, lng""",
)

GEOCODE_CUSTOMERS = build_query(
    CLEAN_CTES,
    POINT_CTES,
    select="""
SELECT customer_id, count(lat) AS n_points, avg(lat) AS latitude, avg(lng) AS longitude
FROM clean_customers LEFT JOIN positions ON customer_zip_code_prefix = zip
WHERE customer_id IS NOT NULL GROUP BY customer_id""",
)

GEOCODE_SELLERS = build_query(
    CLEAN_CTES,
    POINT_CTES,
    select="""
SELECT seller_id, seller_zip_code_prefix AS zip, seller_city, seller_state,
       count(lat) AS n_positions, avg(lat) AS latitude, avg(lng) AS longitude
FROM clean_sellers LEFT JOIN positions ON seller_zip_code_prefix = positions.zip GROUP BY 1, 2, 3, 4""",
)

CUSTOMER_NEAREST_SITE = build_query(
    CLEAN_CTES,
    POINT_CTES,
    REGION_CTES,
    """
homes AS (SELECT customer_id, avg(lat) AS lat, avg(lng) AS lng FROM regional WHERE customer_id IS NOT NULL GROUP BY 1),
trips AS (
    SELECT customer_id, region, sqrt((lat - latitude) ** 2 + (lng - longitude) ** 2) AS way FROM homes, centres)""",
    select="""
SELECT customer_id, region AS site_region, round(way, 6) AS distance
FROM trips QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY way, region) = 1""",
)
