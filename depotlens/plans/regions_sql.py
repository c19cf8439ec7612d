"""DuckDB SQL reference queries for the regional planning jobs."""

from depotlens.plans.common_sql import (
    ACTIVITY_CTE,
    CLEAN_CTES,
    ORDER_LINE_CTES,
    ORDER_CTES,
    POINT_CTES,
    REGION_CTES,
    TRIMMING_CTES,
    trend_fit_cte,
    build_query,
)

_REGIONAL = (CLEAN_CTES, POINT_CTES, REGION_CTES)
_TRIMMED = (*_REGIONAL, TRIMMING_CTES)


def _thousandths_sql(correlation: str) -> str:
    return f"round(1000 * least(greatest(coalesce({correlation}, 0), 0), 1))::BIGINT"


REGION_CENTROIDS = build_query(
    *_TRIMMED,
    select="""
SELECT region, n_points, latitude, longitude, round(radius, 6) AS radius_p95, round(max(distance), 6) AS max_distance
FROM distances JOIN centres USING (region) JOIN radii USING (region) GROUP BY ALL""",
)

REGION_OUTLIERS = build_query(
    *_TRIMMED,
    select="""
SELECT region, zip, lat AS latitude, lng AS longitude, count(*) AS n_points, distance, radius AS radius_p95
FROM distances JOIN radii USING (region) WHERE distance > radius GROUP BY ALL""",
)

REGION_CLUSTER_LOG = build_query(
    *_TRIMMED,
    select="""
SELECT region, latitude AS lat_mean, longitude AS lon_mean, outliers_removed, customer_count AS total_customers,
       density_ratio, CASE WHEN ratio > 0.08 THEN 3 ELSE 0 END AS subclusters
FROM active""",
)

REGION_WAREHOUSES = build_query(
    *_TRIMMED,
    select="""
SELECT region, latitude, longitude, customer_count, density_ratio, warehouse_size, improvement_pct,
       ratio > 0.08 AS needs_split
FROM active""",
)

WAREHOUSE_SIZE_SUMMARY = build_query(
    *_TRIMMED,
    select="""
SELECT *, total_customers // nullif(total_warehouses, 0) AS avg_customers_per_warehouse
FROM (SELECT count(*) FILTER (warehouse_size = 'large') AS n_large,
             count(*) FILTER (warehouse_size = 'medium') AS n_medium,
             count(*) FILTER (warehouse_size = 'small') AS n_small,
             count(*) AS total_warehouses, (SELECT count(*) FROM clean_customers) AS total_customers
      FROM active)""",
)

WAREHOUSE_GROWTH_PROJECTION = build_query(
    *_TRIMMED,
    ACTIVITY_CTE,
    f"""
growth AS (
    SELECT 5 * {_thousandths_sql("r_econ_act")} - 2 * {_thousandths_sql("r_peo_debt")}
           - {_thousandths_sql("r_inflation")} - {_thousandths_sql("r_interest_rate")} AS per_10000
    FROM activity)""",
    select="""
SELECT region, customer_count, per_10000 / 10000 AS growth_factor,
       customer_count * (10000 + per_10000) // 10000 AS customers_1y,
       customer_count * (10000 + per_10000) * (10000 + per_10000) // 100000000 AS customers_2y
FROM active, growth""",
)

REGION_DEMAND = build_query(
    *_REGIONAL,
    ORDER_LINE_CTES,
    select="""
SELECT region, count(*) AS n_lines, sum(n_points)::BIGINT AS n_weighted_lines,
       count(DISTINCT customer_id) AS n_buyers, count(DISTINCT product_id) AS n_products
FROM lines JOIN members USING (customer_id) GROUP BY region""",
)

REGION_TOP_PRODUCTS = build_query(
    *_REGIONAL,
    ORDER_LINE_CTES,
    select="""
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY weight DESC, product_id))::INT AS product_rank,
       product_id, weight
FROM (SELECT region, product_id, sum(n_points)::BIGINT AS weight
      FROM lines JOIN members USING (customer_id) WHERE product_id IS NOT NULL GROUP BY region, product_id)
QUALIFY product_rank <= 5""",
)

REGION_ORDER_TRENDS = build_query(
    *_REGIONAL,
    ORDER_CTES,
    trend_fit_cte("dated JOIN members USING (customer_id)", "region"),
    select="SELECT key AS region, n_months, total AS n_orders, slope, trend FROM fits",
)

REGION_DELIVERY_OUTLOOK = build_query(
    *_TRIMMED,
    ORDER_CTES,
    select="""
SELECT region, count(*) AS n_orders, avg(days) AS current_days, improvement_pct,
       current_days * (1 - improvement_pct / 100) AS expected_days
FROM timed JOIN members USING (customer_id) JOIN sized USING (region) GROUP BY region, improvement_pct""",
)

DELIVERY_DISTANCE_FIT = build_query(
    *_REGIONAL,
    ORDER_CTES,
    """
trips AS (
    SELECT region, days, round(sqrt((lat - latitude) ** 2 + (lng - longitude) ** 2), 6) AS way
    FROM timed JOIN members USING (customer_id) JOIN centres USING (region))""",
    select="""
SELECT region, count(*) AS n_orders,
       CASE WHEN n_orders >= 3 AND min(way) < max(way) THEN round(regr_slope(days, way), 6) END AS days_per_degree,
       CASE WHEN n_orders >= 3 AND min(way) < max(way) THEN round(regr_intercept(days, way), 6) END AS base_days
FROM trips GROUP BY region""",
)

UNTRIMMED_REGION_CUSTOMERS = build_query(
    *_REGIONAL,
    select="""
SELECT region, count(DISTINCT customer_id) AS customer_count,
       (SELECT count(DISTINCT customer_id) FROM regional) AS total_customers
FROM regional GROUP BY region""",
)

REGION_POINT_DISTANCES = build_query(
    *_TRIMMED, select="SELECT region, lat, lng, distance FROM distances"
)
