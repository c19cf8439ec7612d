"""DuckDB SQL reference queries for the demand jobs."""

from depotlens.plans.common_sql import (
    CLEAN_CTES,
    GROWTH_INDICATORS,
    ORDER_LINE_CTES,
    ORDER_CTES,
    STATES_CTE,
    INDICATORS_JOIN,
    finite_or_null,
    trend_fit_cte,
    pearson,
    build_query,
)

_SOLD = "sold AS (FROM dated JOIN clean_order_items USING (order_id) WHERE product_id IS NOT NULL)"
_CALENDAR = "calendar AS (SELECT DISTINCT year_month FROM dated)"

DELIVERED_ORDER_LINES = build_query(
    CLEAN_CTES, ORDER_LINE_CTES, select="SELECT * FROM lines"
)

STATE_CUSTOMER_METRICS = build_query(
    CLEAN_CTES,
    STATES_CTE,
    """
ordered AS (
    SELECT customer_state, count(*) AS n_items
    FROM (SELECT DISTINCT order_id, customer_state FROM raw_orders JOIN states USING (customer_id))
    JOIN clean_order_items USING (order_id) GROUP BY customer_state)""",
    select="""
SELECT customer_state, count(*) AS total_customers, coalesce(max(n_items), 0) AS total_items,
       total_items / total_customers AS items_per_customer_avg
FROM clean_customers LEFT JOIN ordered USING (customer_state)
WHERE customer_state IS NOT NULL GROUP BY customer_state""",
)

PRODUCT_DEMAND_TRENDS = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    _SOLD,
    trend_fit_cte("sold", "product_id"),
    select="SELECT key AS product_id, n_months, total AS n_lines, slope, trend FROM fits",
)

PRODUCT_PRICE_SERIES_FILLED = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    _SOLD,
    _CALENDAR,
    "observed AS (SELECT product_id, year_month, avg(price) AS seen FROM sold WHERE isfinite(price) GROUP BY ALL)",
    """
grid AS (
    SELECT product_id, year_month, seen,
           last_value(seen IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY year_month) AS earlier,
           last_value(seen IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY year_month DESC) AS later
    FROM (FROM (SELECT DISTINCT product_id FROM observed), calendar)
    LEFT JOIN observed USING (product_id, year_month))""",
    select="""
SELECT product_id, year_month, coalesce(earlier, later) AS price,
       CASE WHEN seen IS NOT NULL THEN 'observed' WHEN earlier IS NOT NULL THEN 'forward'
            ELSE 'backward' END AS fill_kind
FROM grid""",
)

CATEGORY_INDICATOR_CORRELATIONS = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    _SOLD,
    _CALENDAR,
    f"""
counts AS (
    SELECT product_category_name, year_month, count(*) AS n
    FROM sold JOIN (SELECT DISTINCT product_id, product_category_name FROM raw_products) USING (product_id)
    WHERE product_category_name IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT product_category_name, coalesce(n, 0) AS n_lines, {", ".join(GROWTH_INDICATORS)}
    FROM (FROM (SELECT DISTINCT product_category_name FROM counts), calendar)
    LEFT JOIN counts USING (product_category_name, year_month) {INDICATORS_JOIN})""",
    select=f"""
SELECT product_category_name, indicator, count({finite_or_null("value")}) AS n_months,
       round({pearson("n_lines", finite_or_null("value"))}, 6) AS r
FROM grid UNPIVOT INCLUDE NULLS (value FOR indicator IN ({", ".join(GROWTH_INDICATORS)}))
GROUP BY product_category_name, indicator""",
)

LINES_BY_STATE_AND_PRODUCT = build_query(
    CLEAN_CTES,
    STATES_CTE,
    select="""
SELECT customer_state, product_id, count(*) AS n_lines,
       (sum(count(*)) OVER (PARTITION BY customer_state))::BIGINT AS state_lines
FROM clean_orders JOIN states USING (customer_id) JOIN clean_order_items USING (order_id)
WHERE product_id IS NOT NULL GROUP BY customer_state, product_id""",
)
