"""DuckDB reference queries for the delivery jobs."""

from depotlens.plans.common_sql import (
    CLEAN_CTES,
    ORDER_CTES,
    QUARTILES,
    SPEED_SHARES,
    STATES_CTE,
    round_ratio_half_even,
    build_query,
)

DELIVERY_REPORT = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    select=f"""
SELECT count(*) AS n_orders, {round_ratio_half_even("sum(days)", "count(*)", 3)} AS avg_delivery_days, {QUARTILES}, {SPEED_SHARES}
FROM rated""",
)

ORDER_DELIVERY_SPEED = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    select="SELECT order_id, customer_id, days AS delivery_days, delivery_speed FROM rated",
)

DELIVERY_STATE_REPORT = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    STATES_CTE,
    select=f"""
FROM (SELECT customer_state, count(*) AS n_orders, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days
      FROM timed JOIN states USING (customer_id) GROUP BY customer_state),
     (SELECT {SPEED_SHARES} FROM rated)""",
)

DELIVERY_SPEED_BY_STATE = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    STATES_CTE,
    select="""
SELECT customer_state, class AS delivery_speed, count(*) FILTER (speed = class) AS n_orders,
       n_orders / count(*) AS share
FROM (SELECT customer_state, delivery_speed AS speed, unnest(['fast', 'medium', 'slow']) AS class
      FROM rated JOIN states USING (customer_id))
GROUP BY customer_state, class""",
)

MONTHLY_DELIVERY_STATS = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    select=f"""
SELECT year_month, count(*) AS n_orders, avg(days) AS avg_delivery_days, {QUARTILES},
       avg((delivery_speed = 'slow')::INT) AS slow_share
FROM rated GROUP BY year_month""",
)

SORTED_DAYS_BY_STATE = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    STATES_CTE,
    select="""
SELECT customer_state, list(days ORDER BY days) AS days FROM timed JOIN states USING (customer_id) GROUP BY 1""",
)
