"""DuckDB reference queries for the final output of the order streaming jobs."""

from depotlens.plans.common_sql import (
    CLEAN_CTES,
    ORDER_CTES,
    INDICATORS_JOIN,
    build_query,
)
from depotlens.plans.delivery_sql import DELIVERY_STATE_REPORT

CLEAN_ORDER_ROWS = build_query(CLEAN_CTES, select="SELECT * FROM clean_orders")

MONTHS_WITH_INDICATORS = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    select=f"""
SELECT year_month, orders_count, econ_act, peo_debt, inflation, interest_rate
FROM (SELECT year_month, count(*) AS orders_count FROM dated GROUP BY year_month) {INDICATORS_JOIN}""",
)

DELIVERY_BY_STATE = f"SELECT customer_state, n_orders, mean_days, median_days FROM ({DELIVERY_STATE_REPORT})"

MATCHED_ORDER_LINES = build_query(
    CLEAN_CTES,
    select="""
SELECT order_id, customer_id, order_purchase_timestamp, order_item_id, product_id, price
FROM clean_orders JOIN clean_order_items USING (order_id)""",
)
