"""DuckDB SQL reference query for the metrics report."""

from depotlens.plans.common_sql import (
    ACTIVITY_CTE,
    CLEAN_CTES,
    ORDER_CTES,
    QUARTILES,
    SPEED_SHARES,
    trend_fit_cte,
    round_ratio_half_even,
    build_query,
)

METRICS_REPORT = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    ACTIVITY_CTE,
    trend_fit_cte("(SELECT *, 'all' AS nation FROM dated)", "nation"),
    f"""
totals AS (
    SELECT (SELECT count(*) FROM clean_customers) AS total_customers,
           (SELECT count(*) FROM clean_order_items) AS total_items),
delivery AS (
    SELECT {round_ratio_half_even("sum(days)", "count(*)", 3)} AS avg_delivery_days, {QUARTILES}, {SPEED_SHARES} FROM rated)""",
    select=f"""
SELECT totals.*, {round_ratio_half_even("total_items", "total_customers", 2)} AS items_per_customer_avg, delivery.*, activity.*,
       (SELECT slope FROM fits) AS slope, (SELECT trend FROM fits) AS trend
FROM totals, delivery, activity""",
)
