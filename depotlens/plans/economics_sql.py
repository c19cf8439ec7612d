"""DuckDB SQL reference queries for the monthly order volume jobs."""

from depotlens.plans.common_sql import (
    ACTIVITY_CTE,
    CLEAN_CTES,
    ORDER_CTES,
    STATES_CTE,
    INDICATORS_JOIN,
    finite_or_null,
    trend_fit_cte,
    pearson,
    build_query,
)
from depotlens.sources.schemas import INDICATORS

_INDICATOR_COLUMNS = ", ".join(INDICATORS)
_MONTH_INDEX = "(row_number() OVER (ORDER BY year_month NULLS LAST) - 1)::INT"
_STATE_ORDERS = "dated JOIN states USING (customer_id)"
_NATIONAL_ORDERS = "(SELECT *, 'all' AS nation FROM dated)"


def _gap_fill_ctes(orders: str, key: str) -> str:
    """Build the ``filled`` CTE and its unpivoted form ``filled_values``, which has one row per indicator."""
    finite_exprs = ", ".join(f"{finite_or_null(name)} AS {name}" for name in INDICATORS)
    fill_exprs = ", ".join(
        f"coalesce(last_value({name} IGNORE NULLS) OVER earlier, first_value({name} IGNORE NULLS) OVER later) AS {name}"
        for name in INDICATORS
    )
    return f"""
joined AS (
    SELECT {key}, year_month, orders_count, {finite_exprs}
    FROM (SELECT {key}, year_month, count(*) AS orders_count FROM {orders} GROUP BY ALL) {INDICATORS_JOIN}),
filled AS (
    SELECT {key}, year_month, orders_count, {fill_exprs}
    FROM joined WHERE coalesce(joined.econ_act, joined.inflation, joined.interest_rate) IS NOT NULL
    WINDOW earlier AS (PARTITION BY {key} ORDER BY year_month ROWS UNBOUNDED PRECEDING),
           later AS (PARTITION BY {key} ORDER BY year_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled_values AS (FROM filled UNPIVOT INCLUDE NULLS (value FOR indicator IN ({_INDICATOR_COLUMNS})))"""


MONTHLY_ORDERS = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    select=f"""
SELECT year_month, count(*) AS orders_count, CASE WHEN year_month IS NOT NULL THEN {_MONTH_INDEX} END AS month_idx
FROM parsed_orders GROUP BY year_month""",
)

ECONOMIC_REPORT = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    ACTIVITY_CTE,
    trend_fit_cte(_NATIONAL_ORDERS, "nation"),
    select=f"""
SELECT year_month, orders_count, {_MONTH_INDEX} AS month_idx, {_INDICATOR_COLUMNS}, slope, trend, activity.*
FROM (SELECT year_month, count(*) AS orders_count FROM dated GROUP BY year_month) {INDICATORS_JOIN}, fits, activity""",
)

ECONOMIC_FILLED_REPORT = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    _gap_fill_ctes(_NATIONAL_ORDERS, "nation"),
    trend_fit_cte("dated JOIN filled USING (year_month)", "nation", fewest_months=1),
    select=f"""
SELECT year_month, orders_count, {_MONTH_INDEX} AS month_idx, {_INDICATOR_COLUMNS}, slope, trend FROM filled, fits""",
)

ORDER_INDICATOR_CORRELATIONS = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    _gap_fill_ctes(_NATIONAL_ORDERS, "nation"),
    select=f"""
SELECT indicator, count(value) AS n_months, {pearson("orders_count", "value")} AS r
FROM (SELECT unnest({list(INDICATORS)}) AS indicator) LEFT JOIN filled_values USING (indicator) GROUP BY indicator""",
)

STATE_INDICATOR_CORRELATIONS = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    STATES_CTE,
    _gap_fill_ctes(_STATE_ORDERS, "customer_state"),
    select=f"""
SELECT customer_state, indicator, count(value) AS n_months, round({pearson("orders_count", "value")}, 6) AS r
FROM filled_values GROUP BY customer_state, indicator""",
)

STATE_ORDER_FORECAST = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    STATES_CTE,
    trend_fit_cte(_STATE_ORDERS, "customer_state"),
    select="""
SELECT key AS customer_state, n_months, slope, intercept, trend,
       intercept + slope * (n_months + 11) AS orders_1y, intercept + slope * (n_months + 23) AS orders_2y
FROM fits""",
)
