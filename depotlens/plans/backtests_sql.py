"""DuckDB reference queries for the backtest jobs."""

from depotlens.plans.common_sql import (
    CLEAN_CTES,
    ORDER_CTES,
    POINT_CTES,
    REGION_CTES,
    finite_or_null,
    pearson,
    build_query,
)

STOCK_PLAN_BACKTEST = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    POINT_CTES,
    REGION_CTES,
    """
listings AS (SELECT product_id, count(*) AS n_listings FROM clean_products GROUP BY product_id),
sold AS MATERIALIZED (
    SELECT region, year(bought)::INT AS purchase_year, order_no, product_id,
           n_points * coalesce(n_listings, 1) AS weight
    FROM (SELECT *, row_number() OVER () AS order_no FROM dated)
    JOIN clean_order_items USING (order_id) JOIN members USING (customer_id) LEFT JOIN listings USING (product_id)),
earlier AS (
    SELECT y.region, y.purchase_year, product_id, sum(weight) AS weight
    FROM (SELECT DISTINCT region, purchase_year FROM sold) y
    JOIN sold ON sold.region = y.region AND sold.purchase_year < y.purchase_year
    WHERE product_id IS NOT NULL GROUP BY ALL),
stocks AS (
    SELECT region, purchase_year, list(product_id ORDER BY weight DESC, product_id)[:5] AS stock
    FROM earlier GROUP BY region, purchase_year),
baskets AS (
    SELECT region, purchase_year, stock, count(*) AS n, count(*) FILTER (list_contains(stock, product_id)) AS n_filled
    FROM sold LEFT JOIN stocks USING (region, purchase_year) GROUP BY region, purchase_year, stock, order_no)""",
    select="""
SELECT region, purchase_year, coalesce(stock, []) AS stock, sum(n)::BIGINT AS n_lines, count(*) AS n_orders,
       sum(n_filled)::BIGINT AS n_lines_filled, count(*) FILTER (n_filled = n) AS n_orders_filled
FROM baskets GROUP BY ALL""",
)


def _thousandths_sql(name: str) -> str:
    r = pearson(finite_or_null("econ_act"), finite_or_null(name))
    return f"greatest(coalesce(round_even(1000 * ({r}), 0), 0), 0)::BIGINT"


GROWTH_PROJECTION_BACKTEST = build_query(
    CLEAN_CTES,
    ORDER_CTES,
    POINT_CTES,
    REGION_CTES,
    rf"""
years AS (SELECT DISTINCT year(bought)::INT AS base_year FROM dated),
months AS (
    SELECT *, try_cast(date[7:] AS INT) AS year
    FROM raw_economic_indicators WHERE regexp_full_match(date, '01/(0[1-9]|1[0-2])/\d{{4}}')),
growth AS (
    SELECT base_year, 5 * {_thousandths_sql("econ_act")} - 2 * {_thousandths_sql("peo_debt")}
                      - {_thousandths_sql("inflation")} - {_thousandths_sql("interest_rate")} AS per_myriad
    FROM years LEFT JOIN months ON year <= base_year GROUP BY base_year),
buyers AS (
    SELECT region, base_year, count(DISTINCT customer_id) FILTER (year(bought) <= base_year) AS customer_count,
           count(DISTINCT customer_id) FILTER (year(bought) <= base_year + 1) AS after_1y,
           count(DISTINCT customer_id) FILTER (year(bought) <= base_year + 2) AS after_2y
    FROM dated JOIN members USING (customer_id), years GROUP BY region, base_year)""",
    select="""
SELECT region, base_year, customer_count, per_myriad / 10000 AS growth_factor,
       customer_count * (10000 + per_myriad) // 10000 AS projected_1y,
       customer_count * (10000 + per_myriad) * (10000 + per_myriad) // 100000000 AS projected_2y,
       CASE WHEN (SELECT max(bought) FROM dated) >= make_date(base_year + 1, 12, 31) THEN after_1y END AS actual_1y,
       CASE WHEN (SELECT max(bought) FROM dated) >= make_date(base_year + 2, 12, 31) THEN after_2y END AS actual_2y
FROM buyers JOIN growth USING (base_year) WHERE customer_count > 0""",
)
