"""DuckDB common table expressions (CTEs) over the raw tables, shared by the ``*_sql`` modules.

Those modules define a naive reference query for each job, enumerating every pair that the jobs only count.
The tests compare job output against these queries. Each CTE may reference those defined before it.
"""


def build_query(*ctes: str, select: str) -> str:
    """Build a query from the given CTEs and a final SELECT statement."""
    return "WITH " + ",\n".join(cte.strip() for cte in ctes) + "\n" + select.strip()


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses a yyyy-MM-dd HH:mm:ss string, yielding null for invalid input."""
    pattern = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, yielding null for invalid input."""
    return finite_or_null(
        rf"try_cast(regexp_extract({expr}, '^\s*({DECIMAL_PATTERN})\s*$', 1) AS DOUBLE)"
    )


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation of non-null pairs, or null if either side is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1 THEN corr({x}, {y}) END"


def round_ratio_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for a ratio of integers, rounded half-even to ``scale`` decimal places."""
    return f"round_even(({numerator}) * {10**scale} / nullif({denominator}, 0), 0) / {10**scale}"


def trend_label_sql(slope: str) -> str:
    """Return SQL that maps the sign of a slope to a trend label."""
    return f"CASE sign({slope}) WHEN 1 THEN 'increasing' WHEN -1 THEN 'decreasing' WHEN 0 THEN 'stable' END"


def trend_fit_cte(source: str, key: str, fewest_months: int = 3) -> str:
    """Build the ``fits`` CTE, which fits a linear trend to the monthly row counts of ``source`` per ``key``."""
    return f"""
series AS (
    SELECT {key} AS key, count(*) AS y, row_number() OVER (PARTITION BY {key} ORDER BY year_month) - 1 AS x
    FROM {source} GROUP BY {key}, year_month),
fits AS (
    SELECT key, count(*) AS n_months, sum(y)::BIGINT AS total,
           CASE WHEN count(*) >= {fewest_months} THEN coalesce(
               (count(*) * sum(x * y) - sum(x) * sum(y)) / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0), 0)
           END AS slope,
           avg(y) - slope * avg(x) AS intercept, {trend_label_sql("slope")} AS trend
    FROM series GROUP BY key)"""


CLEAN_CTES = ",\n".join(
    [
        "clean_orders AS (SELECT DISTINCT * FROM raw_orders WHERE order_status = 'delivered')",
        *(
            f"clean_{name} AS (FROM raw_{name} EXCEPT FROM raw_{name} WHERE COLUMNS(*) IS NULL)"
            for name in (
                "customers",
                "order_items",
                "products",
                "sellers",
                "geolocation",
                "economic_indicators",
            )
        ),
    ]
)

ORDER_CTES = f"""
parsed_orders AS (
    SELECT *, {parse_timestamp_sql("order_purchase_timestamp")} AS bought, strftime(bought, '%Y-%m') AS year_month,
           floor(date_diff('second', bought, {parse_timestamp_sql("order_delivered_customer_date")}) / 86400)::BIGINT AS days
    FROM clean_orders),
dated AS (FROM parsed_orders WHERE year_month IS NOT NULL),
timed AS (FROM parsed_orders WHERE days IS NOT NULL),
rated AS (
    SELECT *, CASE WHEN days <= (SELECT quantile_cont(days, 0.25) FROM timed) THEN 'fast'
                   WHEN days <= (SELECT quantile_cont(days, 0.75) FROM timed) THEN 'medium'
                   ELSE 'slow' END AS delivery_speed
    FROM timed)"""

STATES_CTE = "states AS (SELECT DISTINCT customer_id, customer_state FROM raw_customers WHERE customer_state IS NOT NULL)"

ORDER_LINE_CTES = """
lines AS (
    SELECT order_id, customer_id, order_item_id, product_id, seller_id, price, product_category_name
    FROM clean_orders JOIN clean_order_items USING (order_id) LEFT JOIN clean_products USING (product_id))"""

POINT_CTES = f"""
recorded AS (
    SELECT geolocation_zip_code_prefix AS zip, {parse_number_sql("geolocation_lat")} AS lat,
           {parse_number_sql("geolocation_lng")} AS lng, geolocation_city, geolocation_state AS region
    FROM clean_geolocation),
positions AS (FROM recorded WHERE lat IS NOT NULL AND lng IS NOT NULL),
points AS (
    SELECT customer_id, zip, region, lat, lng FROM clean_customers JOIN positions ON customer_zip_code_prefix = zip)"""

REGION_CTES = """
regional AS (FROM points WHERE region IS NOT NULL),
members AS (
    SELECT customer_id, region, count(*) AS n_points, avg(lat) AS lat, avg(lng) AS lng
    FROM regional WHERE customer_id IS NOT NULL GROUP BY customer_id, region),
centres AS MATERIALIZED (
    SELECT region, count(*) AS n_points, avg(lat) AS latitude, avg(lng) AS longitude FROM regional GROUP BY region)"""

TRIMMING_CTES = f"""
distances AS MATERIALIZED (
    SELECT regional.*, sqrt((lat - latitude) * (lat - latitude) + (lng - longitude) * (lng - longitude)) AS distance
    FROM regional JOIN centres USING (region)),
radii AS (
    SELECT region, sorted[below + 1] + fraction * (coalesce(sorted[below + 2], 0) - sorted[below + 1]) AS radius
    FROM (SELECT region, list(distance ORDER BY distance) AS sorted,
                 (count(*) - 1) * 95 // 100 AS below, (count(*) - 1) * 95 % 100 / 100 AS fraction
          FROM distances GROUP BY region)),
density AS (
    SELECT region, count(*) FILTER (distance > radius) AS outliers_removed,
           count(DISTINCT customer_id) FILTER (distance <= radius) AS customer_count,
           (SELECT count(DISTINCT customer_id) FROM regional) AS located
    FROM distances JOIN radii USING (region) GROUP BY region),
sized AS (
    SELECT *, customer_count / located AS ratio, {round_ratio_half_even("customer_count", "located", 4)} AS density_ratio,
           CASE WHEN ratio > 0.04 THEN 'large' WHEN ratio > 0.015 THEN 'medium' ELSE 'small' END AS warehouse_size,
           least({round_ratio_half_even("10 * located + 150 * customer_count", "located", 2)}, 25) AS improvement_pct
    FROM density JOIN centres USING (region)),
active AS (
    FROM sized WHERE region IN (
        SELECT region FROM members JOIN clean_orders USING (customer_id) JOIN clean_order_items USING (order_id)))"""

GROWTH_INDICATORS = ("econ_act", "peo_debt", "inflation", "interest_rate")

ACTIVITY_CTE = "activity AS (SELECT {} FROM raw_economic_indicators)".format(
    ", ".join(
        f"round_even({pearson(finite_or_null('econ_act'), finite_or_null(name))}, 3) AS r_{name}"
        for name in GROWTH_INDICATORS
    )
)

SPEED_SHARES = ", ".join(
    f"avg((delivery_speed = '{speed}')::INT) AS {speed}_share"
    for speed in ("fast", "medium", "slow")
)
QUARTILES = "quantile_cont(days, 0.25) AS p25, quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.75) AS p75"
INDICATORS_JOIN = "LEFT JOIN raw_economic_indicators ON date = '01/' || year_month[6:7] || '/' || year_month[1:4]"
