"""Walk-forward backtests: apply the planning rules to the data available each year and compare with later actuals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    lead,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from depotlens.functions.sizing import growth_factor, projected_customers
from depotlens.functions.statistics import total
from depotlens.operators.cleaning import as_timestamp
from depotlens.operators.cohorts import Cohorts
from depotlens.operators.demand import (
    DemandRoutes,
    scale_by_listing_count,
    count_duplicate_listings,
    aggregate_demand_by_route,
    build_stock_lists,
)
from depotlens.operators.economics import (
    GROWTH_INDICATORS,
    compute_activity_correlations,
    get_monthly_indicators,
)
from depotlens.operators.frames import (
    materialize,
    materialize_summary,
    with_computed,
    with_scalar_columns,
)
from depotlens.operators.joins import join_lookup

# Customer forecast horizons, in years.
HORIZONS = (1, 2)


def backtest_stocking(
    cohorts: Cohorts, members: DataFrame, cluster_key: str, top_n: int
) -> DataFrame:
    """Per cluster and ``purchase_year``, pick a ``stock`` of ``top_n`` products from prior years and count what it fills.

    ``members`` holds the ``Cohorts.positions`` in each cluster. Products are ranked as in a warehouse plan, but
    ``n_lines`` and ``n_orders`` are unweighted counts. An order is filled if all of its items are in stock.
    """
    shop = cohorts.shop
    # Treat each (year, cohort) pair as a separate cohort, and each (cluster, year) pair as a cluster keyed by `season`.
    dated_orders = cohorts.label(_with_purchase_day(shop.orders)).withColumn(
        "purchase_year", F.year("day")
    )
    orders = materialize(
        dated_orders.groupBy("order_id", "cohort", "purchase_year").agg(
            count("*").alias("n_versions")
        )
    )
    year_cohort = concat_ws(" ", "purchase_year", "cohort").alias("cohort")
    cluster_year = struct(cluster_key, "purchase_year")
    cohort_clusters = (
        orders.select("cohort", "purchase_year").distinct().join(members, "cohort")
    )
    item_multipliers = [
        lit(1).alias("lines_each"),
        col("n_points").alias("weight_each"),
    ]
    routes = DemandRoutes(
        orders.select("order_id", year_cohort, "n_versions"),
        materialize(
            cohort_clusters.select(
                year_cohort, cluster_year.alias("season"), *item_multipliers
            )
        ),
    )
    demand = materialize(
        aggregate_demand_by_route(shop, routes.pooled(shop, "season"), "season")
    )
    stock_lists = materialize_summary(
        _build_stock_lists(
            scale_by_listing_count(demand, count_duplicate_listings(shop), "weight"),
            cluster_key,
            top_n,
        )
    )

    is_stocked = array_contains("stock", col("product_id"))
    line_stats = demand.join(stock_lists, "season").groupBy("season", "stock")
    line_stats = line_stats.agg(
        F.sum("n_lines").alias("n_lines"),
        _sum_if(is_stocked, "n_lines").alias("n_lines_filled"),
    )
    baskets = materialize(_count_baskets(cohorts, routes.orders, stock_lists))
    is_filled = size(array_except("basket", "stock")) == 0
    order_stats = (
        join_lookup(baskets, routes.reach, "cohort")
        .join(stock_lists, "season")
        .groupBy("season")
    )
    order_stats = order_stats.agg(
        F.sum("n_orders").alias("n_orders"),
        _sum_if(is_filled, "n_orders").alias("n_orders_filled"),
    )
    count_columns = ["n_lines", "n_orders", "n_lines_filled", "n_orders_filled"]
    return line_stats.join(order_stats, "season").select(
        "season.*", "stock", *count_columns
    )


def backtest_growth(
    cohorts: Cohorts, members: DataFrame, cluster_key: str
) -> DataFrame:
    """Return cumulative buyers per cluster and ``base_year``, with projections and actuals one and two years ahead.

    The growth factor uses only indicators up to the base year. Actuals for a year are null unless some order is dated
    on or after its last day.
    """
    shop = cohorts.shop
    by_customer_year = _with_purchase_day(shop.with_repeats("orders")).groupBy(
        "customer_id", F.year("day").alias("year")
    )
    customer_years = materialize(by_customer_year.agg(F.max("day").alias("day")))
    last_complete_year = (F.year(F.max("day") + 1) - 1).alias("last_seen_year")
    calendar = materialize_summary(
        customer_years.agg(collect_set("year").alias("base_years"), last_complete_year)
    )

    def explode_base_years(df: DataFrame, years_ahead: int) -> DataFrame:
        """Repeat each row for every base year where ``year <= base_year + years_ahead``."""
        eligible_years = F.filter(
            "base_years", lambda base_year: col("year") <= base_year + years_ahead
        )
        return (
            with_scalar_columns(df, calendar)
            .withColumn("base_year", explode(eligible_years))
            .drop("base_years")
        )

    def count_buyers(years_ahead: int) -> Column:
        return _sum_if(col("year") <= col("base_year") + years_ahead, "n_new")

    first_purchases = cohorts.label(
        customer_years.groupBy("customer_id").agg(F.min("year").alias("year"))
    )
    new_buyers = (
        first_purchases.groupBy("cohort", "year")
        .count()
        .join(members, "cohort")
        .groupBy(cluster_key, "year")
    )
    new_buyers = new_buyers.agg(F.sum("count").alias("n_new"))
    actual = {
        f"actual_{n}y": when(
            col("base_year") + n <= col("last_seen_year"), count_buyers(n)
        )
        for n in HORIZONS
    }
    counts = explode_base_years(new_buyers, max(HORIZONS)).groupBy(
        cluster_key, "base_year", "last_seen_year"
    )
    counts = counts.agg(
        count_buyers(0).alias("customer_count"),
        *[value.alias(name) for name, value in actual.items()],
    )

    indicators = get_monthly_indicators(shop.indicators).withColumn(
        "year", substring("year_month", 1, 4).cast("int")
    )
    correlations = materialize_summary(
        compute_activity_correlations(explode_base_years(indicators, 0), "base_year")
    )
    growth = growth_factor({name: col(f"r_{name}") for name in GROWTH_INDICATORS})
    customers = col("customer_count")
    projected = [
        projected_customers(customers, growth, n).alias(f"projected_{n}y")
        for n in HORIZONS
    ]
    return (
        counts.filter(customers > 0)
        .join(correlations, "base_year", "left")
        .select(
            cluster_key,
            "base_year",
            customers,
            growth.cast("double").alias("growth_factor"),
            *projected,
            *actual,
        )
    )


def _with_purchase_day(orders: DataFrame) -> DataFrame:
    day = as_timestamp(orders, "order_purchase_timestamp").cast("date")
    return with_computed(orders, {"day": day}).dropna(subset="day")


def _sum_if(condition: Column, column_name: str) -> Column:
    return total(when(condition, col(column_name)))


def _build_stock_lists(demand: DataFrame, cluster_key: str, top_n: int) -> DataFrame:
    """Return the ``stock`` per ``season``, forward-filling each product's cumulative weight until its next sale."""
    cluster_years = materialize_summary(demand.select("season").distinct())
    years = (
        cluster_years.select("season.*")
        .groupBy(cluster_key)
        .agg(collect_list("purchase_year").alias("years"))
    )
    window = Window.partitionBy(cluster_key, "product_id").orderBy("purchase_year")
    sales = demand.select("season.*", "product_id", "weight").dropna(
        subset="product_id"
    )
    window_columns = {
        "weight": F.sum("weight").over(window),
        "next_sale": lead("purchase_year").over(window),
    }
    cumulative = join_lookup(
        sales.withColumns(window_columns), years, cluster_key, census=sales
    )
    fill_years = F.filter(
        "years",
        lambda year: year.between(
            col("purchase_year") + 1, coalesce("next_sale", year)
        ),
    )
    forward_filled = cumulative.withColumn("purchase_year", explode(fill_years))
    stock_lists = build_stock_lists(
        forward_filled.withColumn("season", struct(cluster_key, "purchase_year")),
        "season",
        top_n,
    )
    stock = coalesce("top_items", array()).cast("array<string>")
    return cluster_years.join(stock_lists, "season", "left").select(
        "season", stock.alias("stock")
    )


def _count_baskets(
    cohorts: Cohorts, orders: DataFrame, stock_lists: DataFrame
) -> DataFrame:
    """Return ``n_orders`` per ``cohort`` and ``basket``, the set of products in an order.

    The basket is null if any product is never stocked anywhere, so the stock lists bound its size even for huge orders.
    """
    shop = cohorts.shop
    stocked = stock_lists.select(
        explode("stock").alias("product_id"), lit(True).alias("is_stocked")
    ).distinct()
    items = shop.with_repeats("order_items").select("order_id", "product_id")
    items = join_lookup(
        items, stocked, "product_id", "left", census=shop.census("order_items")
    )
    products = sort_array(collect_set(when(col("is_stocked"), col("product_id"))))
    baskets = items.groupBy("order_id").agg(
        when(count("is_stocked") == count("*"), products).alias("basket")
    )
    order_baskets = join_lookup(
        orders, baskets, "order_id", census=shop.census("orders")
    )
    return order_baskets.groupBy("cohort", "basket").agg(
        F.sum("n_versions").alias("n_orders")
    )
