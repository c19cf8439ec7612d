"""Orders by customer state. An order is counted once for each state in which its customer has an address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number, when

from depotlens.operators.delivery import with_delivery_days
from depotlens.operators.frames import materialize_summary
from depotlens.operators.joins import join_lookup
from depotlens.shop import Shop


def get_customer_states(shop: Shop) -> DataFrame:
    """Return the distinct (``customer_id``, ``customer_state``) pairs where both values are non-null."""
    return (
        shop.with_repeats("customers")
        .select("customer_id", "customer_state")
        .dropna()
        .distinct()
    )


def with_customer_state(orders: DataFrame, shop: Shop) -> DataFrame:
    """Join orders to customer states, producing one row per order and state. Orders without a state are dropped."""
    return join_lookup(
        orders, get_customer_states(shop), "customer_id", census=shop.census("orders")
    )


def build_delivery_histograms(
    shop: Shop, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build histograms of delivery days per ``customer_state`` and nationally, in one pass over the orders.

    The national histogram counts each order once, using the row for its customer's first state or a null state.
    """
    orders = with_delivery_days(shop.orders, strict=strict).select(
        "order_id", "customer_id", "delivery_days"
    )
    state_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("customer_state")
    )
    states = get_customer_states(shop).withColumn(
        "is_repeat", when(state_rank > 1, True)
    )
    counts = materialize_summary(
        join_lookup(orders, states, "customer_id", "left", census=shop.census("orders"))
        .groupBy("customer_state", "is_repeat", "delivery_days")
        .agg(count("*").alias("n_orders"))
    )
    by_state = counts.dropna(subset="customer_state").drop("is_repeat")
    return by_state, counts.filter(col("is_repeat").isNull()).select(
        "delivery_days", "n_orders"
    )
