"""Detect changes between a warehouse plan and its previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    hypot,
    sort_array,
    struct,
    when,
)

# A site must shift by more than this many degrees (about 100 metres) to count as moved.
MIN_MOVE_DISTANCE = 0.001
_COMPARED_COLUMNS = (
    "latitude",
    "longitude",
    "customer_count",
    "warehouse_size",
    "top_items",
)


def compare_plans(
    old_plan: DataFrame,
    new_plan: DataFrame,
    site_col: str,
    min_move_distance: float = MIN_MOVE_DISTANCE,
) -> DataFrame:
    """Return one row per site in either plan, with its old and new values and a ``changes`` array.

    The array holds 'appeared', 'vanished', or zero or more of 'moved', 'resized' and 'restocked'. A site counts as
    restocked only if its products differ; their order is ignored.
    """
    old, new = col("old"), col("new")
    sides = [
        plan.select(site_col, struct(*_COMPARED_COLUMNS).alias(name))
        for name, plan in (("old", old_plan), ("new", new_plan))
    ]
    move_distance = F.round(
        hypot(new["latitude"] - old["latitude"], new["longitude"] - old["longitude"]), 6
    )
    old_stock, new_stock = (
        coalesce(side["top_items"], array()).cast("array<string>")
        for side in (old, new)
    )
    change_conditions = {
        "appeared": old.isNull(),
        "vanished": new.isNull(),
        "moved": move_distance > min_move_distance,
        "resized": old["warehouse_size"] != new["warehouse_size"],
        "restocked": sort_array(old["top_items"]) != sort_array(new["top_items"]),
    }
    change_labels = array(
        *[when(condition, name) for name, condition in change_conditions.items()]
    )
    return (
        sides[0]
        .join(sides[1], site_col, "full")
        .select(
            site_col,
            F.filter(change_labels, lambda change: change.isNotNull()).alias("changes"),
            *[
                coalesce(new[axis], old[axis]).alias(axis)
                for axis in ("latitude", "longitude")
            ],
            move_distance.alias("moved_degrees"),
            old["customer_count"].alias("customers_before"),
            new["customer_count"].alias("customers_after"),
            old["warehouse_size"].alias("size_before"),
            new["warehouse_size"].alias("size_after"),
            array_except(new_stock, old_stock).alias("stock_added"),
            array_except(old_stock, new_stock).alias("stock_dropped"),
        )
    )
