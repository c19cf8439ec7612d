"""Test that cohort purchases are aggregated once to find clusters with demand and their stock. Data is synthetic."""

import pytest

from depotlens import Shop
from depotlens.operators.demand import Purchases
from depotlens.operators.frames import literal_frame
from tests.compare import collect_sorted_rows

CUSTOMER_ZIP_ROWS = [("zip 1",), ("zip 2",), ("zip 3",)]


@pytest.fixture
def shop(spark, tmp_path):
    """Return a shop with skewed order IDs.

    Customers 1 and 2 share a hot order ID with items, 4 has a hot order ID without items, and 5 has no orders.
    """
    orders = [("shared", f"c{1 + n % 2}", "delivered", n) for n in range(30)]
    orders += [("empty", "c4", "delivered", n) for n in range(30)]
    orders += [
        ("plain", "c3", "delivered", 0),
        ("again", "c1", "delivered", 0),
        ("open", "c4", "shipped", 0),
    ]
    items = [
        ("shared", "pA"),
        ("plain", None),
        ("again", "pA"),
        ("again", "pB"),
        ("open", "pB"),
    ]
    tables = {
        "orders": (
            orders,
            "order_id string, customer_id string, order_status string, version int",
        ),
        "order_items": (items, "order_id string, product_id string"),
        "customers": (
            [(f"c{n}", n) for n in range(1, 6)],
            "customer_id string, customer_zip_code_prefix bigint",
        ),
        "products": (
            [("pB", "toys"), ("pB", "games")],
            "product_id string, product_category_name string",
        ),
    }
    for name, rows_and_schema in tables.items():
        literal_frame(spark, *rows_and_schema).write.parquet(
            str(tmp_path / f"raw_{name}.parquet")
        )
    return Shop.from_parquet(spark, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
def test_buyers_and_demand_reuse_item_counts_without_rescanning_raw_tables(spark, shop):
    purchases = Purchases(shop)
    assert collect_sorted_rows(purchases.buying_cohorts()) == CUSTOMER_ZIP_ROWS

    purchases.count_items()
    member_rows = [
        ("zip 1", "north", 2),
        ("zip 2", "north", 1),
        ("zip 2", "south", 3),
        ("zip 3", "south", 1),
    ]
    members_df = literal_frame(
        spark,
        [*member_rows, ("zip 4", "west", 1)],
        "cohort string, region string, n_points bigint",
    )
    buying_cohorts_df = purchases.buying_cohorts()
    demand_df = purchases.demand(members_df, "region")
    assert collect_sorted_rows(buying_cohorts_df) == CUSTOMER_ZIP_ROWS
    assert collect_sorted_rows(demand_df) == [
        ("north", "pA", 31, 47),
        ("north", "pB", 2, 4),
        ("south", "pA", 15, 45),
        ("south", None, 1, 1),
    ]
    assert not any(
        "/raw_" in path
        for df in (buying_cohorts_df, demand_df)
        for path in df.inputFiles()
    )
