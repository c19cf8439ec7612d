"""Tests of job output against hand-computed results, using synthetic rows with null keys, duplicates and a tie."""

import pytest

from depotlens.cli import discover_jobs
from depotlens.plans import ingestion, regions
from tests import made_up
from tests.compare import assert_same_rows, collect_sorted_rows


def order(
    order_id: str | None,
    customer_id: str | None,
    month: int,
    delivery_days: int | None,
    status="delivered",
) -> tuple:
    delivered_at = (
        None
        if delivery_days is None
        else f"2018-0{month}-0{1 + delivery_days} 12:00:00"
    )
    return made_up.order(
        order_id, customer_id, f"2018-0{month}-01 12:00:00", delivered_at, status
    )


# Region N has points at longitudes 0, 2 and 4, and region S at 10, 13 and 13, so their sites are at 2 and 12.
# Customer c2 has one point in each region and a mean longitude of 7, equidistant from both sites.
INPUT_TABLES = {
    "geolocation": [
        *[(1, "0", "0", "a", "N")] * 2,
        (1, "0", "2", "a", "N"),
        (2, "0", "4", "b", "N"),
        (2, "0", "10", "b", "S"),
        (3, "0", "13", "c", "S"),
        (3, "x", "0", "c", "S"),
        (4, "1", "1", "d", None),
        (None, "5", "5", "e", "S"),
    ],
    "customers": [
        *[("c1", 1, "a", "A")] * 2,
        ("c2", 2, "b", "A"),
        ("c3", 3, "c", "B"),
        ("c3", 3, "C", "B"),
        (None, 4, "d", "B"),
        ("c4", None, "e", "C"),
        ("c5", 4, "d", None),
        (),
    ],
    "orders": [
        *[order("o1", "c1", 1, 1)] * 2,
        order("o2", "c2", 2, 3),
        order("o2", "c2", 2, 5),
        order("o3", "c1", 3, 3),
        order("o4", "c3", 3, None),
        order("o5", None, 3, 1),
        order(None, "c3", 3, 7),
        order("o6", "c4", 3, None, "shipped"),
        (),
    ],
    "order_items": [
        *[("o1", 1, "p1")] * 2,
        ("o2", 1, "p2"),
        ("o3", 1, None),
        ("o3", 2, "p1"),
        ("o3", 3, "p1"),
        ("o5", 1, "p2"),
        ("o6", 1, "p9"),
        (None, 1, "p1"),
    ],
    "products": [
        ("p1", "toys"),
        ("p1", "games"),
        *[("p2", "toys")] * 2,
        (None, "toys"),
    ],
    "sellers": [("s1", 1, None), *[("s1", 1, "a")] * 2],
    "economic_indicators": made_up.EXAMPLE_TABLES["economic_indicators"],
    "export_lines": [
        *made_up.make_export_lines(
            1,
            "geolocation",
            "zip_code,geolocation_lat,geolocation_lng",
            *["7,1.5,2", "7,1.5,2", "8,x,3", "9,NA", "", "1,2,3,4", ',"4",5'],
        ),
        *made_up.make_export_lines(2, "orders", '"open', "1"),
    ],
}

EXPECTED_RESULTS = {
    "customer_nearest_site": [("c1", "N", 1.0), ("c2", "N", 5.0), ("c3", "S", 1.0)],
    "region_demand": [("N", 9, 16, 2, 2), ("S", 2, 2, 1, 1)],
    "region_order_trends": [("N", 3, 4, 0.0, "stable"), ("S", 2, 4, None, None)],
    "region_delivery_outlook": [("N", 4, 3.0, 25.0, 2.25), ("S", 3, 5.0, 25.0, 3.75)],
    "delivery_distance_fit": [("N", 4, 2.0, 0.0), ("S", 3, -3.0, 10.0)],
    "state_customer_metrics": [("A", 2, 5, 2.5), ("B", 3, 0, 0.0), ("C", 1, 1, 1.0)],
    "category_indicator_correlations": [
        ("toys", "econ_act", 3, 1.0),
        ("toys", "peo_debt", 2, 1.0),
        ("toys", "inflation", 3, -1.0),
        ("toys", "interest_rate", 3, None),
        ("games", "econ_act", 3, 0.5),
        ("games", "peo_debt", 2, 1.0),
        ("games", "inflation", 3, -0.5),
        ("games", "interest_rate", 3, None),
    ],
    "join_coverage_audit": [
        ("customers_geolocation", 7, 1, 0, 6, 10, 2),
        ("orders_items", 7, 1, 1, 5, 7, 3),
        ("items_products", 8, 1, 1, 6, 10, 2),
        ("orders_customers", 7, 1, 0, 6, 8, 2),
    ],
    "allocation_coverage_check": [(8, 4, 10, 9, 5, True)],
    "conflicting_keys": [
        ("orders", "o2", 2, 2, "order_delivered_customer_date"),
        ("customers", "c3", 2, 2, "customer_city"),
        ("products", "p1", 2, 2, "product_category_name"),
        ("sellers", "s1", 3, 2, "seller_city"),
    ],
    "clean_catalog": [
        ("orders", 10, 2, 1, 0, 7),
        ("customers", 9, 0, 1, 1, 7),
        ("order_items", 9, 0, 1, 0, 8),
        ("products", 5, 0, 1, 0, 4),
        ("sellers", 3, 0, 1, 0, 2),
        ("geolocation", 9, 0, 1, 0, 8),
        ("economic_indicators", 3, 0, 0, 0, 3),
    ],
    "csv_file_audit": [
        (1, True, 3, 7, 1, 1, 1, 4, False),
        (2, False, None, 1, 0, 1, 0, 0, False),
    ],
    "csv_schema_inference": [
        (1, 1, "zip_code", 4, 1, "double"),
        (1, 2, "geolocation_lat", 4, 1, "string"),
        (1, 3, "geolocation_lng", 4, 1, "double"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return made_up.write_export(tmp_path_factory.mktemp("by-hand"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_results(spark, data_dir, name):
    assert_same_rows(
        collect_sorted_rows(discover_jobs()[name](spark, data_dir)),
        EXPECTED_RESULTS[name],
    )


def test_ingestion_drops_invalid_coordinates_but_keeps_duplicates_and_null_zips(
    spark, data_dir
):
    geolocation_df = ingestion.ingest_geolocation_csv(spark, data_dir)
    positions_df = geolocation_df.select(
        "line_no", "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    assert collect_sorted_rows(positions_df) == [
        (2, 7, 1.5, 2),
        (3, 7, 1.5, 2),
        (8, None, 4, 5),
    ]


def test_linear_fit_is_numerically_stable_for_nearly_equal_distances(spark, tmp_path):
    longitudes = ["-15.0006", "5.0001", "5.0002", "5.0003"]
    data_dir = made_up.write_export(
        tmp_path,
        geolocation=[
            (zip_code, "0", longitude, "a", "N")
            for zip_code, longitude in enumerate(longitudes)
        ],
        customers=[(f"c{zip_code}", zip_code) for zip_code in range(4)],
        orders=[order(f"o{days}", f"c{days}", 1, days) for days in (1, 2, 3)],
    )
    assert collect_sorted_rows(regions.delivery_distance_fit(spark, data_dir)) == [
        ("N", 3, 10_000, -50_000)
    ]
