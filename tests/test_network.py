"""Test site rollout, load, refresh and backtests against hand-computed and brute-force results on synthetic data."""

from datetime import datetime
from unittest.mock import Mock

import numpy as np

from depotlens import Catalog, Shop, VersionedStore
from depotlens.operators import rollout
from depotlens.operators.frames import literal_frame
from depotlens.operators.point_tiles import PointTiles
from depotlens.operators.routing import compute_monthly_peaks
from depotlens.plans import backtests, network
from depotlens.sources.export_lines import ExportFiles
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import make_export_lines, order


def expected_openings(data_dir: str) -> list[tuple]:
    points = brute_force.load_all_points(data_dir).dropna(subset="region")
    sites = points.groupby("region")[["lat", "lng"]].mean()
    distances = {
        name: np.hypot(points.lat - lat, points.lng - lng).to_numpy()
        for name, lat, lng in sites.itertuples()
    }
    min_distances, openings = np.inf, []
    while distances:
        means = {
            name: np.minimum(min_distances, site_distances).mean()
            for name, site_distances in distances.items()
        }
        best_site = min(
            name for name, mean in means.items() if mean <= min(means.values()) + 1e-9
        )
        min_distances = np.minimum(min_distances, distances.pop(best_site))
        openings.append(
            (
                best_site,
                len(openings) + 1,
                *sites.loc[best_site],
                round(means[best_site], 6),
            )
        )
    return openings


class TestOpeningOrder:
    def test_accurate_estimates_reduce_pass_count(self, spark, sample_dir, monkeypatch):
        monkeypatch.setattr(
            rollout,
            "_mean_distances",
            distance_spy := Mock(wraps=rollout._mean_distances),
        )
        openings = collect_sorted_rows(
            network.warehouse_opening_order(spark, sample_dir)
        )
        assert_same_rows(openings, expected_openings(sample_dir))
        assert distance_spy.call_count <= len(openings) / 4

    def test_inaccurate_estimates_do_not_affect_result(
        self, spark, hostile_dir, monkeypatch
    ):
        monkeypatch.setattr(rollout, "SUMMARY_CELLS", 1)
        monkeypatch.setattr(rollout, "STEPS_PER_PASS", 4)
        assert_same_rows(
            collect_sorted_rows(network.warehouse_opening_order(spark, hostile_dir)),
            expected_openings(hostile_dir),
        )

    def test_breaks_ties_by_site_name_and_opens_no_sites_for_empty_input(
        self, spark, empty_dir
    ):
        points = literal_frame(
            spark,
            [(0, -1, 1), (0, 1, 1)],
            "latitude double, longitude double, n_points bigint",
        )
        sites = [("c", 0, -1), ("b", 0, 1 + 1e-10), ("a", 9, 9)]
        sites = literal_frame(
            spark, sites, "name string, latitude double, longitude double"
        )
        openings_df = rollout.compute_opening_order(
            PointTiles.of(points), sites, "name"
        )
        assert [row.name for row in openings_df.collect()] == ["b", "c", "a"]
        assert network.warehouse_opening_order(spark, empty_dir).collect() == []


def test_monthly_peaks_include_carryover_and_use_half_open_intervals(spark):
    def make_date(month: int, day: int) -> datetime:
        return datetime(2018, month, day)

    rows = [
        (make_date(9, 5), make_date(9, 9), 2),
        (make_date(9, 9), make_date(10, 2), 2),
        (make_date(10, 7), make_date(12, 1), 1),
    ]
    rows += [(make_date(12, 3), make_date(12, 4), 1)]
    intervals_df = literal_frame(
        spark, rows, "opened timestamp_ntz, closed timestamp_ntz, n_lines bigint"
    )
    assert collect_sorted_rows(
        compute_monthly_peaks(intervals_df.selectExpr("*", "'s' AS site"), "site")
    ) == [
        ("s", "2018-09", 4, 2, make_date(9, 5)),
        ("s", "2018-10", 1, 2, make_date(10, 1)),
        ("s", "2018-12", 1, 1, make_date(12, 3)),
    ]


def test_refresh_reports_each_change_type_and_is_idempotent(spark, tmp_path):
    geolocation_header = ",".join(
        ["zip", "geolocation_lat", "geolocation_lng", "geolocation_state"]
    )
    lines = make_export_lines(
        1,
        "orders",
        "order_id,customer_id,order_status",
        "o2,c2,canceled",
        "o3,c1,delivered",
    )
    lines += make_export_lines(2, "customers", "customer_id,zip", "c4,2", "c4,3")
    lines += make_export_lines(
        3, "geolocation", geolocation_header, "1,0,0,A", "1,6,8,A", "3,5,5,C"
    )
    data_dir = made_up.write_export(
        tmp_path,
        orders=[order(f"o{i}", f"c{i}", None) for i in (1, 2, 4)],
        customers=[("c1", 1), ("c2", 2), ("c4", 1)],
        geolocation=[(1, "0", "0", None, "A"), (2, "9", "9", None, "B")],
        order_items=[(f"o{i}", 1, f"p{i}") for i in range(1, 5)],
        export_lines=lines,
    )
    output_dir = str(tmp_path / "stored")
    assert collect_sorted_rows(
        network.refresh_warehouse_plan(spark, data_dir, output_dir)
    ) == [
        ("A", ["moved", "restocked"], 3, 4, 5, 2, 1, "large", "large", ["p3"], ["p4"]),
        ("B", ["vanished"], 9, 9, None, 1, None, "large", None, [], ["p2"]),
        ("C", ["appeared"], 5, 5, None, None, 1, None, "large", ["p4"], []),
    ]
    rerun_df = network.refresh_warehouse_plan(spark, data_dir, output_dir)
    assert collect_sorted_rows(rerun_df.select("region", "changes")) == [
        ("A", []),
        ("C", []),
    ]
    assert Catalog(spark, f"{output_dir}/catalog").shop().geolocation.count() == 4
    assert (
        VersionedStore(spark, f"{output_dir}/plan", "parquet")
        .snapshot(2)
        .read("changes")
        .count()
        == 3
    )


def test_catalog_merge_preserves_zips_with_custom_zip_columns(spark, tmp_path):
    coordinate_schema = "geolocation_lat string, geolocation_lng string"
    customers_df = literal_frame(
        spark, [("c1", 1), ("c2", 1)], "customer_id string, home_zip int"
    )
    geolocation_df = literal_frame(
        spark, [("001", "0", "0")], f"zip string, {coordinate_schema}"
    )
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    catalog.fill(
        Shop.from_frames(spark, customers=customers_df, geolocation=geolocation_df)
    )
    lines = make_export_lines(1, "customers", "customer_id,zip", "c2,3")
    lines += make_export_lines(
        2, "geolocation", "zip,geolocation_lat,geolocation_lng", "1,0,0", "3,5,5"
    )
    catalog.merge(
        ExportFiles.from_parquet(
            spark, made_up.write_export(tmp_path, export_lines=lines)
        )
    )
    assert collect_sorted_rows(catalog.shop().cleaned("customers")) == [
        ("c1", 1),
        ("c2", 3),
    ]
    assert collect_sorted_rows(catalog.shop().cleaned("geolocation")) == [
        ("001", "0", "0"),
        ("3", "5", "5"),
    ]


def test_backtests_have_no_lookahead_bias(spark, tmp_path):
    purchase_dates = {
        "o1": "2017-05-01",
        "o2": "2018-01-01",
        "o3": "2018-06-01",
        "o4": "2019-12-30",
    }
    customer_ids = {"o1": "c1", "o2": "c2", "o3": "c3", "o4": "c1"}
    tables = {
        "orders": [
            order(order_id, customer_ids[order_id], f"{day} 23:59:59")
            for order_id, day in purchase_dates.items()
        ],
        "order_items": [
            ("o1", 1, "pA"),
            ("o2", 1, "pA"),
            ("o3", 1, "pA"),
            ("o3", 2, None),
            ("o4", 1, "pB"),
        ],
    }
    data_dir = made_up.write_export(tmp_path, **made_up.EXAMPLE_TABLES | tables)
    assert collect_sorted_rows(backtests.stock_plan_backtest(spark, data_dir)) == [
        ("SE", 2017, [], 1, 1, 0, 0),
        ("SE", 2018, ["pA"], 3, 2, 2, 1),
        ("SE", 2019, ["pA"], 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        backtests.growth_projection_backtest(spark, data_dir)
    ) == [
        ("SE", 2017, 1, 0.0, 1, 1, 3, None),
        ("SE", 2018, 3, 0.3, 3, 5, None, None),
        ("SE", 2019, 3, 0.3, 3, 5, None, None),
    ]
