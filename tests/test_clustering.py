"""Tests for k-means and warehouse allocation against a brute-force reference over all points."""

import logging
import re
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from depotlens import ConvergenceError, CoverageError, KMeansSettings, Shop, allocate
from depotlens.operators import joins, kmeans, point_tiles
from depotlens.operators.frames import estimate_size_bytes, literal_frame, materialize
from depotlens.operators.point_tiles import PointTiles
from depotlens.plans import clustering
from depotlens.plans.demand_sql import DELIVERED_ORDER_LINES
from depotlens.plans.regions_sql import REGION_WAREHOUSES
from depotlens.session import temporary_settings
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

POINTS_SCHEMA = "latitude double, longitude double, n_points bigint"


def create_points_df(spark, positions, weights):
    return literal_frame(
        spark, zip(*positions.T.tolist(), weights.tolist(), strict=True), POINTS_SCHEMA
    )


def assert_converged_near_optimal(positions, weights, centres, k):
    """Assert that the centres have converged and cost at most 10% more than the best of ten reference runs."""
    next_centres, sizes = brute_force.lloyd_step(positions, weights, centres)
    assert len(centres) <= k and sizes.all()
    assert np.hypot(*(next_centres - centres).T).max() <= KMeansSettings().tolerance
    assert weights @ brute_force.assign_to_centres(positions, centres)[
        1
    ] <= 1.1 * brute_force.best_kmeans_cost(positions, weights, k)


def assert_cluster_stats_match(clusters: pd.DataFrame, positions, weights):
    """Assert that each cluster's point count and SSE match a brute-force assignment."""
    labels, sq_distances = brute_force.assign_to_centres(
        positions, clusters[["latitude", "longitude"]].to_numpy()
    )
    assert clusters.n_points.tolist() == np.bincount(labels, weights).tolist()
    assert clusters.sse.tolist() == pytest.approx(
        np.bincount(labels, weights * sq_distances)
    )


def expected_top_products(
    points: pd.DataFrame, order_lines: pd.DataFrame
) -> list[str] | None:
    """Return the top five products by order lines weighted by customer point count, or None if no lines match."""
    demand = order_lines.merge(
        points.groupby("customer_id").size().rename("n_points").reset_index()
    )
    totals = demand.groupby("product_id").n_points.sum().to_dict()
    return (
        None
        if demand.empty
        else sorted(totals, key=lambda product: (-totals[product], product))[:5]
    )


class TestFit:
    @pytest.mark.parametrize(
        "shape", ["uniform", "heavy spot", "remote outliers", "one street"]
    )
    def test_fit_is_near_optimal_across_distributions(self, spark, shape):
        rng = np.random.default_rng(1)
        positions = rng.uniform(-20, 20, (12_000, 2))
        weights = rng.integers(1, 5, 12_000)
        if shape == "heavy spot":
            positions[:4000], weights[:4000] = rng.normal(7, 0.02, (4000, 2)), 10**8
        elif shape == "remote outliers":
            positions[:3] = [(4e6, 0), (5e6, 1), (-9e5, 9e5)]
        elif shape == "one street":
            positions = positions / 1e4 - 23
        centres = kmeans.fit_centres(
            create_points_df(spark, positions, weights), 12
        ).toPandas()
        assert centres.sort_values(
            ["latitude", "longitude"]
        ).cluster_id.tolist() == list(range(12))
        assert_converged_near_optimal(
            positions, weights, centres[["latitude", "longitude"]].to_numpy(), 12
        )

    def test_all_restarts_converge_and_lowest_cost_is_selected_regardless_of_partitioning(
        self, spark
    ):
        rng = np.random.default_rng(2)
        positions = rng.normal(size=(30_000, 2)) + 9 * rng.integers(4, size=(30_000, 2))
        weights = rng.integers(1, 99, 30_000)
        points = create_points_df(spark, positions, weights)
        results = []
        for n_partitions in (4, 7):
            shuffle_config = {
                "spark.sql.shuffle.partitions": str(n_partitions),
                "spark.sql.adaptive.enabled": "false",
            }
            with temporary_settings(spark, shuffle_config):
                if n_partitions == 4:
                    runs = kmeans.run_to_convergence(
                        points.selectExpr("*", "0 AS group_no"),
                        1,
                        [13],
                        KMeansSettings(),
                    )
                    results.append(
                        min(runs, key=lambda run: run.cost).numbered_centres()
                    )
                else:
                    results.append(
                        collect_sorted_rows(
                            kmeans.fit_centres(points.repartition(n_partitions), 13)
                        )
                    )
        assert_same_rows(*results)
        assert (
            sorted(run.start for run in runs) == list(range(10))
            and len({run.cost for run in runs}) > 1
        )
        for run in runs:
            next_centres, _ = brute_force.lloyd_step(positions, weights, run.centres)
            assert (
                np.hypot(*(next_centres - run.centres).T).max()
                <= KMeansSettings().tolerance
            )
            assert run.cost == pytest.approx(
                weights @ brute_force.assign_to_centres(positions, run.centres)[1]
            )

    def test_point_count_needs_no_extra_job_and_distributed_fit_gives_same_centres(
        self, spark, monkeypatch
    ):
        positions = np.random.default_rng(4).normal(size=(900, 2)).round(1)
        weights = np.full(900, 2**50 + 1)
        tiles = PointTiles.of(create_points_df(spark, positions, weights))
        tracker = spark.sparkContext.statusTracker()
        last_job_id = max(tracker.getJobIdsForGroup())
        assert (
            kmeans.choose_cluster_count(tiles) == 120
            and max(tracker.getJobIdsForGroup()) == last_job_id
        )
        assert (
            tiles.n_points
            == sum(row.n_points for row in tiles.points().collect())
            == 900 * (2**50 + 1)
        )
        baseline = collect_sorted_rows(
            kmeans.fit_centres(tiles, 3, KMeansSettings(starts=2))
        )
        monkeypatch.setattr(point_tiles, "MOST_GATHERED_ROWS", 0)
        assert_same_rows(
            collect_sorted_rows(kmeans.fit_centres(tiles, 3, KMeansSettings(starts=2))),
            baseline,
        )

    @pytest.mark.parametrize(("share_of_range", "n_waves"), [(0.5, 1), (1.1, 2)])
    def test_tile_file_count_is_multiple_of_parallelism(
        self, spark, monkeypatch, share_of_range, n_waves
    ):
        positions = np.random.default_rng(5).normal(size=(9_000, 2))
        cores = spark.sparkContext.defaultParallelism
        points = materialize(create_points_df(spark, positions, np.arange(9_000) + 1))
        monkeypatch.setattr(point_tiles, "LEAST_RANGE_BYTES", 1)
        monkeypatch.setattr(
            point_tiles,
            "MOST_RANGE_BYTES",
            estimate_size_bytes(points) / cores / share_of_range,
        )
        tiles = PointTiles.of(points, census=points)
        assert len(tiles.table.inputFiles()) == n_waves * cores
        assert collect_sorted_rows(tiles.points()) == collect_sorted_rows(points)

    def test_raises_when_fit_does_not_converge(self, spark):
        points = create_points_df(
            spark,
            np.random.default_rng(2).uniform(0, 99, (3000, 2)),
            np.ones(3000, int),
        )
        with pytest.raises(ConvergenceError, match="still moving after 1 passes"):
            kmeans.fit_centres(points, 9, KMeansSettings(most_passes=1))

    @pytest.mark.parametrize(
        ("k", "expected"), [(1, [(0, 0.4, 0.2)]), (5, [(0, 0.1, 0.2), (1, 1.3, 0.2)])]
    )
    def test_handles_single_cluster_and_more_clusters_than_positions(
        self, spark, k, expected
    ):
        points = literal_frame(
            spark, [(0.1, 0.2, 2), (0.1, 0.2, 1), (1.3, 0.2, 1)], POINTS_SCHEMA
        )
        assert collect_sorted_rows(kmeans.fit_centres(points, k)) == expected

    def test_extreme_outlier_does_not_affect_other_clusters(self, spark):
        points = literal_frame(
            spark, [(0, 0, 1), (0, 2, 1), (9, 9, 5), (1e300, -1e300, 7)], POINTS_SCHEMA
        )
        assert collect_sorted_rows(kmeans.fit_centres(points, 3)) == [
            (0, 0, 1),
            (1, 9, 9),
            (2, 1e300, -1e300),
        ]

    def test_seed_determines_result(self, spark):
        points = create_points_df(
            spark, np.random.default_rng(3).uniform(size=(500, 2)), np.ones(500, int)
        )
        baseline, same_seed, other_seed = (
            collect_sorted_rows(kmeans.fit_centres(points, 15, KMeansSettings(seed)))
            for seed in (1, 1, 2)
        )
        assert baseline == same_seed != other_seed

    def test_groups_are_fitted_independently_across_blocks(self, spark):
        rows = [(x + group, 0, 1, group) for group in range(4) for x in (0, 2, 100)]
        groups = literal_frame(spark, zip([0, 1, 3, 99]), "g int")
        centres = kmeans.fit_groups(
            literal_frame(spark, rows, POINTS_SCHEMA + ", g int"),
            groups,
            2,
            block_size=2,
        )
        assert collect_sorted_rows(centres) == [
            (g, cluster_id, x + g, 0)
            for g in (0, 1, 3)
            for cluster_id, x in enumerate((1, 100))
        ]


class TestClusteringJobs:
    @pytest.fixture
    def points(self, hostile_dir):
        return brute_force.load_all_points(hostile_dir)

    def test_geo_kmeans_is_near_optimal_on_sample_data(self, spark, sample_dir):
        positions, weights = brute_force.to_weighted_positions(
            brute_force.load_all_points(sample_dir)
        )
        clusters = (
            clustering.geo_kmeans(spark, sample_dir).orderBy("cluster_id").toPandas()
        )
        k = int(np.sqrt(weights.sum()) // 15)
        assert set(zip(clusters.k, clusters.total_points, strict=True)) == {
            (k, weights.sum())
        }
        assert_cluster_stats_match(clusters, positions, weights)
        assert_converged_near_optimal(
            positions, weights, clusters[["latitude", "longitude"]].to_numpy(), k
        )

    def test_labels_match_saved_model(self, spark, hostile_dir, points, tmp_path):
        labelled_df = clustering.geo_kmeans_labels(
            spark, hostile_dir, model=str(tmp_path / "model")
        )
        centres = (
            pd.read_parquet(tmp_path / "model")
            .set_index("cluster_id")
            .sort_index()
            .to_numpy()
        )
        positions, weights = brute_force.to_weighted_positions(points)
        labels, sq_distances = brute_force.assign_to_centres(positions, centres)
        columns = [
            *positions.T,
            weights,
            labels,
            *centres[labels].T,
            np.sqrt(sq_distances),
        ]
        assert_same_rows(
            collect_sorted_rows(labelled_df),
            list(zip(*(column.tolist() for column in columns), strict=True)),
        )
        assert_converged_near_optimal(positions, weights, centres, 40)

    def test_sse_does_not_increase_with_cluster_count(self, spark, hostile_dir, points):
        fits = (
            clustering.cluster_count_sweep(spark, hostile_dir).orderBy("k").toPandas()
        )
        assert fits.k.tolist() == [30, 60, 90, 120] and fits.sse.is_monotonic_decreasing
        for fit in fits.itertuples():
            assert (
                fit.n_points == len(points)
                and 1 / fit.k <= 1 / fit.n_clusters <= fit.max_cluster_share <= 1
            )
            assert fit.mean_distance <= np.sqrt(fit.sse / fit.n_points)
            assert fit.sse <= 1.1 * brute_force.best_kmeans_cost(
                *brute_force.to_weighted_positions(points), fit.k
            )

    def test_refined_sites_match_twenty_lloyd_iterations(
        self, spark, hostile_dir, points
    ):
        regional_points = points.dropna(subset="region")
        initial_centres = regional_points.groupby("region")[["lat", "lng"]].mean()
        sites = initial_centres.to_numpy()
        for _ in range(20):
            sites, sizes = brute_force.lloyd_step(
                *brute_force.to_weighted_positions(regional_points), sites
            )
        expected = list(
            zip(
                initial_centres.index, *sites.T, sizes.astype(int).tolist(), strict=True
            )
        )
        assert_same_rows(
            collect_sorted_rows(clustering.refine_sites(spark, hostile_dir)), expected
        )

    def test_dense_regions_are_split_into_three_subclusters(
        self, spark, hostile_dir, points
    ):
        subclusters = (
            clustering.split_dense_regions(spark, hostile_dir)
            .orderBy("sub_cluster")
            .toPandas()
        )
        total_customers = points.dropna(subset="region").customer_id.nunique()
        inliers_by_region = {
            region: brute_force.trim_outliers(group)
            for region, group in points.groupby("region")
        }
        assert set(subclusters.region) == {
            name
            for name, inliers in inliers_by_region.items()
            if inliers.customer_id.nunique() > 0.08 * total_customers
        }
        for region, region_subclusters in subclusters.groupby("region"):
            inliers, centres = (
                inliers_by_region[region],
                region_subclusters[["latitude", "longitude"]].to_numpy(),
            )
            labels, _ = brute_force.assign_to_centres(
                inliers[["lat", "lng"]].to_numpy(), centres
            )
            assert (
                region_subclusters.customer_count.tolist()
                == inliers.groupby(labels).customer_id.nunique().tolist()
            )
            assert set(region_subclusters.region_points) == {len(inliers)}
            assert set(region_subclusters.region_customers) == {
                inliers.customer_id.nunique()
            }
            assert_cluster_stats_match(
                region_subclusters, *brute_force.to_weighted_positions(inliers)
            )
            assert_converged_near_optimal(
                *brute_force.to_weighted_positions(inliers), centres, 3
            )

    def test_regional_allocation_splits_only_flagged_regions(
        self, spark, hostile_dir, points
    ):
        sites = (
            clustering.allocate_region_warehouses(spark, hostile_dir)
            .toPandas()
            .set_index("warehouse_id")
        )
        regions = (
            run_sql(REGION_WAREHOUSES, hostile_dir).to_pandas().set_index("region")
        )
        assert (
            sites.groupby("region").is_split.all().to_dict()
            == regions.needs_split.to_dict()
        )
        assert (
            sites[~sites.is_split].customer_count.to_dict()
            == regions[~regions.needs_split].customer_count.to_dict()
        )
        order_lines = run_sql(DELIVERED_ORDER_LINES, hostile_dir).to_pandas()
        for region, region_sites in sites.sort_index().groupby("region"):
            region_points = points[points.region == region]
            assert [list(items) for items in region_sites.top_items] == [
                expected_top_products(region_points, order_lines)
            ] * len(region_sites)
            if region_sites.is_split.all():
                inliers = brute_force.trim_outliers(region_points)
                centres = region_sites[["latitude", "longitude"]].to_numpy()
                subclusters = inliers.groupby(
                    brute_force.assign_to_centres(
                        inliers[["lat", "lng"]].to_numpy(), centres
                    )[0]
                )
                assert (
                    region_sites.customer_count.tolist()
                    == subclusters.customer_id.nunique().tolist()
                )
                assert centres == pytest.approx(
                    subclusters[["lat", "lng"]].mean().to_numpy(), abs=0.01
                )

    def test_empty_input_yields_empty_reports_and_fits_raise(self, spark, empty_dir):
        for job in (
            clustering.cluster_count_sweep,
            clustering.refine_sites,
            clustering.split_dense_regions,
        ):
            assert job(spark, empty_dir).collect() == []
        for job in (clustering.geo_kmeans, clustering.allocate_warehouses):
            with pytest.raises(CoverageError, match="no customer"):
                job(spark, empty_dir)


class TestAllocation:
    def expected_plan(
        self, points: pd.DataFrame, order_lines: pd.DataFrame
    ) -> tuple[list, list, list]:
        """Return expected warehouses, log and catchments for points labelled by ``cluster_id`` and ``sub_cluster``."""
        warehouses = []
        log = []
        assignments = pd.Series(None, points.index, object)
        total_customers = points.customer_id.nunique()
        for cluster_id, cluster_points in points.groupby("cluster_id"):
            if (
                top_products := expected_top_products(cluster_points, order_lines)
            ) is None:
                continue
            inliers = brute_force.trim_outliers(cluster_points)
            n_inlier_customers = inliers.customer_id.nunique()
            is_split = n_inlier_customers / total_customers > 0.08
            centre = (cluster_points.lat.mean(), cluster_points.lng.mean())
            ratio = float(round(Fraction(n_inlier_customers, total_customers), 4))
            log.append(
                (
                    cluster_id,
                    len(cluster_points),
                    *centre,
                    len(cluster_points) - len(inliers),
                    n_inlier_customers,
                    ratio,
                    3 * is_split,
                )
            )
            split_sites = [
                (f"{cluster_id}_{int(sub_id)}", group, group)
                for sub_id, group in inliers.groupby("sub_cluster")
            ]
            for warehouse_id, site_points, served_points in (
                split_sites
                if is_split
                else [(str(cluster_id + 1), cluster_points, inliers)]
            ):
                n_customers = served_points.customer_id.nunique()
                share = Fraction(n_customers, total_customers)
                size = (
                    "large" if share > 0.04 else "medium" if share > 0.015 else "small"
                )
                metrics = (
                    n_customers,
                    float(round(share, 4)),
                    size,
                    float(round(10 + 15 * min(share * 10, 1), 2)),
                )
                warehouses.append(
                    (
                        warehouse_id,
                        site_points.lat.mean(),
                        site_points.lng.mean(),
                        *metrics,
                        top_products,
                        is_split,
                    )
                )
                assignments[served_points.index] = warehouse_id
        warehouse_ids, *coordinates = list(zip(*sorted(warehouses), strict=True))[:3]
        nearest, _ = brute_force.assign_to_centres(
            points[["lat", "lng"]].to_numpy(), np.column_stack(coordinates)
        )
        point_counts = points.groupby(
            [
                assignments.where(
                    assignments.notna(), np.array(warehouse_ids)[nearest]
                ),
                "zip",
            ]
        ).size()
        primary_areas = set(point_counts.groupby("zip").idxmax())
        catchments = [
            (*area, n_points, area in primary_areas)
            for area, n_points in point_counts.items()
        ]
        return warehouses, log, catchments

    @pytest.mark.parametrize("paths", ["small", "large"])
    def test_post_clustering_steps_match_brute_force(
        self, spark, hostile_dir, request, monkeypatch, paths
    ):
        if paths == "large":
            request.getfixturevalue("as_if_large")
        scan_spy = Mock(wraps=joins._scan_for_hot_keys)
        monkeypatch.setattr(joins, "_scan_for_hot_keys", scan_spy)
        allocation = allocate(Shop.from_parquet(spark, hostile_dir))
        points = brute_force.load_all_points(hostile_dir)
        for df, label_col in (
            (allocation.clusters.points, "cluster_id"),
            (allocation.divided_points, "sub_cluster"),
        ):
            labels = (
                df.selectExpr("latitude AS lat", "longitude AS lng", label_col)
                .distinct()
                .toPandas()
            )
            points = points.merge(labels, how="left", validate="many_to_one")
        order_lines = run_sql(DELIVERED_ORDER_LINES, hostile_dir).to_pandas()
        warehouses, log, catchments = self.expected_plan(points, order_lines)

        assert allocation.n_clusters == 30 and {site[-1] for site in warehouses} == {
            True,
            False,
        }
        assert_same_rows(
            collect_sorted_rows(
                allocation.warehouses.drop("cluster_id", "sub_cluster")
            ),
            warehouses,
        )
        assert_same_rows(collect_sorted_rows(allocation.log), log)
        assert_same_rows(collect_sorted_rows(allocation.catchments), catchments)
        sizes = Counter(site[5] for site in warehouses)
        assert collect_sorted_rows(allocation.sizes) == [
            (sizes["large"], sizes["medium"], sizes["small"], len(warehouses))
        ]
        scan_counts = Counter(
            (call.args[0].semanticHash(), call.args[1])
            for call in scan_spy.call_args_list
        )
        assert set(scan_counts.values()) == {1}
        if paths == "small":
            # Multiple versions of a hot order fan out its items, so order_id is checked for skew at any data size.
            assert [key for _, key in scan_counts] == ["order_id"]

    def test_single_cluster_matches_hand_computed_result(
        self, spark, worked_dir, caplog
    ):
        (entry,) = clustering.allocation_cluster_log(
            spark, worked_dir, n_clusters=1
        ).collect()
        assert tuple(entry) == pytest.approx((0, 5, -23.0, -45.6, 1, 2, 0.6667, 3))
        with caplog.at_level(logging.INFO, "depotlens"):
            sites = collect_sorted_rows(
                clustering.allocate_warehouses(spark, worked_dir, n_clusters=1)
            )
        assert sites == [
            ("0_0", -23.5, -46.5, 2, 0.6667, "large", 25.0, ["pA", "pB"], True),
            ("0_1", -23.0, -46.0, 2, 0.6667, "large", 25.0, ["pA", "pB"], True),
        ]
        assert (
            "0 small, 0 medium and 2 large" in caplog.text
            and "'outliers_removed': 1" in caplog.text
        )

    def test_writes_cluster_log_and_sizes_without_logging_enabled(
        self, spark, worked_dir, tmp_path
    ):
        clustering.allocate_warehouses(
            spark, worked_dir, n_clusters=1, target=str(tmp_path)
        )
        assert pd.read_parquet(tmp_path / "sizes").to_numpy().tolist() == [[2, 0, 0, 2]]
        assert pd.read_parquet(tmp_path / "cluster_log").outliers_removed.tolist() == [
            1
        ]

    def test_catchments_cover_all_points_with_one_primary_site_per_zip(
        self, spark, sample_dir
    ):
        by_zip = (
            clustering.warehouse_catchments(spark, sample_dir, n_clusters=12)
            .toPandas()
            .groupby("zip")
        )
        assert (
            by_zip.n_points.sum().to_dict()
            == brute_force.load_all_points(sample_dir).groupby("zip").size().to_dict()
        )
        assert set(by_zip.is_primary.sum()) == {1}

    def test_catchments_scan_point_coordinates_only_for_reassignment(
        self, spark, worked_dir
    ):
        catchments = clustering.warehouse_catchments(spark, worked_dir, n_clusters=1)
        assert collect_sorted_rows(catchments.groupBy().sum("n_points")) == [(5,)]
        plan = catchments._jdf.queryExecution().sparkPlan().toString()
        assert len(re.findall(r"FileScan parquet \S*latitude#", plan)) == 1

    def test_raises_without_geolocated_delivered_order_lines(self, spark, tmp_path):
        data_dir = made_up.write_export(
            tmp_path, **made_up.EXAMPLE_TABLES | {"order_items": [("o4", 1), ("o7", 1)]}
        )
        with pytest.raises(CoverageError, match="no delivered order line"):
            clustering.allocation_cluster_log(spark, data_dir)
