"""Test the general-purpose operators against brute-force reference results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, spark_partition_id

from depotlens.operators import joins, nearest
from depotlens.operators.frames import (
    iter_row_batches,
    literal_frame,
    materialize_summary,
    with_computed,
)
from depotlens.operators.joins import find_hot_keys, join_lookup, join_salted
from depotlens.operators.nearest import (
    relocate_sites,
    with_nearest_site,
    with_nearest_site_in_group,
)
from depotlens.operators.quantiles import weighted_quantile
from depotlens.operators.ranking import frequent_items, top_n_per_group
from depotlens.operators.regression import with_least_squares_fit
from depotlens.operators.series import fill_calendar, fill_nulls, fit_trend
from depotlens.session import temporary_settings
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows

SITES_SCHEMA = "site string, latitude double, longitude double"
POINTS_SCHEMA = "latitude double, longitude double, n_points bigint"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.mark.usefixtures("as_if_large")
class TestSkewedJoins:
    def test_detects_hot_keys_including_null(self, skewed):
        assert find_hot_keys(skewed, "key") == {0: 6, None: 6}

    def test_detects_hot_keys_from_sample_of_large_table(self, skewed, monkeypatch):
        monkeypatch.setattr(joins, "SKETCHED_BYTES", 5000)
        assert set(find_hot_keys(skewed, "key")) == {0, None}

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize(
        "keys", [[0, 0, 1, 2, None], [1]], ids=["hot key matched", "hot key unmatched"]
    )
    def test_salted_join_matches_unsalted_join(self, spark, skewed, how, keys):
        lookup_df = literal_frame(spark, enumerate(keys), "entry int, key bigint")
        assert collect_sorted_rows(
            join_lookup(skewed, lookup_df, "key", how)
        ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))

    def test_handles_hot_keys_on_both_sides(self, skewed):
        left_df = skewed.filter("id < 90")
        right_df = skewed.filter("id < 60").toDF("key", "other")
        salted_df = join_salted(
            left_df, right_df, "key", left_hot={0: 3, None: 2}, right_hot={0: 4, 7: 2}
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            left_df.join(right_df, "key")
        )

    def test_spreads_hot_keys_across_partitions(self, spark, skewed):
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined_df = join_lookup(
                skewed, spark.range(6000).toDF("key"), "key", "left"
            )
            partition_sizes = [
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            ]
        assert max(partition_sizes) < 6000 / 3

    def test_rejects_left_join_with_right_side_salting(self, skewed):
        with pytest.raises(ValueError, match="unmatched"):
            join_salted(skewed, skewed, "key", "left", right_hot={0: 2})


class TestWeightedQuantile:
    @pytest.fixture
    def groups(self):
        rng = random.Random(3)
        return {
            "spread": [(rng.expovariate(1), rng.randint(1, 9)) for _ in range(900)],
            "narrow": [(5 + rng.random() * 1e-9, 1) for _ in range(500)],
            "ties": [(float(rng.randint(0, 3)), rng.randint(1, 3)) for _ in range(200)],
            "between buckets": [(1.0, 19), (1000.0, 1)],
            "on a rank": [(1.0, 19), (2.0, 1), (3.0, 1)],
            "zeros": [(0.0, 4), (0.0, 1)],
            "single": [(2.5, 1)],
        }

    def quantiles(self, spark, groups, q, **options):
        rows = [
            (name, *row) for name, group_rows in groups.items() for row in group_rows
        ]
        values_df = literal_frame(
            spark, rows, "name string, value double, weight bigint"
        )
        totals_df = values_df.groupBy("name").agg(F.sum("weight").alias("group_weight"))
        quantiles_df = weighted_quantile(
            values_df, totals_df, "name", col("value"), "weight", q, **options
        )
        return {row.name: row.quantile for row in quantiles_df.collect()}

    def exact(self, groups, q):
        return {
            name: np.quantile(np.repeat(*zip(*rows, strict=True)), q)
            for name, rows in groups.items()
        }

    @pytest.mark.parametrize("q", [0, 0.5, 0.95, 1])
    def test_is_exact(self, spark, groups, q):
        assert self.quantiles(spark, groups, q) == pytest.approx(
            self.exact(groups, q), rel=1e-13
        )

    @pytest.mark.usefixtures("as_if_large")
    def test_is_exact_with_multiple_passes(self, spark, groups):
        assert self.quantiles(spark, groups, 0.95) == pytest.approx(
            self.exact(groups, 0.95), rel=1e-13
        )

    def test_approximate_quantile_is_within_rank_error(self, spark, groups):
        lower_bounds = self.exact(groups, 0.93)
        upper_bounds = self.exact(groups, 0.97)
        for name, estimate in self.quantiles(
            spark, groups, 0.95, rank_error=0.02
        ).items():
            assert lower_bounds[name] <= estimate <= upper_bounds[name]


class TestSeries:
    def test_nulls_are_filled_forward_then_backward_within_each_series(self, spark):
        rows = [
            ("a", "01", None),
            ("a", "02", 4.0),
            ("a", "03", None),
            ("a", "04", 6.0),
            ("b", "02", None),
        ]
        series_df = literal_frame(
            spark, rows, "key string, year_month string, value double"
        )
        filled_df = fill_nulls(series_df, ["value"], ["key"])
        assert [value for *_, value in collect_sorted_rows(filled_df)] == [
            4,
            4,
            4,
            6,
            None,
        ]
        assert collect_sorted_rows(
            fill_nulls(filled_df, ["value"], ["key"])
        ) == collect_sorted_rows(filled_df)

    def test_fill_calendar_adds_missing_months(self, spark):
        series_df = literal_frame(
            spark,
            [("a", "02", 1), ("a", "05", 2)],
            "key string, year_month string, value int",
        )
        calendar_df = literal_frame(
            spark, zip(["07", "01", "02", "04", "05", "02"]), "year_month string"
        )
        assert collect_sorted_rows(
            fill_calendar(series_df, calendar_df, ["key"]).drop("key")
        ) == [
            ("01", 1, "backward"),
            ("02", 1, "observed"),
            ("04", 1, "forward"),
            ("05", 2, "observed"),
            ("07", 2, "forward"),
        ]

    def test_trend_requires_minimum_months_and_ignores_calendar_gaps(self, spark):
        rows = [
            ("long", "01", 9),
            ("long", "02", 7),
            ("long", "12", 5),
            ("two", "01", 1),
            ("two", "02", 2),
        ]
        series_df = literal_frame(
            spark, [*rows, ("one", "01", 4)], "key string, year_month string, n bigint"
        )
        assert collect_sorted_rows(
            fit_trend(series_df, "n", ["key"]).select(
                "key", "slope", "intercept", "trend"
            )
        ) == [
            ("long", -2, 9, "decreasing"),
            ("one", None, None, None),
            ("two", None, None, None),
        ]
        assert ("one", 1, 4, 0, 4, "stable") in collect_sorted_rows(
            fit_trend(series_df, "n", ["key"], fewest_months=1)
        )


class TestRanking:
    def test_breaks_ties_by_code_point_and_excludes_null_items(self, spark):
        rows = [
            ("g", None, 9),
            ("g", "😀", 2),
            ("g", "Ａ", 2),
            ("g", "a", 2),
            ("g", "B", 2),
            ("h", "z", 1),
        ]
        top_df = top_n_per_group(
            literal_frame(spark, rows, "g string, item string, n bigint"),
            "g",
            "item",
            "n",
            3,
        )
        assert collect_sorted_rows(top_df.select("g", "rank", "item")) == [
            ("g", 1, "B"),
            ("g", 2, "a"),
            ("g", 3, "Ａ"),
            ("h", 1, "z"),
        ]

    def test_finds_frequent_items_when_long_tail_overflows_sketch(self, spark):
        rng = random.Random(1)
        rows = [("g", f"tail{i}", 1) for i in range(30_000)]
        rows += [
            ("g", f"head{int(rng.expovariate(0.15))}", rng.choice([1, 1, 3]))
            for _ in range(15_000)
        ]
        rng.shuffle(rows)
        exact_counts = Counter()
        for _, item, weight in rows:
            exact_counts[item] += weight
        df = literal_frame(
            spark, [*rows, ("g", None, 500)], "g string, item string, n bigint"
        )
        results = frequent_items(
            df, "g", "item", "n", share=0.015, error=0.004
        ).collect()
        assert (
            {row.item for row in results}
            >= {
                item
                for item, n in exact_counts.items()
                if n > 0.019 * exact_counts.total()
            }
            != set()
        )
        for row in results:
            assert row.group_weight == exact_counts.total()
            assert (
                abs(row.estimate - exact_counts[row.item])
                <= 0.004 * exact_counts.total()
            )


@pytest.mark.parametrize("n_rows", [1, 3, 40])
def test_regression_handles_constant_and_collinear_predictors(spark, n_rows):
    a, b, y = np.random.default_rng(0).normal(size=(3, n_rows))
    data = np.column_stack([a, 1e6 * b, 2 * a - b, np.full(n_rows, 0.1), y])
    df = literal_frame(
        spark,
        data.tolist(),
        "a double, b double, mix double, constant double, y double",
    )
    design_matrix = np.column_stack([np.ones(n_rows), a, b])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
    r_squared = 1 - ((y - fitted) ** 2).mean() / y.var() if n_rows > 1 else None
    actual_df = with_least_squares_fit(df, "y", ["a", "b", "mix", "constant"]).select(
        "y", "fitted", "r_squared"
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [(*pair, r_squared) for pair in zip(y, fitted, strict=True)],
    )


class TestNearestSite:
    @pytest.mark.parametrize("block", [100, 4], ids=["one block", "several blocks"])
    def test_matches_brute_force_and_breaks_ties_by_lowest_site_id(
        self, spark, monkeypatch, block
    ):
        monkeypatch.setattr(nearest, "SITES_PER_BLOCK", block)
        site_coords = np.random.default_rng(0).integers(0, 8, (10, 2)).astype(float)
        grid = np.array([(x, y) for x in range(8) for y in range(8)], float)
        sites_df = literal_frame(
            spark,
            [(f"s{n}", *coords) for n, coords in enumerate(site_coords.tolist())][::-1],
            SITES_SCHEMA,
        )
        points_df = literal_frame(
            spark, grid.tolist(), "latitude double, longitude double"
        )
        labels, _ = brute_force.assign_to_centres(grid, site_coords)
        expected = [
            (*point, f"s{label}", *site_coords[label])
            for point, label in zip(grid, labels, strict=True)
        ]
        assert_same_rows(
            collect_sorted_rows(with_nearest_site(points_df, sites_df, "site")),
            expected,
        )

    def test_assigns_nearest_site_within_same_group(self, spark):
        sites_df = literal_frame(
            spark,
            [("b", 2, 0, 1), ("a", 0, 0, 1), ("far", 50, 0, 2)],
            SITES_SCHEMA + ", g int",
        )
        points_df = literal_frame(
            spark,
            [(1, 0, 1, 1), (3, 0, 1, 1), (0, 0, 1, 2), (0, 0, 1, 3)],
            POINTS_SCHEMA + ", g int",
        )
        assigned_df = with_nearest_site_in_group(
            points_df, sites_df, "g", "site", 3
        ).select("g", "site", "latitude")
        assert collect_sorted_rows(assigned_df) == [
            (1, "a", 1),
            (1, "b", 3),
            (2, "far", 0),
        ]

    def test_site_without_points_is_not_relocated(self, spark):
        sites_df = literal_frame(
            spark, [("a", 0, 0), ("b", 3, 0), ("idle", 90, 90)], SITES_SCHEMA
        )
        points_df = literal_frame(
            spark, [(0, 0, 3), (2, 0, 1), (10, 0, 1)], POINTS_SCHEMA
        )
        after_one_step, after_many_steps = (
            collect_sorted_rows(relocate_sites(points_df, sites_df, "site", steps))
            for steps in (1, 20)
        )
        assert after_one_step == [("a", 0, 0, 3), ("b", 6, 0, 2), ("idle", 90, 90, 0)]
        assert after_many_steps == [
            ("a", 0.5, 0, 4),
            ("b", 10, 0, 1),
            ("idle", 90, 90, 0),
        ]


class TestFrames:
    def test_materialize_summary_inlines_small_results_and_writes_large_results(
        self, spark
    ):
        small_df = materialize_summary(spark.range(10))
        large_df = materialize_summary(spark.range(30_000))
        assert (small_df.count(), bool(small_df.inputFiles())) == (10, False)
        assert (large_df.count(), bool(large_df.inputFiles())) == (30_000, True)

    def test_batches_contain_each_row_exactly_once(self, spark):
        assert [
            [row.id for row in batch] for batch in iter_row_batches(spark.range(5), 2)
        ] == [[0, 1], [2, 3], [4]]

    def test_computed_column_is_not_inlined_into_filters(self, spark):
        df = spark.range(3).selectExpr("string(id) AS text", "id AS `odd.name`")
        computed_df = with_computed(df, {"text": sha1("text")}).filter(
            "text > '0' AND text < 'g'"
        )
        assert computed_df.columns == df.columns
        assert (
            computed_df._jdf.queryExecution().optimizedPlan().toString().count("sha1")
            == 1
        )
