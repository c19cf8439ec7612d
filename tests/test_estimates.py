"""Tests that approximate jobs stay within their error bounds and the regression matches a direct least-squares fit."""

import math

import numpy as np
import pytest

from depotlens.operators.economics import GROWTH_INDICATORS
from depotlens.plans import (
    delivery,
    delivery_sql,
    demand,
    demand_sql,
    economics,
    economics_sql,
    regions,
    regions_sql,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate: float, sorted_values, q: float, rank_error: float
) -> None:
    n = len(sorted_values)
    min_rank = max(math.floor((q - rank_error) * n), 1)
    max_rank = min(math.ceil((q + rank_error) * n) + 1, n)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_approx_delivery_quartiles_within_rank_error(spark, data_dir):
    exact = {
        row["customer_state"]: row
        for row in run_sql(delivery_sql.SORTED_DAYS_BY_STATE, data_dir).to_pylist()
    }
    estimates = delivery.approx_delivery_percentiles(spark, data_dir).collect()
    assert sorted(row.customer_state for row in estimates) == sorted(exact)
    for row in estimates:
        days = exact[row.customer_state]["days"]
        assert row.n_orders == len(days) and row.p25 <= row.p50 <= row.p75
        for estimate, q in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_within_rank_error(estimate, days, q, 0.01)


def test_approx_region_radius_within_rank_error(spark, data_dir):
    points_by_region = dict(
        list(
            run_sql(regions_sql.REGION_POINT_DISTANCES, data_dir)
            .to_pandas()
            .groupby("region")
        )
    )
    estimates = regions.approx_region_radius(spark, data_dir).collect()
    assert sorted(row.region for row in estimates) == sorted(points_by_region)
    for row in estimates:
        points = points_by_region[row.region]
        assert row[1:4] == pytest.approx(
            (len(points), points.lat.mean(), points.lng.mean()), rel=1e-12
        )
        assert_within_rank_error(row.radius_p95, np.sort(points.distance), 0.95, 0.005)


def test_approx_region_customers_within_error_bounds(spark, data_dir):
    exact = {
        row["region"]: row
        for row in run_sql(regions_sql.UNTRIMMED_REGION_CUSTOMERS, data_dir).to_pylist()
    }
    estimates = regions.approx_region_customers(spark, data_dir).collect()
    assert sorted(row.region for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.density_ratio == row.customer_count / row.total_customers
        for column in ("customer_count", "total_customers"):
            assert row[column] == pytest.approx(
                exact[row.region][column], rel=0.05, abs=2
            )


def test_approx_top_products_within_error_bounds(spark, data_dir):
    estimates = {
        row[:2]: row for row in demand.approx_top_products(spark, data_dir).collect()
    }
    for exact in run_sql(demand_sql.LINES_BY_STATE_AND_PRODUCT, data_dir).to_pylist():
        n_lines = exact["n_lines"]
        state_lines = exact["state_lines"]
        if estimate := estimates.pop(
            (exact["customer_state"], exact["product_id"]), None
        ):
            assert estimate.state_lines == state_lines and n_lines >= 0.01 * state_lines
            assert abs(estimate.est_lines - n_lines) <= 0.005 * state_lines
        else:
            assert n_lines <= 0.02 * state_lines
    assert not estimates


def test_demand_regression_matches_least_squares(spark, data_dir):
    months = (
        run_sql(economics_sql.ECONOMIC_REPORT, data_dir)
        .to_pandas()
        .sort_values("year_month")
    )
    months = months[np.isfinite(months[list(GROWTH_INDICATORS)]).all(axis=1)]
    counts = months.orders_count.to_numpy()
    month_indices = range(len(months))
    design_matrix = np.column_stack(
        [np.ones(len(months)), month_indices, months[list(GROWTH_INDICATORS)]]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, counts)[0]
    expected = [
        (*month, 1 - ((counts - fitted) ** 2).mean() / counts.var())
        for month in zip(
            months.year_month, counts.tolist(), month_indices, fitted, strict=True
        )
    ]
    assert_same_rows(
        collect_sorted_rows(economics.demand_indicator_regression(spark, data_dir)),
        expected,
    )
