"""Test the physical plan properties that jobs need in order to scale to very large exports."""

import re

import pytest

from depotlens.plans import (
    delivery,
    demand,
    economics,
    geography,
    ingestion,
    quality,
    regions,
    storage,
)
from depotlens.sources import csv_files


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, omitting the initial plans replaced by AQE."""
    df.collect()
    final_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(re.match(r"[ :+-]*", line).group())
        if "== Initial Plan ==" in line and (
            initial_plan_indent is None or indent < initial_plan_indent
        ):
            initial_plan_indent = indent
        elif initial_plan_indent is None or indent < initial_plan_indent:
            final_lines.append(line)
            initial_plan_indent = None
    return "\n".join(final_lines)


@pytest.mark.parametrize(
    "job",
    [delivery.delivery_report, delivery.order_delivery_speed, economics.monthly_orders],
)
def test_orders_are_scanned_once_with_predicate_pushdown(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "EqualTo(order_status,delivered)" in plan


def test_status_counts_scan_single_column_once(spark, sample_dir):
    plan = get_final_plan(quality.order_status_counts(spark, sample_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<order_status:string>"]


def test_customer_state_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_final_plan(economics.state_order_forecast(spark, sample_dir))
    assert "ReadSchema: struct<customer_id:string,customer_state:string>" in plan


def test_each_coordinate_is_parsed_once_after_single_shuffle(spark, sample_dir):
    plan = get_final_plan(storage.clean_geolocation(spark, sample_dir))
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (2, 1)


def test_export_lines_are_parsed_without_shuffle(spark, sample_dir):
    assert "hashpartitioning" not in get_final_plan(
        ingestion.ingest_orders_csv(spark, sample_dir)
    )


def test_dense_price_series_is_not_shuffled(spark, sample_dir):
    plan = get_final_plan(demand.product_price_series_filled(spark, sample_dir))
    assert plan.index("Generate explode") < plan.index("Exchange")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        demand.delivered_order_lines,
        geography.customer_points,
        regions.region_top_products,
    ],
)
def test_large_joins_are_salted_equi_joins_in_jvm(spark, hostile_dir, job):
    plan = get_final_plan(job(spark, hostile_dir))
    assert re.search(r"SortMergeJoin .*_salt", plan)
    assert not re.search(r"Broadcast|Cartesian|Python|SinglePartition", plan)


def test_top_products_apply_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_final_plan(regions.region_top_products(spark, sample_dir)),
    )


def test_csv_quote_validation_does_not_sort_lines(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    blocks_df = csv_files._scan_blocks(spark, str(tmp_path))
    assert "Sort" not in get_final_plan(blocks_df)
    assert blocks_df.select("n_crossings", "last_closes").collect() == [(2, True)]
