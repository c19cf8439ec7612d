"""Test how many rows full-table operations shuffle. All data is synthetic."""

import uuid
from collections.abc import Callable

import pyarrow.parquet as pq

from depotlens import Catalog, Shop
from depotlens.operators.cohorts import Cohorts
from depotlens.operators.demand import Purchases, get_buyer_ids
from depotlens.operators.frames import materialize, materialize_sorted
from depotlens.operators.reporting import compute_shop_totals
from depotlens.session import temporary_settings
from depotlens.sources.export_lines import ExportFiles
from tests import made_up

N_ROWS = 6_000


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Run an action with automatic broadcast joins disabled and return the number of shuffle records written."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def create_clean_shop(spark) -> Shop:
    """Create a clean shop in which each customer has one order with one item."""
    id_exprs = {
        name: f"md5(concat('{name}', id)) AS {name}_id"
        for name in ("customer", "order")
    }
    table_exprs = {
        "customers": [id_exprs["customer"], "id % 5 AS zip"],
        "orders": [
            id_exprs["order"],
            id_exprs["customer"],
            "'delivered' AS order_status",
        ],
        "order_items": [id_exprs["order"], "'p' AS product_id"],
    }
    tables = {
        name: materialize(spark.range(N_ROWS).selectExpr(*exprs))
        for name, exprs in table_exprs.items()
    }
    return Shop(spark, Shop.from_frames(spark, **tables).raw, is_clean=True)


def test_merge_into_hot_zip_does_not_shuffle_existing_positions(spark, tmp_path):
    lines = made_up.make_export_lines(
        1, "geolocation", "zip,geolocation_lat,geolocation_lng", "1,7,0", "1,7,1"
    )
    existing_rows = [(1, str(i), "0") for i in range(N_ROWS)]
    data_dir = made_up.write_export(
        tmp_path, geolocation=existing_rows, export_lines=lines
    )
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    catalog.fill(Shop.from_parquet(spark, data_dir), ["geolocation"])
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: catalog.merge(ExportFiles.from_parquet(spark, data_dir))
        )
        < 100
    )
    assert catalog.shop().geolocation.count() == N_ROWS + 1


def test_cohorts_shuffle_addresses_once(spark):
    shop = create_clean_shop(spark)
    assert N_ROWS <= count_shuffled_rows(spark, lambda: Cohorts(shop)) < N_ROWS + 100


def test_orders_are_shuffled_once_each_for_customer_and_item_joins(spark):
    purchases = Purchases(create_clean_shop(spark))
    assert purchases.cohorts
    assert (
        4 * N_ROWS
        <= count_shuffled_rows(spark, purchases.count_items)
        < 4 * N_ROWS + 100
    )


def test_get_buyer_ids_shuffles_orders_once(spark):
    shop = create_clean_shop(spark)
    assert (
        3 * N_ROWS
        <= count_shuffled_rows(spark, lambda: get_buyer_ids(shop).count())
        < 3 * N_ROWS + 100
    )
    assert get_buyer_ids(shop).count() == N_ROWS


def test_totals_reuse_materialized_clean_addresses(spark, tmp_path):
    valid_rows = [
        (uuid.uuid5(uuid.NAMESPACE_OID, str(i)).hex, i % 5) for i in range(N_ROWS)
    ]
    edge_case_rows = [
        (*valid_rows[0], "respelled"),
        (None, 1),
        ("homeless", None),
        (None, None, "nowhere"),
        (),
    ]
    data_dir = made_up.write_export(
        tmp_path,
        customers=2 * (valid_rows + edge_case_rows),
        order_items=[("o", 1), ("o", 1), ()],
    )
    shop = Shop.from_parquet(spark, data_dir)
    assert count_shuffled_rows(spark, lambda: shop.addresses) >= N_ROWS
    assert (
        count_shuffled_rows(spark, compute_shop_totals(shop, shop.addresses).collect)
        < 100
    )
    assert (
        compute_shop_totals(shop, shop.addresses).first()
        == compute_shop_totals(shop).first()
        == (N_ROWS + 4, 1, 0.0)
    )


def test_materialize_sorted_evaluates_input_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    sorted_df = materialize_sorted(
        spark.range(99, -1, -1).mapInArrow(count_rows, "id long"), "id"
    )
    ids = [
        value
        for path in sorted(sorted_df.inputFiles())
        for value in pq.read_table(path)["id"].to_pylist()
    ]
    assert ids == list(range(100)) and n_computed.value == 100
