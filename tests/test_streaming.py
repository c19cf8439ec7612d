"""Tests that each streaming job matches its batch equivalent, even when a micro-batch is replayed."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from depotlens import Shop
from depotlens.cli import STREAMS, main
from depotlens.operators import joins
from depotlens.operators.frames import literal_frame, materialize
from depotlens.operators.geocoding import positions, build_weighted_points
from depotlens.operators.joins import StaticLookup
from depotlens.operators.kmeans import describe_clusters
from depotlens.plans.regions_sql import REGION_TOP_PRODUCTS
from depotlens.session import temporary_settings
from depotlens.streaming import geography, geography_sql, orders, orders_sql
from depotlens.streaming.runtime import Destination, read_table_stream
from tests import brute_force, made_up, modes
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.test_plan_shapes import get_final_plan


class StreamingJobHarness:
    """Writes rows to a streaming job's input directories and runs it until all available data is processed."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.n_deliveries = 0
        self.destination = Destination(
            str(folder / "result"), str(folder / "checkpoint"), state_partitions=2
        )

    def deliver(self, job, **tables):
        self.n_deliveries += 1
        for name, rows in tables.items():
            made_up.write_table(
                self.folder / name / f"{self.n_deliveries}.parquet", name, rows
            )
        streams = [
            read_table_stream(self.spark, name, self.folder / name) for name in tables
        ]
        job(*streams, self.destination).awaitTermination()
        return self.destination.read(self.spark)

    def forget_last_commit(self):
        """Delete each checkpoint's last commit to simulate a crash after the output write and replay the batch."""
        for commits_dir in (self.folder / "checkpoint").rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def replay(self, job, *table_names):
        """Process the dirty test tables in three batches, simulating a crash after the second."""
        tables = made_up.generate_dirty_tables()
        for batch_index in range(3):
            result_df = self.deliver(
                job, **{name: tables[name][batch_index::3] for name in table_names}
            )
            if batch_index == 1:
                self.forget_last_commit()
        return result_df


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def beside(spark, hostile_dir):
    """Return a function that binds a job to an export's static tables, excluding the table it streams."""

    def bind_static_tables(job, data_dir=hostile_dir, **options):
        def load_table(name):
            assert name not in dict(STREAMS.values())[job]
            return Shop.from_parquet(spark, data_dir).raw(name)

        return lambda stream_df, destination: job(
            stream_df, Shop(spark, load_table), destination, **options
        )

    return bind_static_tables


def test_clean_orders(feed, hostile_dir):
    assert_matches_sql(
        feed.replay(orders.keep_clean_orders, "orders"),
        orders_sql.CLEAN_ORDER_ROWS,
        hostile_dir,
    )


def test_monthly_orders(feed, beside, hostile_dir):
    monthly_df = feed.replay(beside(orders.keep_monthly_orders), "orders")
    assert_matches_sql(
        monthly_df.drop("year"), orders_sql.MONTHS_WITH_INDICATORS, hostile_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_delivery_by_state(feed, beside, hostile_dir):
    delivery_df = feed.replay(beside(orders.keep_delivery_by_state), "orders")
    assert_matches_sql(delivery_df, orders_sql.DELIVERY_BY_STATE, hostile_dir)


@pytest.mark.parametrize("rows_per_piece", [1_000, 10], ids=["plain", "salted"])
def test_order_lines(feed, hostile_dir, monkeypatch, rows_per_piece):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_PIECE", rows_per_piece)
    order_lines_df = feed.replay(orders.keep_order_lines, "orders", "order_items")
    assert_matches_sql(order_lines_df, orders_sql.MATCHED_ORDER_LINES, hostile_dir)


@pytest.mark.usefixtures("as_if_large")
def test_region_top_products(feed, beside, hostile_dir):
    ranking_df = feed.replay(beside(orders.keep_region_top_products), "order_items")
    assert_matches_sql(ranking_df, REGION_TOP_PRODUCTS, hostile_dir)


@pytest.mark.usefixtures("as_if_large")
def test_region_sizes(feed, beside, hostile_dir):
    sizes_df = feed.replay(beside(geography.keep_region_sizes), "customers")
    assert_matches_sql(sizes_df, geography_sql.UNTRIMMED_REGION_SIZES, hostile_dir)


def test_zip_centroids(feed, hostile_dir):
    centroids_df = feed.replay(geography.keep_zip_centroids, "geolocation")
    assert_matches_sql(centroids_df, geography_sql.ZIP_CENTROIDS, hostile_dir)


def test_streaming_kmeans_cost_is_close_to_batch_fit(spark, feed, beside, hostile_dir):
    centres_df = feed.replay(beside(geography.keep_cluster_centres), "customers")
    clusters_pdf = describe_clusters(
        build_weighted_points(Shop.from_parquet(spark, hostile_dir)), centres_df
    ).toPandas()
    coordinates, weights = brute_force.to_weighted_positions(
        brute_force.load_all_points(hostile_dir)
    )
    assert len(clusters_pdf) == 30 and clusters_pdf.n_points.sum() == weights.sum()
    assert clusters_pdf.sse.sum() <= 1.1 * brute_force.best_kmeans_cost(
        coordinates, weights, 30
    )


def test_single_centre_equals_mean_without_double_counting_customers(
    feed, beside, hostile_dir
):
    (centre,) = feed.replay(
        beside(geography.keep_cluster_centres, k=1), "customers"
    ).collect()
    points = brute_force.load_all_points(hostile_dir)
    assert tuple(centre) == pytest.approx(
        (0, points.lat.mean(), points.lng.mean()), abs=1e-8
    )


def test_product_can_drop_out_of_top_n_and_reenter(feed, beside, worked_dir):
    job = beside(orders.keep_region_top_products, worked_dir, n=1)
    assert collect_sorted_rows(feed.deliver(job, order_items=[("o3", 1, "pB")])) == [
        ("SE", 1, "pB", 1)
    ]
    assert collect_sorted_rows(
        feed.deliver(job, order_items=[("o1", 1, "pA"), ("o3", 1, "pB")])
    ) == [("SE", 1, "pA", 2)]
    assert collect_sorted_rows(
        feed.deliver(job, order_items=[("o3", 2, "pB"), ("o3", 3, "pB")])
    ) == [("SE", 1, "pB", 3)]


def test_empty_output_is_readable(spark, tmp_path, beside):
    jobs = {
        "orders": orders.keep_clean_orders,
        "geolocation": geography.keep_zip_centroids,
    }
    for table_name, job in (
        jobs | {"customers": beside(geography.keep_cluster_centres)}
    ).items():
        assert (
            StreamingJobHarness(spark, tmp_path / table_name)
            .deliver(job, **{table_name: [()]})
            .collect()
            == []
        )


def test_job_handles_empty_static_tables(feed, beside, empty_dir):
    job = beside(orders.keep_delivery_by_state, empty_dir)
    assert feed.deliver(job, orders=made_up.EXAMPLE_TABLES["orders"]).collect() == []


def test_cli_counts_late_arriving_order_in_its_purchase_month(
    spark, worked_dir, tmp_path
):
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inbox", "output", "checkpoint")
    ]
    late_orders = [
        made_up.order("o0", "c1", "2018-01-09 09:00:00"),
        made_up.EXAMPLE_TABLES["orders"][1],
    ]
    for batch_index, rows in enumerate([made_up.EXAMPLE_TABLES["orders"], late_orders]):
        made_up.write_table(
            tmp_path / "inbox" / "orders" / f"{batch_index}.parquet", "orders", rows
        )
        assert main(["stream", "monthly_orders", "--data", worked_dir, *path_args]) == 0
    output_df = spark.read.parquet(str(tmp_path / "output")).select(
        "year_month", "orders_count", "econ_act"
    )
    assert collect_sorted_rows(output_df) == [
        ("2018-01", 2, 1),
        ("2018-02", 2, 2),
        ("2018-03", 3, 3),
    ]


def test_new_hot_order_key_is_salted_and_emits_each_pair_once(spark, feed, monkeypatch):
    def run_batch(versions: range, item_ids: range) -> pd.DataFrame:
        order_rows = [made_up.order("o1", f"c{version}", None) for version in versions]
        feed.deliver(
            orders.keep_order_lines,
            orders=order_rows,
            order_items=[("o1", item_id) for item_id in item_ids],
        )
        return pd.read_parquet(
            feed.folder / "checkpoint/cells/batches" / str(feed.n_deliveries - 1)
        )

    monkeypatch.setattr(joins, "MIN_ROWS_PER_PIECE", 10)
    assert set(run_batch(range(2), range(8)).own_piece) == {0}
    # Neither of the first two batches has enough items to trigger salting on its own.
    assert run_batch(range(2), range(8, 17)).dropna(
        subset="left"
    ).other_piece.tolist() == [1, 1]
    assert (
        run_batch(range(3), range(17, 97))
        .dropna(subset="right")
        .own_piece.value_counts()
        .max()
        < 25
    )
    feed.forget_last_commit()
    salted_pdf = run_batch(range(3, 33), range(90, 100))
    assert salted_pdf.dropna(subset="left").own_piece.nunique() > 1
    pairs = collect_sorted_rows(
        feed.destination.read(spark).select("customer_id", "order_item_id")
    )
    assert sorted(pairs) == sorted(
        (f"c{version}", item_id) for version in range(33) for item_id in range(100)
    )


@pytest.fixture
def static_joins(spark, monkeypatch):
    """Capture the output of every static lookup join, with each row's partition ID in ``task``."""

    def spy_join(lookup, rows, census=None):
        joined_df = original_join(lookup, rows, census)
        join_results.append(
            joined_df.withColumn("task", spark_partition_id()).toPandas()
        )
        return joined_df

    original_join = StaticLookup.join
    join_results = []
    monkeypatch.setattr(StaticLookup, "join", spy_join)
    with temporary_settings(spark, modes.UNCOALESCED):
        yield join_results


@pytest.mark.usefixtures("as_if_large")
def test_zip_that_becomes_skewed_mid_stream_is_spread_across_tasks(
    spark, feed, beside, worked_dir, static_joins
):
    input_dir = feed.folder / "customers"
    destination = replace(feed.destination, interval="100 milliseconds")
    made_up.write_table(input_dir / "quiet.parquet", "customers", [("c0", 200)])
    job = beside(geography.keep_region_sizes, worked_dir)(
        read_table_stream(spark, "customers", input_dir), destination
    )
    try:
        job.processAllAvailable()
        made_up.write_table(
            feed.folder / "rush.parquet",
            "customers",
            [(f"c{i}", 100) for i in range(400)],
        )
        (feed.folder / "rush.parquet").rename(input_dir / "rush.parquet")
        job.processAllAvailable()
        assert not job.awaitTermination(0.1)
    finally:
        job.stop()
    assert job.awaitTermination() and collect_sorted_rows(destination.read(spark)) == [
        ("SE", 400, 1.0, "large", True)
    ]
    assert static_joins[-1].task.value_counts(normalize=True).max() < 0.4


def test_items_are_aggregated_by_cohort_and_product_before_region_fan_out(
    feed, beside, worked_dir, static_joins
):
    items = [
        (order_id, item_id, f"p{item_id % 2}")
        for order_id in ("o1", "o2", "o3")
        for item_id in range(100)
    ]
    ranking_df = feed.deliver(
        beside(orders.keep_region_top_products, worked_dir), order_items=items
    )
    assert collect_sorted_rows(ranking_df) == [
        ("SE", 1, "p0", 250),
        ("SE", 2, "p1", 250),
    ]
    assert list(map(len, static_joins)) == [300, 4]


def test_upstream_query_failure_stops_both_queries_and_propagates(spark, feed):
    made_up.write_table(feed.folder / "orders/0.parquet", "orders", [("o1",)])
    stream_df = read_table_stream(spark, "orders", feed.folder / "orders")
    destination = replace(feed.destination, interval="1 second")
    staging = destination.relay(spark, "all", stream_df.schema)
    job = destination.in_two_steps(
        stream_df, lambda *_: 1 / 0, staging, destination.append
    )
    with pytest.raises(Exception, match="division by zero"):
        job.awaitTermination()
    assert spark.streams.active == []


def test_small_batch_writes_only_changed_zip_centroids(feed):
    feed.deliver(
        geography.keep_zip_centroids,
        geolocation=[(zip_code, "1", "2") for zip_code in range(200)],
    )
    files_before = set((feed.folder / "result").rglob("*.parquet"))
    assert (
        feed.deliver(geography.keep_zip_centroids, geolocation=[(77, "3", "4")]).count()
        == 200
    )
    files_after = set((feed.folder / "result").rglob("*.parquet"))
    assert files_before < files_after and pd.read_parquet(
        list(files_after - files_before)
    ).to_numpy().tolist() == [[77, 2, 0, 2, 3]]


@pytest.mark.usefixtures("as_if_large")
def test_batch_join_does_not_shuffle_static_table(spark, hostile_dir):
    positions_df = materialize(positions(Shop.from_parquet(spark, hostile_dir)))
    batch_df = literal_frame(spark, [(7,)], "zip long")
    assert (
        get_final_plan(StaticLookup(positions_df, "zip").join(batch_df)).count(
            "Exchange"
        )
        == 1
    )
    assert "EqualTo(zip,7)" in get_final_plan(
        geography.build_batch_points(batch_df, positions_df)
    )
    assert spark.catalog.listTables() == []


def test_starting_job_preserves_session_config(spark, feed):
    original_conf = spark.conf.getAll
    feed.deliver(orders.keep_clean_orders, orders=made_up.EXAMPLE_TABLES["orders"])
    assert spark.conf.getAll == original_conf
