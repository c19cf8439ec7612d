"""End-to-end tests for the batch job and its reports, using hand-computed expected results."""

import csv
import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pytest

from depotlens import DocumentStore, Shop, TimeFormats, VersionedStore, measure, run_etl
from depotlens.cli import main
from depotlens.errors import CoverageError, MalformedFileError, PublishError
from depotlens.operators.frames import literal_frame
from depotlens.plans import delivery, economics, etl, regions
from depotlens.sources import scratch
from depotlens.sources.schemas import SCHEMAS
from tests import made_up
from tests.compare import collect_sorted_rows


def write_input_csvs(input_dir: Path, **overrides: list[tuple]) -> dict[str, Path]:
    """Write the example tables as CSV files and return their paths. No sellers file is written by default."""
    input_dir.mkdir(exist_ok=True)
    for name, rows in (made_up.EXAMPLE_TABLES | overrides).items():
        with open(input_dir / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, SCHEMAS[name].names)
            writer.writeheader()
            writer.writerows(
                dict(zip(SCHEMAS[name].names, row, strict=False)) for row in rows
            )
    return {name: input_dir / f"{name}.csv" for name in SCHEMAS}


def documents(collection: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in collection.glob("*.json")
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def output(tmp_path) -> Path:
    """Create an output directory that already contains a stale seller document."""
    (tmp_path / "out" / "sellers").mkdir(parents=True)
    (tmp_path / "out" / "sellers" / "old.json").write_text('{"seller_id": "stale"}\n')
    return tmp_path / "out"


def test_cli_publishes_all_collections(tmp_path, output, capsys, monkeypatch):
    write_input_csvs(tmp_path)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    assert (
        main(
            [
                "run",
                "--input",
                str(tmp_path),
                "--output",
                str(output),
                "--clusters",
                "1",
            ]
        )
        == 0
    )

    counts = dict(zip(etl.COLLECTIONS, [6, 4, 6, 2, 0, 4, 3, 1], strict=True))
    assert {name: len(documents(output / name)) for name in etl.COLLECTIONS} == counts
    assert capsys.readouterr().out.split() == [
        str(part) for entry in counts.items() for part in entry
    ]
    assert list((tmp_path / "scratch").iterdir()) == []

    (result,) = documents(output / "processed_results")
    age = datetime.now(timezone.utc).replace(tzinfo=None) - datetime.fromisoformat(
        result["timestamp"]
    )
    assert timedelta(0) < age < timedelta(minutes=10)
    assert result["metrics"] == {
        "total_customers": 4,
        "total_items": 6,
        "items_per_customer_avg": 1.5,
        "total_warehouses": 2,
        "avg_customers_per_warehouse": 2,
    }
    assert result["delivery_stats"] == {
        "avg_current_delivery_days": 4.0,
        "speed_distribution": {"fast": 0.25, "medium": 0.5, "slow": 0.25},
        "percentiles": {"p25": 1.75, "p50": 2.5, "p75": 4.75},
    }
    analysis = result["economic_analysis"]
    assert analysis["national_correlations"] == {
        "econ_act": 1,
        "peo_debt": 1,
        "inflation": -1,
        "interest_rate": None,
    }
    assert analysis["trend_estimate"] == {"slope": 1.0, "trend": "increasing"}
    months = [
        (month["date"], month["orders_count"], month["peo_debt"])
        for month in analysis["monthly_orders_joined"]
    ]
    assert months == [
        ("01/01/2018", 1, None),
        ("01/02/2018", 2, 4),
        ("01/03/2018", 3, 6),
    ]
    growth_estimates = [
        (
            site["warehouse_id"],
            site["estimated_customer_growth_1y"],
            site["estimated_customer_growth_2y"],
        )
        for site in result["warehouses"]
    ]
    assert growth_estimates == [("0_0", 2, 3), ("0_1", 2, 3)]
    assert [
        (entry["outliers_removed"], entry["subclusters"])
        for entry in result["cluster_logs"]
    ] == [(1, 3)]
    assert result["notes"] == {"clustering_method": "KMeans", "n_clusters": 1}


def test_run_without_valid_coordinates_publishes_nothing(
    spark, tmp_path, output, capsys
):
    with pytest.raises(CoverageError):
        run_etl(
            spark, write_input_csvs(tmp_path, geolocation=[(100, "x", "y")]), output
        )
    assert main(["run", "--input", str(tmp_path), "--output", str(output)]) == 1
    assert "no customer has valid coordinates" in capsys.readouterr().err
    assert [path.name for path in output.rglob("*")] == ["sellers", "old.json"]


def test_run_with_unclosed_csv_quote_publishes_nothing(spark, tmp_path, output):
    paths = write_input_csvs(tmp_path)
    # Deliberately corrupt the file with an unclosed quote.
    paths["customers"].write_text(
        paths["customers"].read_text().replace("c1,100,a,SP", 'c1,100,a,"SP')
    )
    with pytest.raises(MalformedFileError):
        run_etl(spark, paths, output)
    assert [path.name for path in output.rglob("*")] == ["sellers", "old.json"]


def test_cli_supports_custom_time_formats_and_padding_short_records(tmp_path, output):
    indicators = [
        made_up.make_indicator_row(f"2018-0{month}-28", econ_act=month)
        for month in (1, 2)
    ]
    paths = write_input_csvs(tmp_path, economic_indicators=indicators)
    records = [
        "o1,c1,delivered,2018-01-01T23:00:00,,,2018-01-05",
        "o2,c2,delivered,2018-02-01 10:00:00",
    ]
    paths["orders"].write_text("\n".join([",".join(SCHEMAS["orders"].names), *records]))
    formats = [
        "--time-format=yyyy-MM-dd'T'HH:mm:ss",
        "--time-format=yyyy-MM-dd",
        "--indicator-date-format=yyyy-MM-dd",
    ]
    assert (
        main(
            [
                "run",
                f"--input={tmp_path}",
                f"--output={output}",
                "--clusters=1",
                "--pad-short",
                *formats,
            ]
        )
        == 0
    )
    (result,) = documents(output / "processed_results")
    assert result["delivery_stats"]["avg_current_delivery_days"] == 3
    assert [
        month["econ_act"]
        for month in result["economic_analysis"]["monthly_orders_joined"]
    ] == [1, 2]
    assert "2018-01-01T23:00:00" in [
        order["order_purchase_timestamp"] for order in documents(output / "orders")
    ]


def test_cli_versioned_publish_round_trips_monthly_data(spark, tmp_path):
    write_input_csvs(tmp_path)
    assert (
        main(
            [
                "run",
                f"--input={tmp_path}",
                f"--output={tmp_path}/out",
                "--clusters=1",
                "--versioned",
            ]
        )
        == 0
    )
    store = VersionedStore(spark, f"{tmp_path}/out")
    assert set(store.contents()) == set(etl.COLLECTIONS)
    assert collect_sorted_rows(etl.read_published_months(store)) == [
        (*month, 4, 6, 4.0)
        for month in (
            ("2018-01", 1, 1, None, 3, 7),
            ("2018-02", 2, 2, 4, 2, 7),
            ("2018-03", 3, 3, 6, 1, 7),
        )
    ]


def test_indicator_dates_accept_custom_format_and_warn_when_unparseable(
    spark, worked_dir, caplog
):
    indicators = literal_frame(
        spark,
        [("01/02/2018", 1.0), ("01/31/2018", 2.0)],
        "date string, econ_act double",
    )
    orders = Shop.from_parquet(spark, worked_dir).raw("orders")
    shop = Shop.from_frames(spark, orders=orders, economic_indicators=indicators)
    month_first_df = measure(
        shop.with_formats(TimeFormats(indicator_dates=["MM/dd/yyyy"]))
    ).economy.months
    assert collect_sorted_rows(
        month_first_df.select("year_month", "econ_act").dropna()
    ) == [("2018-01", 1), ("2018-01", 2)]
    assert "indicator rows" not in caplog.text
    assert collect_sorted_rows(
        measure(shop).economy.months.select("year_month", "econ_act").dropna()
    ) == [("2018-02", 1)]
    assert "1 indicator rows are not dated" in caplog.text


def test_reports_write_side_outputs(spark, worked_dir, tmp_path):
    etl.metrics_report(spark, worked_dir, str(tmp_path))
    economics.economic_filled_report(spark, worked_dir, str(tmp_path))
    tables = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    age = datetime.now(timezone.utc).replace(tzinfo=None) - datetime.fromisoformat(
        tables["report"].timestamp[0]
    )
    assert timedelta(0) < age < timedelta(minutes=10)
    assert (
        sorted(tables["monthly_orders"].econ_act)
        == sorted(tables["monthly_volumes"].orders_count)
        == [1, 2, 3]
    )
    assert tables["correlations"].set_index("indicator").r[
        "inflation"
    ] == pytest.approx(-1)


@pytest.mark.parametrize("job", ["ingest_orders_csv", "geo_kmeans_labels"])
def test_quarantine_and_model_outputs_persist_after_cli_returns(
    spark, hostile_dir, capsys, job
):
    assert main(["job", job, "--data", hostile_dir]) == 0
    assert (
        spark.read.parquet(
            capsys.readouterr().out.split("also written: ")[1].strip()
        ).count()
        > 0
    )


def test_write_failure_raises_publish_error(spark, tmp_path, output):
    with pytest.raises(PublishError, match="not replaced: processed_results"):
        run_etl(
            spark, write_input_csvs(tmp_path), DocumentStore(spark, str(output), "csv")
        )


def test_run_refuses_to_overwrite_input(spark, output):
    with pytest.raises(ValueError, match="would replace the input"):
        run_etl(spark, write_input_csvs(output / "sellers"), output)


def test_result_document_is_consistent_with_run_summary(spark, hostile_dir):
    document = etl.etl_result_document(spark, hostile_dir).first()
    summary = etl.etl_run_summary(spark, hostile_dir).first()
    sizes = [site.warehouse_size for site in document.warehouses]
    assert summary[3:7] == (
        len(sizes),
        sizes.count("large"),
        sizes.count("medium"),
        sizes.count("small"),
    )
    assert (
        summary.avg_customers_per_warehouse
        == document.metrics.total_customers // len(sizes)
    )
    assert summary.n_clusters == document.notes.n_clusters == 30
    parsed_ids = [
        [int(part) for part in site.warehouse_id.split("_")]
        for site in document.warehouses
    ]
    sort_keys = [parts if len(parts) == 2 else [parts[0] - 1] for parts in parsed_ids]
    assert sort_keys == sorted(sort_keys)
    assert [entry.cluster_id for entry in document.cluster_logs] == sorted(
        {key[0] for key in sort_keys}
    )


def test_cli_runs_individual_jobs(spark, worked_dir, tmp_path, capsys):
    assert main(["list"]) == 0 and "allocate_warehouses" in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "monthly_orders",
                "--data",
                worked_dir,
                "--output",
                str(tmp_path / "months"),
            ]
        )
        == 0
    )
    months = collect_sorted_rows(spark.read.parquet(str(tmp_path / "months")))
    assert months == [("2018-01", 1, 0), ("2018-02", 2, 1), ("2018-03", 3, 2)]
    assert (
        main(["job", "region_top_products", "--data", worked_dir, "--set", "n=1"]) == 0
    )
    stdout = capsys.readouterr().out
    assert "pA" in stdout and "pB" not in stdout


def test_state_report_raises_on_malformed_timestamp_only_in_strict_mode(
    spark, worked_dir
):
    assert collect_sorted_rows(delivery.delivery_state_report(spark, worked_dir)) == [
        ("RJ", 2, 6.5, 6.5, 0.25, 0.5, 0.25),
        ("SP", 2, 1.5, 1.5, 0.25, 0.5, 0.25),
    ]
    with pytest.raises(
        Exception, match="malformed time in order_delivered_customer_date: 'junk'"
    ):
        delivery.delivery_state_report(spark, worked_dir, strict=True).collect()


def test_filled_series_includes_volumes_and_correlations(spark, worked_dir):
    series = economics.build_national_series(Shop.from_parquet(spark, worked_dir))
    assert collect_sorted_rows(series.volumes) == [
        ("2018-01", 1),
        ("2018-02", 2),
        ("2018-03", 3),
    ]
    assert collect_sorted_rows(series.months.select("month_idx", "peo_debt")) == [
        (0, 4),
        (1, 4),
        (2, 6),
    ]
    correlations = {
        name: (n_months, r) for name, n_months, r in series.correlations.collect()
    }
    assert correlations["peo_debt"] == (3, pytest.approx(0.866, abs=1e-3))
    assert (correlations["interest_rate"], correlations["unemploy"]) == (
        (3, None),
        (0, None),
    )


def test_indicators_support_arbitrary_column_names_and_date_type(spark, worked_dir):
    rows = [
        (date(2018, month, 1), 1.0, growth)
        for month, growth in ((1, None), (2, 4), (3, 2))
    ]
    indicators = literal_frame(
        spark, rows, "date date, econ_act double, `gdp.growth %` int"
    )
    orders = Shop.from_parquet(spark, worked_dir).raw("orders")
    series = economics.build_national_series(
        Shop.from_frames(spark, orders=orders, economic_indicators=indicators)
    )
    assert collect_sorted_rows(series.correlations) == [
        ("econ_act", 3, None),
        ("gdp.growth %", 3, pytest.approx(-0.866, abs=1e-3)),
    ]


def test_product_ranking_is_weighted_by_customer_point_count(spark, worked_dir):
    assert collect_sorted_rows(regions.region_top_products(spark, worked_dir)) == [
        ("SE", 1, "pA", 4),
        ("SE", 2, "pB", 3),
    ]


def test_missing_optional_columns_yield_null_metrics(spark):
    orders = literal_frame(
        spark, [("o1", "delivered")], "order_id string, order_status string"
    )
    indicators = literal_frame(
        spark, [(1, "high"), (2, "low")], "econ_act int, inflation string"
    )
    run_time = datetime(2024, 5, 1, 12, tzinfo=timezone(timedelta(hours=3)))
    metrics = measure(
        Shop.from_frames(spark, orders=orders, economic_indicators=indicators), run_time
    )
    non_null = {
        name: value
        for name, value in metrics.headline().first().asDict().items()
        if value is not None
    }
    assert non_null == {"total_customers": 0, "total_items": 0, "r_econ_act": 1.0}
    assert (
        metrics.timestamp == "2024-05-01T09:00:00"
        and metrics.economy.months.count() == 0
    )
