"""Tests that large tables are compressed on disk and round-trip unchanged. All data is synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depotlens import DocumentStore, Shop
from depotlens.operators.frames import materialize, materialize_bucketed
from depotlens.plans import storage
from depotlens.sources import compression, scratch
from depotlens.sources.csv_files import read_csv, write_csv
from depotlens.streaming.relay import Relay
from tests.compare import collect_sorted_rows

N_LARGE = 1_100_000


def get_compression_codecs(directory: Path) -> set[str]:
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def large(spark):
    return spark.range(N_LARGE, numPartitions=2)


def test_large_collection_is_gzipped_in_bounded_files_and_overwritten_by_small_one(
    spark, tmp_path, large
):
    store = DocumentStore(spark, str(tmp_path))
    assert (
        store.publish({"a": large})
        == dict(store.counts("a").collect())
        == {"a": N_LARGE}
    )
    parts = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in (tmp_path / "a").glob("*.json.gz")
    ]
    assert sorted(map(len, parts)) == [50_000, 50_000, 500_000, 500_000]
    documents = json.loads(b"[%s]" % b",".join(line for part in parts for line in part))
    assert sorted(document["id"] for document in documents) == list(range(N_LARGE))
    store.publish({"a": spark.range(1)})
    assert {path.suffix for path in (tmp_path / "a").glob("part-*")} == {".json"}
    assert collect_sorted_rows(store.documents("a")) == [('{"id":0}',)]


def test_large_csv_is_gzipped_and_matches_uncompressed(
    spark, hostile_dir, tmp_path, monkeypatch
):
    products = Shop.from_parquet(spark, hostile_dir).raw("products")
    write_csv(products, str(tmp_path / "plain"))
    monkeypatch.setattr(compression, "LARGEST_PLAIN_BYTES", 0)
    monkeypatch.setattr(compression, "MOST_FILE_RECORDS", products.count() // 3)
    write_csv(products, str(tmp_path / "packed"))
    assert len(list((tmp_path / "packed").glob("*.csv.gz"))) >= 3
    uncompressed, compressed = (
        read_csv(spark, tmp_path / name, products.schema).collect()
        for name in ("plain", "packed")
    )
    assert sorted(map(repr, compressed)) == sorted(map(repr, uncompressed))


def test_cleaned_and_intermediate_tables_use_zstd(
    spark, worked_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    materialize(
        Shop.from_parquet(spark, worked_dir)
        .store_cleaned(str(tmp_path / "cleaned"))
        .orders,
        compact=True,
    )
    assert (
        get_compression_codecs(tmp_path / "cleaned")
        == get_compression_codecs(tmp_path / "scratch")
        == {"ZSTD"}
    )


def test_disabling_compression_publishes_same_documents(
    spark, hostile_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(compression, "LARGEST_PLAIN_BYTES", 0)
    compressed = storage.publish_documents(spark, hostile_dir, str(tmp_path / "packed"))
    uncompressed = storage.publish_documents(
        spark, hostile_dir, str(tmp_path / "plain"), options={"compression": "none"}
    )
    assert {path.suffix for path in tmp_path.glob("packed/*/part-*")} == {".gz"}
    assert {path.suffix for path in tmp_path.glob("plain/*/part-*")} == {".json"}
    assert collect_sorted_rows(compressed) == collect_sorted_rows(uncompressed)


def test_streaming_lookups_and_relays_use_zstd(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    relay = Relay(spark, str(tmp_path / "relay"), "id long")
    relay.put(0, materialize_bucketed(spark.range(3), "id"))
    assert (
        get_compression_codecs(tmp_path / "relay")
        == get_compression_codecs(tmp_path / "scratch")
        == {"ZSTD"}
    )
    assert collect_sorted_rows(relay.read()) == [(0,), (1,), (2,)]
