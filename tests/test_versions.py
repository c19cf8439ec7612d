"""Tests for stores with atomic commits: layered tables and versioned collections. All rows are synthetic."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from depotlens import LayeredTable, PublishError, VersionedStore, VersionError
from depotlens.operators.frames import literal_frame
from depotlens.sources.commits import ManifestLog
from tests.compare import collect_sorted_rows

ROWS = "id int, value int"


def test_finds_latest_manifest_for_any_log_length(spark, tmp_path):
    manifest_log = ManifestLog(spark, str(tmp_path))
    for version in range(18):
        assert manifest_log.latest() == version
        manifest_log.append({"n": version + 1})
    assert manifest_log.recent(2) == [{"n": 18}, {"n": 17}]


class TestLayeredTable:
    def test_upserts_match_reference_dict_without_rewriting_large_base(
        self, spark, tmp_path
    ):
        table = LayeredTable(spark, str(tmp_path))
        expected = dict.fromkeys(range(1_000), 0)
        rng = random.Random(1)
        table.upsert(literal_frame(spark, expected.items(), ROWS), "id")
        base_files = set(tmp_path.rglob("*.parquet"))
        snapshots = []
        for update in range(1, 19):
            changes = dict.fromkeys(rng.sample(range(985, 1_015), 5), update)
            table.upsert(literal_frame(spark, changes.items(), ROWS).coalesce(1), "id")
            expected |= changes
            snapshots.append((table.read(), dict(expected)))
            if update % 6 == 0:
                assert all(
                    dict(df.collect()) == expected_rows
                    for df, expected_rows in snapshots[-3::2]
                )
        active_dirs = {
            path.name
            for path in set(tmp_path.glob("slot-*"))
            - set(map(Path, table.obsolete_folders(1)))
        }
        assert active_dirs == {
            Path(path).parent.name for path in table.read().inputFiles()
        }
        assert (
            len(active_dirs) <= 7
            and {path.parent.name for path in base_files} < active_dirs
        )

    @pytest.mark.usefixtures("as_if_large")
    def test_upsert_replaces_all_matching_rows_and_appends_null_keys(
        self, spark, tmp_path
    ):
        table = LayeredTable(spark, str(tmp_path))
        table.upsert(
            literal_frame(spark, [(1, 1), (1, 2), (2, 3), (None, 4)], ROWS), "id"
        )
        table.upsert(literal_frame(spark, [(1,), (None,)], "id int"), "id")
        assert set(collect_sorted_rows(table.read())) == {
            (1, None),
            (2, 3),
            (None, 4),
            (None, None),
        }
        with pytest.raises(ValueError, match="is id, not value"):
            table.upsert(table.read(), "value")

    def test_failure_before_manifest_commit_leaves_table_unchanged(
        self, spark, tmp_path, monkeypatch
    ):
        table = LayeredTable(spark, str(tmp_path))
        assert not table.exists()
        table.upsert(literal_frame(spark, [], ROWS), "id")
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(ManifestLog, "append", lambda *_: 1 / 0)
            table.upsert(literal_frame(spark, [(1, 1)], ROWS), "id")
        assert table.read().collect() == []
        table.upsert(literal_frame(spark, [(2, 2)], ROWS), "id")
        assert table.read().collect() == [(2, 2)]

    @pytest.mark.parametrize(
        ("columns", "complaint"),
        [
            ("id int, value string", "value is int, not string"),
            ("n int, x string", "key id"),
        ],
    )
    def test_incompatible_schema_is_rejected_and_table_stays_readable(
        self, spark, tmp_path, columns, complaint
    ):
        table = LayeredTable(spark, str(tmp_path))
        table.upsert(literal_frame(spark, [(1, 1)], ROWS), "id")
        with pytest.raises(ValueError, match=complaint):
            table.upsert(literal_frame(spark, [(1, "one")], columns), "id")
        assert table.read().collect() == [(1, 1)]


class TestVersionedStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        store = VersionedStore(spark, str(tmp_path))
        store.publish({"a": spark.range(1), "b": spark.range(1)})
        return store

    def test_publish_is_atomic_across_collections(self, spark, store, monkeypatch):
        def replace_and_record_counts(self, *args):
            n_documents = original_replace(self, *args)
            observed_counts.append(dict(store.counts("a", "b").collect()))
            return n_documents

        original_replace = VersionedStore._replace
        observed_counts = []
        initial_snapshot = store.snapshot()
        monkeypatch.setattr(VersionedStore, "_replace", replace_and_record_counts)
        assert store.publish({"a": spark.range(2), "b": spark.range(0)}) == {
            "a": 2,
            "b": 0,
        }
        assert (
            observed_counts
            == [dict(initial_snapshot.counts("a", "b").collect())] * 2
            == [{"a": 1, "b": 1}] * 2
        )
        assert dict(store.counts("a", "b").collect()) == {"a": 2, "b": 0}

    def test_failed_publish_is_invisible_to_readers_and_recovers_on_retry(
        self, spark, store
    ):
        failing_df = spark.range(0, 5, numPartitions=1).filter(
            assert_true(col("id") < 3).isNull()
        )
        with pytest.raises(PublishError):
            store.publish({"a": spark.range(7), "b": failing_df})
        assert (
            collect_sorted_rows(store.counts("a", "b")) == [("a", 1), ("b", 1)]
            and store.status()["state"] == "failed"
        )
        store.publish({"a": spark.range(2), "b": spark.range(5)})
        assert collect_sorted_rows(store.counts("a", "b")) == [("a", 2), ("b", 5)]

    def test_restores_earlier_version_and_lists_obsolete_directories_without_deleting(
        self, spark, store
    ):
        initial_snapshot = store.snapshot()
        for size in range(2, 6):
            store.publish({"a": spark.range(size)})
        store.restore(4)
        store.publish({"a": spark.range(9)})
        assert collect_sorted_rows(store.snapshot(6).counts("a", "b")) == [
            ("a", 4),
            ("b", 1),
        ]
        assert set(store.obsolete_folders()) == {
            store.snapshot(version).path("a") for version in (1, 2, 3, 5)
        }
        assert initial_snapshot.read("a").count() == 1
        for invalid_read in (lambda: store.snapshot(8), lambda: store.read("c")):
            with pytest.raises(VersionError):
                invalid_read()

    def test_restore_rejects_version_zero(self, store):
        with pytest.raises(VersionError, match="no version 0"):
            store.restore(store.snapshot().version - 1)
        assert store.snapshot().version == 1

    def test_restore_rejects_version_with_deleted_data(self, spark, store):
        store.publish({"a": spark.range(2)})
        (obsolete_dir,) = store.obsolete_folders(kept_versions=1)
        shutil.rmtree(obsolete_dir)
        with pytest.raises(VersionError, match="version 1 .* has lost a$"):
            store.restore(1)
        assert collect_sorted_rows(store.counts("a", "b")) == [("a", 2), ("b", 1)]

    def test_rejects_database_output_format(self, spark):
        with pytest.raises(ValueError, match="folders"):
            VersionedStore(spark, "anywhere", "mongodb", {"collection": "{collection}"})
