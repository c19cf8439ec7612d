"""Tests for data sources and sinks. All file contents, including the malformed ones, are synthetic."""

import json
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id
from pyspark.sql.types import StructType

from depotlens import DocumentStore, ExportFiles, OrderTable, Shop, scratch_scope
from depotlens.errors import MalformedFileError, MissingColumnError, PublishError
from depotlens.operators.frames import literal_frame, materialize
from depotlens.plans import ingestion, storage, storage_sql
from depotlens.plans.common_sql import CLEAN_CTES, build_query
from depotlens.plans.quality import profile_tables
from depotlens.session import temporary_settings
from depotlens.sources import files
from depotlens.sources.csv_files import read_csv, write_csv
from depotlens.sources.schemas import SCHEMAS, TABLES
from depotlens.sources.scratch import shared_folder
from depotlens.sources.tables import PartitionedTable
from tests import made_up, modes
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql

NOTES_SCHEMA = (
    StructType().add("id", "long").add("note", "string").add("amount", "double")
)


def write_file(path: Path, text: str) -> Path:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return path


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.glob("*=*/*.parquet"))


class TestCsv:
    def test_matches_columns_by_name_and_keeps_undeclared_columns(
        self, spark, tmp_path
    ):
        path = write_file(
            tmp_path / "t.csv",
            'extra.1,amount,note,id\r\nx,NaN,"N/A",7.0\r\n,-1e2, NA ,null\r\n,,,\r\n',
        )
        df = read_csv(spark, path, NOTES_SCHEMA)
        assert df.dtypes == [
            ("id", "bigint"),
            ("note", "string"),
            ("amount", "double"),
            ("extra.1", "string"),
        ]
        assert set(collect_sorted_rows(df)) == {
            (7, None, None, "x"),
            (None, " NA ", -100.0, None),
            (None,) * 4,
        }

    def test_infers_undeclared_column_types_from_all_values(self, spark, tmp_path):
        path = write_file(
            tmp_path / "t.csv", "note,whole,gap,mixed\n1,1,1,1\n2,-2,NA,2 kg\n"
        )
        df = read_csv(spark, path, NOTES_SCHEMA, infer_types=True)
        assert df.dtypes == [
            ("note", "string"),
            ("whole", "bigint"),
            ("gap", "double"),
            ("mixed", "string"),
        ]
        assert collect_sorted_rows(df) == [("1", 1, 1.0, "1"), ("2", -2, None, "2 kg")]

    def test_round_trips_edge_case_strings(self, spark, tmp_path):
        texts = [
            *made_up.EDGE_CASE_TEXTS[2:],
            '"',
            "#hash",
            "\n",
            "\r\n",
            "tab\t",
            "nul\0",
            "x" * 100_000,
        ]
        rows = [(row_id, text, math.inf) for row_id, text in enumerate(texts)]
        write_csv(literal_frame(spark, rows, NOTES_SCHEMA), str(tmp_path / "t"))
        assert (
            sorted(collect_sorted_rows(read_csv(spark, tmp_path / "t", NOTES_SCHEMA)))
            == rows
        )

    def test_unions_files_with_different_headers_by_name(self, spark, tmp_path):
        paths = [
            write_file(tmp_path / "a.csv", "id,note\n1,a\n"),
            write_file(tmp_path / "b 100%.csv", "amount,id\n0.5,2\n"),
        ]
        expected = [(1, "a", None), (2, None, 0.5)]
        assert collect_sorted_rows(read_csv(spark, paths, NOTES_SCHEMA)) == expected
        paths[0].rename(tmp_path / "a[1].csv")
        assert collect_sorted_rows(read_csv(spark, tmp_path, NOTES_SCHEMA)) == expected

    @pytest.mark.parametrize("note", ['one "" line', "two\nlines"])
    def test_splits_large_file_across_partitions_even_with_multiline_records(
        self, spark, tmp_path, note
    ):
        path = write_file(
            tmp_path / "t.csv",
            "id,note\n" + "".join(f'{n},"{note}"\n' for n in range(500)),
        )
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": "1000", **modes.UNCOALESCED}
        ):
            df = read_csv(spark, path, NOTES_SCHEMA)
            assert (
                max(
                    row["count"]
                    for row in df.groupBy(spark_partition_id()).count().collect()
                )
                < 250
            )
            assert sorted(collect_sorted_rows(df)) == [
                (n, note.replace('""', '"')) for n in range(500)
            ]

    @pytest.mark.parametrize("split_bytes", ["9", "1m"])
    @pytest.mark.parametrize(
        ("text", "notes"),
        [
            ("id,note\n1,SP\r\n2,RJ\r\n", ["SP", "RJ"]),
            ('id,note\r\n1,"x\r\ny"\r\n2,RJ\r\n', ["x\r\ny", "RJ"]),
            (
                'id,note\n1,"x\ny"\r\n2,RJ \r\n3,"M\rG"\n4,z',
                ["x\ny", "RJ ", "M\rG", "z"],
            ),
            ('id,note\r\n1,"x\r"\r\n2,RJ\r\n', ["x\r", "RJ"]),
            ('id,note\r\n1,"x\ny"\r\n\r\n2,RJ\r\n\r\n', ["x\ny", "RJ"]),
            ('id,note\n1,5" nail\n2,"a ""b"""\n', ['5" nail', 'a "b"']),
        ],
    )
    def test_parsed_rows_are_independent_of_split_size(
        self, spark, tmp_path, text, notes, split_bytes
    ):
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            assert collect_sorted_rows(
                read_csv(spark, write_file(tmp_path / "t.csv", text), NOTES_SCHEMA)
            ) == list(enumerate(notes, 1))

    @pytest.mark.parametrize("split_bytes", ["9", "1m"])
    @pytest.mark.parametrize(
        "records", ['1,"SP\n2,RJ\n3,MG\n', '1,"a\nb"\n2,"RJ', '1,5"\n2,"RJ\n3,MG\n']
    )
    def test_rejects_unclosed_quote(self, spark, tmp_path, records, split_bytes):
        path = write_file(tmp_path / "t.csv", "id,note\n" + records)
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            with pytest.raises(
                MalformedFileError, match="t.csv has a quote that is never closed"
            ):
                read_csv(spark, path, NOTES_SCHEMA)

    @pytest.mark.parametrize("note", ["plain", "two\nlines"])
    def test_pad_short_fills_missing_fields_but_rejects_extra_fields(
        self, spark, tmp_path, note
    ):
        text = f'id,note,amount\r\n1\r\n2,"{note}"\r\n3,c,0.5\r\n'
        padded_df = read_csv(
            spark,
            write_file(tmp_path / "short.csv", text),
            NOTES_SCHEMA,
            pad_short=True,
        )
        assert collect_sorted_rows(padded_df) == [
            (1, None, None),
            (2, note, None),
            (3, "c", 0.5),
        ]
        for name, content, pad_short in (
            ("short", text, False),
            ("long", text + "4,d,1,,x\r\n", True),
        ):
            with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
                read_csv(
                    spark,
                    write_file(tmp_path / f"{name}.csv", content),
                    NOTES_SCHEMA,
                    pad_short=pad_short,
                ).collect()

    def test_missing_file_returns_empty_dataframe_and_warns(
        self, spark, tmp_path, caplog
    ):
        df = read_csv(spark, tmp_path / "absent.csv", NOTES_SCHEMA)
        assert (
            df.schema == NOTES_SCHEMA
            and df.count() == 0
            and "absent.csv" in caplog.text
        )

    @pytest.mark.parametrize(
        ("text", "complaint"),
        [
            ("id,note\nseven,a\n", "must hold bigint"),
            ("id,note\n1.5,a\n", "must hold bigint"),
            ("amount\nlots\n", "must hold double"),
            ("id,note\n1,a,surplus\n", "MALFORMED|FAILED_READ"),
            ("", "no header"),
        ],
    )
    def test_malformed_input_raises(self, spark, tmp_path, text, complaint):
        with pytest.raises(Exception, match=complaint):
            read_csv(
                spark, write_file(tmp_path / "t.csv", text), NOTES_SCHEMA
            ).collect()

    def test_profiles_shop_loaded_from_csv(self, spark, tmp_path):
        path = write_file(
            tmp_path / "sellers.csv", "seller_id,seller_zip_code_prefix\n📦é,1\nNA,\n"
        )
        profile = collect_sorted_rows(
            profile_tables(Shop.from_csv(spark, {"sellers": path}))
        )
        assert ("sellers", "seller_id", 2, 1, 2) in profile and (
            "orders",
            "order_id",
            0,
            0,
            0,
        ) in profile
        assert ("sellers", "seller_zip_code_prefix", 2, 1, None) in profile


class TestShop:
    def test_missing_status_column_skips_status_filter_and_warns(self, spark, caplog):
        orders_df = literal_frame(
            spark, [("a",), ("a",), (None,), ("",)], "order_id string"
        )
        assert collect_sorted_rows(
            Shop.from_frames(spark, orders=orders_df).cleaned("orders")
        ) == [("",), ("a",)]
        assert "no order_status" in caplog.text

    @pytest.mark.parametrize(
        ("value", "kind"), [("12.0", "string"), (12.0, "double"), (12, "int")]
    )
    def test_uses_first_matching_zip_column(self, spark, value, kind):
        customers_df = literal_frame(
            spark, [(5, value, 9)], f"ZIP int, home_zip {kind}, work_zip int"
        )
        assert (
            Shop.from_frames(spark, customers=customers_df).customers.first().zip == 12
        )

    def test_missing_zip_column_raises(self, spark):
        with pytest.raises(MissingColumnError):
            Shop.from_frames(spark, sellers=spark.range(1)).sellers.collect()

    def test_rejects_unknown_table(self, spark):
        with pytest.raises(ValueError, match="unknown tables"):
            Shop.from_csv(spark, {"order": "orders.csv"})

    def test_recleaning_drops_no_rows(self, spark, hostile_dir, tmp_path):
        Shop.from_parquet(spark, hostile_dir).store_cleaned(str(tmp_path))
        cleaned_tables = Shop.from_cleaned(spark, str(tmp_path)).cleaned_tables()
        recleaned_tables = Shop.from_frames(spark, **cleaned_tables).cleaned_tables()
        assert [df.count() for df in recleaned_tables.values()] == [
            df.count() for df in cleaned_tables.values()
        ]


class TestExportFiles:
    @pytest.fixture
    def data_dir(self, tmp_path):
        lines = made_up.make_export_lines(
            1, "orders", "order_id", "a", "a,b", '"open', ""
        )
        lines += made_up.make_export_lines(2, "orders", '"order_id', "c")
        lines += made_up.make_export_lines(3, "customers", "customer_id,ZIP", "c,1")
        return made_up.write_export(tmp_path, export_lines=lines)

    def test_malformed_order_lines_are_quarantined_with_reason(
        self, spark, data_dir, tmp_path, caplog
    ):
        orders_df = ingestion.ingest_orders_csv(
            spark, data_dir, quarantine=str(tmp_path / "aside")
        )
        assert [row.order_id for row in orders_df.collect()] == [
            "a"
        ] and "no order_status" in caplog.text
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "aside"))) == [
            (1, 3, "too_many_fields", "a,b"),
            (1, 4, "invalid_quoting", '"open'),
            (2, 2, "no_valid_header", "c"),
        ]

    def test_files_without_zip_column_are_reported(
        self, spark, data_dir, tmp_path, caplog
    ):
        customers_df = ingestion.ingest_customers_csv(
            spark, data_dir, quarantine=str(tmp_path / "aside")
        )
        assert customers_df.count() == 0 and "no zip column" in caplog.text
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "aside"))) == [
            (3, ["customer_id", "ZIP"])
        ]


class TestDocuments:
    def test_documents_match_cleaned_rows(self, spark, hostile_dir):
        def nullify_non_finite(row: dict) -> dict:
            return {
                k: None if isinstance(v, float) and not math.isfinite(v) else v
                for k, v in row.items()
            }

        published_rows = storage.publish_documents(spark, hostile_dir).collect()
        for name in TABLES:
            cleaned_rows = run_sql(
                build_query(CLEAN_CTES, select=f"FROM clean_{name}"), hostile_dir
            ).to_pylist()
            documents = [
                json.loads(row.document)
                for row in published_rows
                if row.collection == name
            ]
            assert sorted(map(repr, documents)) == sorted(
                repr(nullify_non_finite(row)) for row in cleaned_rows
            )

    def test_converts_timestamps_and_non_finite_numbers_at_any_depth(
        self, spark, tmp_path
    ):
        timestamp = datetime(2018, 11, 4, 0, 30, 0, 5)
        row = (timestamp, [{"at": None, "x": math.nan}, None], {"r": -math.inf})
        schema = "`any.name` timestamp_ntz, list array<struct<at timestamp_ntz, x double>>, map map<string, double>"
        store = DocumentStore(spark, str(tmp_path))
        store.publish({"c": literal_frame(spark, [row], schema)})
        assert json.loads(store.documents("c").first().document) == {
            "any.name": "2018-11-04 00:30:00",
            "list": [{"at": None, "x": None}, None],
            "map": {"r": None},
        }

    @pytest.mark.parametrize(
        ("output_format", "options"),
        [("json", {"compression": "gzip"}), ("parquet", {})],
    )
    def test_publish_overwrites_collections_even_with_empty_input(
        self, spark, tmp_path, output_format, options
    ):
        store = DocumentStore(spark, str(tmp_path), output_format, options)
        assert store.publish({"a": spark.range(5), "b": spark.range(4)}) == {
            "a": 5,
            "b": 4,
        }
        assert store.publish(
            {"a": spark.range(2), "b": spark.range(4).distinct().filter("id < 0")}
        ) == {"a": 2, "b": 0}
        assert collect_sorted_rows(store.counts("a", "b")) == [("a", 2), ("b", 0)]

    def test_failed_publish_reports_status_and_recovers_on_retry(self, spark, tmp_path):
        store = DocumentStore(spark, str(tmp_path))
        store.publish({"a": spark.range(9), "b": spark.range(9)})
        failing_df = spark.range(0, 5, numPartitions=1).filter(
            assert_true(col("id") < 3).isNull()
        )
        with pytest.raises(PublishError, match="not replaced: b"):
            store.publish({"a": spark.range(2), "b": failing_df})
        assert store.status() == {
            "state": "failed",
            "documents": {"a": 2},
            "unfinished": ["b"],
        }
        store.publish({"a": spark.range(2), "b": spark.range(5)})
        assert store.status()["state"] == "complete" and collect_sorted_rows(
            store.counts("a", "b")
        ) == [("a", 2), ("b", 5)]

    @pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
    def test_collection_name_validation_prevents_path_traversal(
        self, spark, tmp_path, name
    ):
        with pytest.raises(ValueError, match="plain file name"):
            DocumentStore(spark, str(tmp_path)).path(name)


class TestPartitionedTables:
    ROWS = "id string, version int, part string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        rows = [
            ("stays", 1, "quiet"),
            ("moves", 1, "old"),
            ("goes", 1, None),
            (None, 1, None),
            ("twice", 1, "busy"),
        ]
        initial_df = literal_frame(
            spark, [*rows, ("twice", 2, "busy"), ("beside", 1, "busy")], self.ROWS
        )
        table = PartitionedTable(spark, str(tmp_path), initial_df.schema, "part")
        table.replace(initial_df)
        return table

    @pytest.fixture
    def changes(self, spark):
        rows = [
            ("moves", 9, "new", True),
            ("goes", 9, "quiet", False),
            ("twice", 9, "busy", True),
        ]
        return literal_frame(spark, rows, self.ROWS + ", keep boolean")

    MERGED = [
        (None, 1, None),
        ("moves", 9, "new"),
        ("beside", 1, "busy"),
        ("stays", 1, "quiet"),
        ("twice", 9, "busy"),
    ]

    def test_merge_is_idempotent_and_rewrites_only_changed_partitions(
        self, table, changes, tmp_path
    ):
        files_before = list_data_files(tmp_path)
        for _ in range(2):
            table.merge(changes, "id", keep="keep")
            assert sorted(collect_sorted_rows(table.read()), key=repr) == sorted(
                self.MERGED, key=repr
            )
        assert {
            path.parent.name for path in files_before & list_data_files(tmp_path)
        } == {"part=quiet"}

    def test_interrupted_merge_recovers_lost_partition_on_retry(
        self, table, changes, tmp_path, monkeypatch
    ):
        original_write_text = files.write_text

        def crash_after_journal_write(*args):
            original_write_text(*args)
            for path in tmp_path.glob("part=busy/*.parquet"):
                path.unlink()
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(files, "write_text", crash_after_journal_write)
            table.merge(changes, "id", keep="keep")
        assert ("beside", 1, "busy") not in collect_sorted_rows(table.read())
        table.merge(changes, "id", keep="keep")
        assert sorted(collect_sorted_rows(table.read()), key=repr) == sorted(
            self.MERGED, key=repr
        )

    def test_merge_exports_is_idempotent(self, spark, hostile_dir, tmp_path):
        storage.upsert_order_exports(spark, hostile_dir, str(tmp_path))
        reopened_table = OrderTable(spark, str(tmp_path))
        reopened_table.merge_exports(ExportFiles.from_parquet(spark, hostile_dir))
        assert_matches_sql(
            reopened_table.read().drop("year_month"),
            storage_sql.UPSERT_ORDER_EXPORTS,
            hostile_dir,
        )

    def test_backfill_overwrites_or_clears_only_target_month(self, spark, tmp_path):
        rows = [
            *made_up.EXAMPLE_TABLES["orders"],
            made_up.order("o8", "c1", "2018-04-01 00:00:00", status="shipped"),
        ]
        orders_df = literal_frame(
            spark,
            [*rows, made_up.order("o9", "c1", "2018-03-99 00:00:00")],
            SCHEMAS["orders"],
        )
        table = OrderTable.store(orders_df, str(tmp_path))
        unaffected_files = {
            path
            for path in list_data_files(tmp_path)
            if path.parent.name[-2:] not in ("03", "04")
        }
        for month in ("2018-03", "2018-03", "2018-04"):
            table.backfill(month, orders_df)
        table.backfill("2018-03", table.read())
        counts = dict(table.read().groupBy("year_month").count().collect())
        assert counts == {"2018-01": 1, "2018-02": 2, "2018-03": 3, None: 1}
        assert len(unaffected_files) == 3 and unaffected_files <= list_data_files(
            tmp_path
        )
        with pytest.raises(ValueError, match="yyyy-MM"):
            table.backfill("2018", orders_df)


class TestScratch:
    def test_scope_cleans_up_only_its_own_directories(self, spark):
        unscoped_df = materialize(spark.range(3))
        with scratch_scope(spark):
            scoped_file = materialize(spark.range(2)).inputFiles()[0]
            assert (
                files.exists(spark, scoped_file)
                and shared_folder(spark).removeprefix("file:") in scoped_file
            )
        assert not files.exists(spark, scoped_file) and unscoped_df.count() == 3

    def test_cluster_does_not_fall_back_to_local_directory(self):
        cluster_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(cluster_session)
