"""Tests for CSV records spanning lines and blocks, checked against Python's csv module. All data is synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from depotlens.errors import MalformedFileError
from depotlens.session import temporary_settings
from depotlens.sources import csv_records
from depotlens.sources.csv_files import read_csv
from tests.compare import collect_sorted_rows
from tests.test_sources import write_file

NOTES_SCHEMA = (
    StructType().add("id", "long").add("note", "string").add("more", "string")
)
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    '",',
    ',"',
    "\n\n",
    '\n"',
    "a",
    " ",
    "\\",
    "#",
    "é📦",
    "\0",
    "id,note,more",
]


def override_max_partition_bytes(spark, n_bytes: int):
    return temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)}
    )


@pytest.mark.parametrize(
    ("line_end", "quoting", "block_bytes"),
    [
        ("\n", csv.QUOTE_MINIMAL, 331),
        ("\r\n", csv.QUOTE_ALL, 457),
        ("\r\n", csv.QUOTE_MINIMAL, 2_000),
    ],
)
def test_random_records_round_trip_across_block_boundaries(
    spark, tmp_path, line_end, quoting, block_bytes
):
    rng, rows = random.Random(block_bytes), []
    for name in ("a.csv", "b.csv"):
        texts = [
            [
                "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) or None
                for _ in range(2)
            ]
            for _ in range(200)
        ]
        texts.insert(90, ["no quote,in,here\n" * 90, "x" * 900])
        file_rows = [(len(rows) + index, *pair) for index, pair in enumerate(texts)]
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
                [NOTES_SCHEMA.names, *file_rows]
            )
        rows += file_rows
    with override_max_partition_bytes(spark, block_bytes):
        df = read_csv(spark, tmp_path, NOTES_SCHEMA)
    assert df.columns == NOTES_SCHEMA.names and sorted(collect_sorted_rows(df)) == rows


@pytest.mark.parametrize("block_bytes", [16, 2**20])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, block_bytes):
    path = write_file(
        tmp_path / "t.csv",
        'id,note,more\n1,24",x\n2,5" nail,"a\nb"\n3,y,27"\n4,z,3"\n5,z,1"\n',
    )
    with override_max_partition_bytes(spark, block_bytes):
        df = read_csv(spark, path, NOTES_SCHEMA)
    assert collect_sorted_rows(df) == [
        (1, '24"', "x"),
        (2, '5" nail', "a\nb"),
        (3, "y", '27"'),
        (4, "z", '3"'),
        (5, "z", '1"'),
    ]


def test_reads_multiline_header_and_unicode_noncharacter(spark, tmp_path):
    write_file(
        tmp_path / "a.csv", '"two\nlines",id,note\nx,1,"a\n\uffff"\ny,2,b\uffffc\n'
    )
    write_file(tmp_path / "b.csv", '"two\nlines",note,id\nz,d,3\n')
    with override_max_partition_bytes(spark, 10):
        df = read_csv(spark, tmp_path, NOTES_SCHEMA)
    assert collect_sorted_rows(df) == [
        (1, "a\n\uffff", "x"),
        (2, "b\uffffc", "y"),
        (3, "d", "z"),
    ]


def test_split_file_handles_malformed_records_like_small_file(spark, tmp_path):
    def write_and_read(name: str, tail: str, **options):
        with override_max_partition_bytes(spark, 12):
            return read_csv(
                spark,
                write_file(tmp_path / name, f'id,note,more\r\n1,"a\nb",c\r\n{tail}'),
                NOTES_SCHEMA,
                **options,
            )

    assert sorted(
        collect_sorted_rows(write_and_read("short", '2,"d\n"\r\n3', pad_short=True))
    )[1:] == [(2, "d\n", None), (3, None, None)]
    for tail, pad_short in (
        ("2,d", False),
        ("2,d,e,f", False),
        ('2,"d\n",e,f', True),
        ('2,"d"e",f', False),
    ):
        with pytest.raises(Exception, match="MALFORMED|Unescaped quote"):
            write_and_read("bad", tail, pad_short=pad_short).select("id").collect()
    with pytest.raises(
        MalformedFileError, match="open has a quote that is never closed"
    ):
        write_and_read("open", '2,"d\n3,"e",f\n')


def test_reads_non_splittable_compressed_file(spark, tmp_path, caplog):
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b'id,note\n1,"a\nb"\n'))
    with override_max_partition_bytes(spark, 10):
        assert collect_sorted_rows(
            read_csv(spark, tmp_path / "t.csv.gz", NOTES_SCHEMA)
        ) == [(1, "a\nb")]
    assert "cannot be split" in caplog.text


@pytest.mark.parametrize("block_bytes", [9, 2**20])
@pytest.mark.parametrize(
    ("text", "notes"),
    [
        ('id,note\n1,"a\r"\n2,b\r\n3,c\n', ["a\r", "b", "c"]),
        ('id,note\r\n1,"a\r"\r\n2,b\n3,c\r\n', ["a\r", "b", "c"]),
        ('id,note\r\n1,"a\nb"\r\n\r\n2,c\n3,d\r\n', ["a\nb", "c", "d"]),
        ('id,note\n1,"a\nb"\n\r\n2,c\r\n', ["a\nb", "c"]),
    ],
)
def test_reads_mixed_line_endings(spark, tmp_path, text, notes, block_bytes):
    with override_max_partition_bytes(spark, block_bytes):
        assert collect_sorted_rows(
            read_csv(spark, write_file(tmp_path / "t.csv", text), NOTES_SCHEMA)
        ) == list(enumerate(notes, 1))


def test_large_compressed_file_is_parsed_in_parallel(spark, tmp_path):
    rows = [(row_id, "a\n" * 1_000 + '"b"', None) for row_id in range(450)]
    with gzip.open(tmp_path / "t.csv.gz", "wt", newline="") as file:
        csv.writer(file).writerows([NOTES_SCHEMA.names, *rows])
    with override_max_partition_bytes(spark, 2_000):
        df = read_csv(spark, tmp_path, NOTES_SCHEMA)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = df.withColumn("task", spark_partition_id()).collect()
    assert (
        sorted(row[:3] for row in actual) == rows
        and len({row.task for row in actual}) > 1
    )
    assert not any(path.endswith(".gz") for path in df.inputFiles())


@pytest.mark.parametrize("block_lines", [1, 3])
def test_detects_each_header_with_small_blocks(
    spark, tmp_path, monkeypatch, block_lines
):
    monkeypatch.setattr(csv_records, "MOST_BLOCK_LINES", block_lines)
    records = ['1,"a\n\n""b"",\nc"', "2,d", '3,"\n"']
    for n_blank in range(8):
        write_file(
            tmp_path / f"{n_blank}.csv",
            "\n" * n_blank + "\r\n".join(['id,"the\nnote"', *records]),
        )
    assert collect_sorted_rows(
        csv_records.read_records(spark, [str(tmp_path)])
    ) == sorted(zip(records * 8))
