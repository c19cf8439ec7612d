"""Test hash ring sharding against sequential row-by-row assignment."""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    rand,
    spark_partition_id,
    xxhash64,
)

from depotlens.llm import sharding
from depotlens.llm.sharding import HashRing, assign_shards, write_shards
from depotlens.operators.frames import literal_frame
from depotlens.session import temporary_settings


def ids(spark, n: int):
    return spark.range(n).toDF("doc_id")


@pytest.mark.parametrize(
    "ring",
    [
        HashRing(7, virtual_nodes=3, waves=2),
        HashRing(5, virtual_nodes=1, slack=0.1),
        HashRing(1),
    ],
)
def test_shard_assignment_matches_sequential_ring_traversal(spark, ring):
    df = ids(spark, 500)
    nodes = ring.nodes(spark)
    capacities = ring.capacities(500)
    hashed_df = df.select("doc_id", xxhash64(col("doc_id").cast("string")))
    sort_keys = [
        (
            position % ring.waves,
            bisect_left(nodes, (position,)) % len(nodes),
            position,
            doc_id,
        )
        for doc_id, position in hashed_df.collect()
    ]
    loads, expected = Counter(), []
    for _, node, _, doc_id in sorted(sort_keys):
        shard = next(
            owner
            for _, owner in nodes[node:] + nodes[:node]
            if loads[owner] < capacities[owner]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert sorted(assign_shards(df.repartition(5), ring).collect()) == sorted(expected)


@pytest.mark.parametrize("n_rows", [3, 301])
def test_shards_are_balanced_and_slots_contiguous_regardless_of_keys(spark, n_rows):
    rows = [
        [(None, str(i), 0), (7, None, 0), (i, "x" * i, 0)][i % 3] for i in range(n_rows)
    ]
    assignments = assign_shards(
        literal_frame(spark, rows, "doc_id long, cell string, shard int"), HashRing(8)
    ).collect()
    assert Counter(row[:2] for row in assignments) == Counter(row[:2] for row in rows)
    assert sorted(row[2:] for row in assignments) == sorted(
        (i % 8, i // 8) for i in range(n_rows)
    )


def test_skewed_keys_are_ranked_across_tasks_with_the_same_result(spark, monkeypatch):
    data = (
        [(7, "same")] * 1200
        + [(None, str(i)) for i in range(400)]
        + [(key, "") for key in range(400)]
    )
    data = literal_frame(spark, data, "doc_id long, `part.name` string")
    ring = HashRing(8, waves=2)
    expected = Counter(assign_shards(data, ring).collect())
    monkeypatch.setattr(sharding, "CROWDED_ROWS", 50)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = (
            assign_shards(data, ring).withColumn("task", spark_partition_id()).collect()
        )
    assert Counter(row[:-1] for row in assignments) == expected
    assert len({row.task for row in assignments if row[:2] == (7, "same")}) > 2


def test_nondeterministic_columns_do_not_drop_or_reassign_rows(spark):
    nondeterministic_columns = {
        "now": current_timestamp(),
        "draw": expr("reflect('java.util.UUID', 'randomUUID')"),
        "r": rand(),
    }
    assignments = (
        assign_shards(
            ids(spark, 10_000).withColumns(nondeterministic_columns), HashRing(40)
        )
        .drop(*nondeterministic_columns)
        .collect()
    )
    assert sorted(assignments) == sorted(
        assign_shards(ids(spark, 10_000), HashRing(40)).collect()
    )
    assert sorted((slot, shard) for _, shard, slot in assignments) == [
        divmod(i, 40) for i in range(10_000)
    ]


def test_unroutable_row_fails_the_job(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_route", lambda *_: [(-1, 0, 0, 0, 0)])
    with pytest.raises(Exception, match="no route"):
        assign_shards(ids(spark, 5), HashRing(2)).collect()


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(assign_shards(ids(spark, 20_000), HashRing(n)).drop("slot").collect())
        for n in (20, 21)
    )
    assert (
        1 / 22
        < sum(before[doc_id] != after[doc_id] for doc_id in before) / 20_000
        < 3 / 21
    )


def test_shard_files_contain_contiguous_slot_ranges(spark, tmp_path):
    write_shards(
        assign_shards(ids(spark, 50), HashRing(2)),
        str(tmp_path / "out"),
        rows_per_file=10,
    )
    files = sorted((tmp_path / "out").glob("shard=1/part=*/*.parquet"))
    assert [
        pq.read_table(path, partitioning=None)["slot"].to_pylist() for path in files
    ] == [list(range(start, min(start + 10, 25))) for start in (0, 10, 20)]


def test_rejects_ring_too_large_to_broadcast():
    with pytest.raises(ValueError, match="must not exceed"):
        HashRing(100_000)
