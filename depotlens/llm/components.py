"""Connected components of a graph given as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from depotlens.operators.frames import materialize

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "id long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(id, root)`` for each non-root node of a two-column edge list. The root is the smallest reachable id.

    Two steps alternate until the graph is a star forest. Each task contracts its own edges in bounded batches, then
    joins move both endpoints of every edge to their smallest neighbours, which shortens all paths. No step collects a
    whole component, and the joins read materialized tables, so adaptive query execution can split a skewed root.
    """
    while True:
        edges = materialize(edges.toDF("id", "root"))
        n_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        edges = materialize(
            edges.coalesce(n_partitions).mapInArrow(
                lambda batches: _contract_partition(batches, links_per_task),
                EDGE_SCHEMA,
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _shortcut_edges(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "id")).alias("points_away", "id"))
    nodes = endpoints.groupBy("id").agg(
        F.max("points_away").alias("leaf"), count("*").alias("degree")
    )
    return nodes.filter((F.col("leaf") == 1) & (F.col("degree") > 1)).isEmpty()


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    min_neighbours = materialize(edges.groupBy("id").agg(F.min("root").alias("lowest")))
    joined_df = edges.join(min_neighbours, "id").join(
        min_neighbours.toDF("root", "beyond"), "root", "left"
    )
    endpoints = F.col("lowest"), coalesce("beyond", "root")
    new_edges = joined_df.select(
        explode(array("id", greatest(*endpoints))).alias("id"),
        least(*endpoints).alias("root"),
    )
    return new_edges.filter(F.col("id") != F.col("root")).distinct()


def _contract_partition(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([col.to_numpy() for col in batch.columns]))
        if sum(chunk.shape[1] for chunk in buffer) >= max_edges:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids[root] != ids
    return pa.record_batch({"id": ids[is_leaf], "root": ids[root[is_leaf]]})
