"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a ring. A row is assigned to the first node clockwise from its key's hash,
skipping nodes whose shards are full. No shard exceeds its capacity, and changing the number of shards moves
few rows.

Rows are assigned in hash-determined order: by batch (*wave*), then by ring arc. Rows with the same wave and arc
form a *cell* and follow the same probe sequence, so overflow can be computed from per-cell row counts. The number
of cells is fixed and each row needs only its rank within its cell, so no task has to hold an entire shard. Cells
skewed by a hot key or heavily duplicated rows are ranked across multiple tasks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    lit,
    pmod,
    raise_error,
    row_number,
    split,
    when,
    xxhash64,
)

from depotlens.llm.columns import restore_columns, row_hash, stash_columns
from depotlens.llm.ranks import with_rank
from depotlens.llm.tables import parameter_table
from depotlens.operators.frames import column, materialize

# The number of cells is capped because the per-cell routing table is broadcast.
MOST_CELLS = 2**20
# A cell is skewed if it exceeds both this row count and this fraction of all rows, which bounds how many can qualify.
CROWDED_ROWS, CROWDED_SHARE = 100_000, 1 / 2_000
_ARRIVAL_ORDER = ("position", "content")


@dataclass(frozen=True)
class HashRing:
    """Consistent hash ring for shards ``0 .. n_shards - 1``. Each may exceed the mean load by the fraction ``slack``.

    With no slack, shard row counts differ by at most one. A task ranks about
    ``1 / (n_shards * virtual_nodes * waves)`` of the rows at a time.
    """

    n_shards: int
    virtual_nodes: int = 100
    slack: float = 0.0
    waves: int = 16

    def __post_init__(self) -> None:
        if min(self.n_shards, self.virtual_nodes, self.waves) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and waves, and its slack cannot be negative"
            )
        if self.n_shards * self.virtual_nodes * self.waves > MOST_CELLS:
            raise ValueError(
                f"shards times virtual nodes times waves must not exceed {MOST_CELLS}"
            )

    def nodes(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return each virtual node's ``(position, shard)``, clockwise. Positions are independent of the shard count."""
        shard = floor(col("id") / self.virtual_nodes)
        replica = col("id") % self.virtual_nodes
        nodes = spark.range(self.n_shards * self.virtual_nodes).select(
            xxhash64(shard, replica), shard
        )
        return sorted(map(tuple, nodes.collect()))

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [
                math.ceil((1 + self.slack) * n_rows / self.n_shards)
            ] * self.n_shards
        return [
            n_rows // self.n_shards + (shard < n_rows % self.n_shards)
            for shard in range(self.n_shards)
        ]


def assign_shards(rows: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Null keys are hashed like any other. Keys alone determine which slots their rows get; other columns only order
    rows with the same key, and duplicate rows get distinct slots. The input is materialized once, so nondeterministic
    values such as timestamps and random numbers are safe. Results overwrite columns of the same name. If the input is
    empty or has fewer rows than shards, the last shards stay empty.
    """
    spark = rows.sparkSession
    positions, node_shards = zip(*ring.nodes(spark), strict=True)
    hashed_df = stash_columns(
        rows, position=xxhash64(column(key).cast("string")), content=row_hash()
    )
    cell = pmod("position", lit(ring.waves)) * len(positions) + _next_node(
        col("position"), positions
    )
    hashed_df = materialize(hashed_df.withColumn("cell", cell))

    cell_counts = sorted(map(tuple, hashed_df.groupBy("cell").count().collect()))
    n_rows = sum(count for _, count in cell_counts)
    routes = _route(cell_counts, node_shards, ring.capacities(n_rows))
    routes = parameter_table(
        spark, routes, "routed long, first long, last long, shard int, first_slot long"
    )
    skewed_cells = [
        cell
        for cell, count in cell_counts
        if count > max(CROWDED_ROWS, CROWDED_SHARE * n_rows)
    ]
    join_condition = (col("cell") == col("routed")) & col("rank").between(
        col("first"), col("last")
    )
    slot = coalesce(
        col("first_slot") + col("rank") - col("first"),
        raise_error("a row has no route"),
    )
    assigned_df = (
        _rank_within_cells(hashed_df, skewed_cells)
        .join(broadcast(routes), join_condition, "left")
        .withColumn("slot", slot)
    )
    return restore_columns(assigned_df, "shard", "slot")


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write each slot range, sorted by slot, to a new ``shard=N/part=M`` partition. Many tasks can write one shard."""
    partitioned_df = assigned_df.withColumn(
        "part", floor(col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _rank_within_cells(hashed_df: DataFrame, skewed_cells: list[int]) -> DataFrame:
    """Add each row's ``rank`` within its cell. ``skewed_cells`` affects only load balancing, not the result."""
    is_skewed = col("cell").isin(skewed_cells)
    rank = row_number().over(Window.partitionBy("cell").orderBy(*_ARRIVAL_ORDER)) - 1
    ranked_df = hashed_df.filter(~is_skewed).withColumn("rank", rank)
    if not skewed_cells:
        return ranked_df
    return ranked_df.unionByName(
        with_rank(hashed_df.filter(is_skewed), "cell", _ARRIVAL_ORDER).drop(
            "group_size"
        )
    )


def _next_node(position: Column, positions: Sequence[int]) -> Column:
    """Return the index of the first node at or after ``position``, using binary search."""
    ring = split(lit(",".join(map(str, positions))), ",").cast("array<long>")
    steps = lit([2**power for power in reversed(range(len(positions).bit_length()))])
    insertion_index = aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(ring, acc + step - 1) < position, step).otherwise(0),
    )
    return insertion_index % len(positions)


def _route(
    cell_counts: list[tuple[int, int]],
    node_shards: Sequence[int],
    capacities: list[int],
) -> Iterator[tuple]:
    """Map each cell's rank ranges to shards, yielding ``(cell, first_rank, last_rank, shard, first_slot)``."""
    loads = [0] * len(capacities)
    # Full shards stay full, so each arc resumes probing at the last node that had capacity.
    cursors = list(range(len(node_shards)))
    for cell, count in cell_counts:
        arc, n_assigned = cell % len(node_shards), 0
        while n_assigned < count:
            shard = node_shards[cursors[arc]]
            if chunk_size := min(count - n_assigned, capacities[shard] - loads[shard]):
                yield cell, n_assigned, n_assigned + chunk_size - 1, shard, loads[shard]
                loads[shard] += chunk_size
                n_assigned += chunk_size
            else:
                cursors[arc] = cursors[(cursors[arc] + 1) % len(node_shards)]
