"""Compare candidate pairs in MinHash buckets without materializing all pairs.

Each bucket is partitioned into blocks, and a task processes a *tile*: one block compared with itself or with another.
No bucket has to fit in memory, and pruned pairs never become rows. Members with the same ``side`` need no comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from depotlens.llm.batches import get_binary_buffers, segment_positions, split_by_size
from depotlens.llm.minhash import MinHash
from depotlens.operators.frames import materialize

PAIRS_PER_STEP = 20_000
# Sentinel band for buckets whose pairs are candidates if they match on any band.
ANY_BAND = -1


def find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets spanning multiple sides, with their ``size``, ``largest`` side and most central member (``hub``)."""
    most_central = F.max(struct("centrality", "id")).alias("hub")
    side_counts = members.groupBy("bucket", "side").agg(
        count("*").alias("count"), most_central
    )
    buckets = side_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "side")).alias("largest"),
        F.max("hub")["id"].alias("hub"),
    )
    return materialize(buckets.filter(col("size") > col("largest.count")))


def deal_tiles(
    members: DataFrame,
    buckets: DataFrame,
    sets: DataFrame,
    block_size: int,
    across_blocks: bool,
) -> DataFrame:
    """Partition ``find_unresolved_buckets`` output into one row per tile, with its band, members and their signatures.

    For within-block comparison, a bucket's most central member is replicated to every block. For cross-block
    comparison, a bucket's largest side gets dedicated blocks, which are not compared with each other.
    """
    is_resolved = (col("side") == col("largest.side")) & lit(across_blocks)
    n_resolved = col("largest.count") if across_blocks else lit(0)
    n_open_blocks = ceil((col("size") - n_resolved) / block_size)
    n_resolved_blocks = ceil(n_resolved / block_size)
    row_hash = xxhash64("bucket", "id")
    block = when(
        is_resolved, n_open_blocks + pmod(row_hash, n_resolved_blocks)
    ).otherwise(pmod(row_hash, n_open_blocks))
    n_paired_blocks = n_open_blocks + when(is_resolved, 0).otherwise(n_resolved_blocks)
    is_replicated = lit(across_blocks) | (col("id") == col("hub"))
    paired_block = explode(
        when(is_replicated, sequence(lit(0), n_paired_blocks - 1)).otherwise(
            array(block)
        )
    )
    assignments = members.join(buckets, "bucket").select(
        "bucket",
        "band",
        "id",
        "root",
        (~is_resolved).cast("int").alias("open"),
        block.alias("block"),
        paired_block.alias("met"),
    )
    assignments = (
        assignments if across_blocks else assignments.withColumn("block", col("met"))
    )
    sort_keys = ["open", (-col("centrality")).alias("remoteness"), "id"]
    member = struct(
        *sort_keys, "root", "block", "n_shingles", "n_common", "signature", "parities"
    )
    return (
        assignments.join(sets, "id")
        .groupBy(
            "bucket",
            "band",
            least("block", "met").alias("low"),
            greatest("block", "met").alias("high"),
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .select(
            "band",
            (col("low") == col("high")).cast("int").alias("one_block"),
            "members",
        )
    )


def select_top_candidates(
    tiles: DataFrame, method: MinHash, partners: int | None
) -> DataFrame:
    """Return ``(id, partner, rank)`` for each set's top candidates among the pairs that pass the Bayesian test."""
    candidates = tiles.mapInArrow(
        partial(_compare_tiles, method, partners), "id long, partner long, matches int"
    )
    if partners is None:
        return candidates.select("id", "partner", lit(None).cast("int").alias("rank"))
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("matches"), "partner")
    )
    return candidates.select("id", "partner", rank.alias("rank")).filter(
        col("rank") <= partners
    )


def _compare_tiles(
    method: MinHash, partners: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        members = _TileMembers(tiles, method)
        for pairs in members.pairs():
            pairs, matches = method.surviving(
                members.signatures, pairs[members.share_enough(pairs)]
            )
            selected = np.flatnonzero(
                members.meet_here_first(pairs) & members.differ_little(pairs)
            )
            if partners is not None:
                selected = selected[
                    np.lexsort(
                        (pairs[selected, 1], -matches[selected], pairs[selected, 0])
                    )
                ]
                selected = selected[
                    segment_positions(np.unique_counts(pairs[selected, 0]).counts)
                    < partners
                ]
            ids, partner_ids = members.values("id")[pairs[selected]].T
            yield pa.record_batch(
                {"id": ids, "partner": partner_ids, "matches": matches[selected]}
            )


class _TileMembers:
    """The flattened members of a batch of tiles. A pair is a row of two member indices."""

    def __init__(self, tiles: pa.RecordBatch, method: MinHash) -> None:
        self._method = method
        self._members = tiles["members"].flatten()
        sizes = tiles["members"].value_lengths().to_numpy()
        self._band, self._one_block = (
            np.repeat(tiles[name].to_numpy(), sizes) for name in ("band", "one_block")
        )
        self._n_partners = segment_positions(sizes) * self.values("open")
        self.signatures, self._parities = (
            get_binary_buffers(self._members.field(name))[0].reshape(sizes.sum(), -1)
            for name in ("signature", "parities")
        )

    def values(self, name: str) -> np.ndarray:
        return self._members.field(name).to_numpy()

    def pairs(self) -> Iterator[np.ndarray]:
        """Yield bounded batches pairing each ``open`` member with earlier members of its tile from other components."""
        root = self.values("root")
        block = self.values("block")
        for start, stop in split_by_size(self._n_partners, PAIRS_PER_STEP):
            left = np.repeat(np.arange(start, stop), self._n_partners[start:stop])
            right = left - 1 - segment_positions(self._n_partners[start:stop])
            in_tile = (self._one_block[left] == 1) | (block[left] != block[right])
            yield np.column_stack([left, right])[in_tile & (root[left] != root[right])]

    def share_enough(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether each pair can reach the similarity threshold, bounding overlap by shingles shared with any set."""
        sizes = self.values("n_shingles")[pairs].sum(axis=1)
        return self._method.reaches(self.values("n_common")[pairs].min(axis=1), sizes)

    def differ_little(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether each pair can reach the similarity threshold, given the Hamming distance of its parity bits."""
        sizes = self.values("n_shingles")[pairs].sum(axis=1)
        differing_bits = np.bitwise_count(
            (self._parities[pairs[:, 0]] ^ self._parities[pairs[:, 1]]).view(np.uint64)
        )
        return self._method.reaches(
            (sizes - differing_bits.sum(axis=1, dtype=np.int64)) // 2, sizes
        )

    def meet_here_first(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether this is each pair's first matching band, to deduplicate pairs across bands."""
        shared_bands = self._method.shared_bands(self.signatures, pairs)
        band = self._band[pairs[:, 0]]
        return np.where(
            band == ANY_BAND,
            shared_bands.any(axis=1),
            shared_bands.argmax(axis=1) == band,
        )
