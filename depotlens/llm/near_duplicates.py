"""Near-duplicate detection: MinHash LSH candidate generation, Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by each band of their signatures,
and buckets are compared in tiles of bounded size. Already connected pairs are skipped, which keeps the work on a huge
near-duplicate cluster linear: the first pass connects it through its most central members, and later passes skip it.
Two exact bounds on a pair's overlap filter out texts that only share a passage or a template.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from depotlens.llm.batches import map_texts
from depotlens.llm.bloom import bloom_might_contain
from depotlens.llm.columns import (
    restore_columns,
    row_hash,
    stash_columns,
    text_or_empty,
)
from depotlens.llm.components import connected_components
from depotlens.llm.crowds import split_skewed_buckets
from depotlens.llm.minhash import SKETCH_TYPE, MinHash
from depotlens.llm.tiles import (
    select_top_candidates,
    deal_tiles,
    find_unresolved_buckets,
)
from depotlens.operators.frames import materialize, materialize_result
from depotlens.operators.joins import join_lookup

BLOCK_SIZE = 128
# Larger blocks make within-block comparison more expensive, but reduce the shuffle for cross-block comparison.
ACROSS_BLOCKS_FACTOR = 8
# Each member is replicated to every unconnected block of its bucket, so buckets with more such blocks are split first.
MOST_OPEN_BLOCKS = 4
_ROW_KEYS = ["doc_id", "text_hash"]


class _ComparisonPass(NamedTuple):
    across_blocks: bool
    # Number of unpruned candidates to verify per document, most similar first. None verifies all of them.
    partners: int | None


# The last pass is exhaustive, so earlier passes affect only performance, never the result.
_SWEEPS = (
    _ComparisonPass(False, 3),
    _ComparisonPass(True, 16),
    _ComparisonPass(True, None),
)


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per ``(doc_id, text)`` row.

    IDs may be numbers or strings. ``component_id`` is the smallest ID in the connected component, and that document
    is kept. A text that is null or has no words matches nothing. A row with a null ID also matches nothing:
    its component is null and it is kept. Rows that share an ID each get the result for their own text.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(
        "doc_id", text_or_empty("text").alias("text"), _text_hash().alias("text_hash")
    )
    sketches = docs.withColumn(
        "sketch", map_texts(col("text"), minhash.sketch, SKETCH_TYPE)
    )
    sketches = materialize(sketches.select("doc_id", "text_hash", "sketch.*"))
    representative = F.min(
        struct("doc_id", "text_hash", "n_shingles", "signature")
    ).alias("holder")
    sets = sketches.dropna().groupBy("digest").agg(representative)
    # Materialize the generated IDs so that they stay stable downstream.
    sets = materialize(
        sets.select(monotonically_increasing_id().alias("id"), "digest", "holder.*")
    )

    set_roots = materialize(
        _with_roots(
            sets.select("id", "digest", "doc_id"),
            _find_components(sets, docs, minhash, block_size),
        )
    )
    min_doc_ids = materialize(
        set_roots.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    )
    component_lookup = set_roots.join(min_doc_ids, "root").select("digest", "lowest")
    component_id = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return join_lookup(
        sketches.drop("signature"), component_lookup, "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all their columns, deduplicated by ID and text.

    The keys of dropped and duplicated rows are materialized without their texts. Only rows that match a Bloom filter
    of those keys are shuffled for an exact check.
    """

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            near_duplicate_groups(docs, minhash).groupBy(*_ROW_KEYS, "kept").count()
        )
        return key_counts.filter("NOT kept OR count > 1")

    duplicate_keys = materialize_result(docs.sparkSession, find_duplicate_keys)
    keyed_docs = stash_columns(docs, doc_id=col("doc_id"), text_hash=_text_hash())
    maybe_duplicate = col("doc_id").isNotNull() & bloom_might_contain(
        duplicate_keys, *_ROW_KEYS
    )
    deduplicated = (
        keyed_docs.filter(maybe_duplicate)
        .withColumn("tie_breaker", row_hash())
        .withColumn(
            "repeat",
            row_number().over(Window.partitionBy(*_ROW_KEYS).orderBy("tie_breaker")),
        )
        .filter(col("repeat") == 1)
        .join(duplicate_keys.filter("NOT kept"), _ROW_KEYS, "left_anti")
    )
    return restore_columns(keyed_docs.filter(~maybe_duplicate)).union(
        restore_columns(deduplicated)
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty("text"))


def _find_components(
    sets: DataFrame, docs: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return ``(id, root)`` for every shingle set that is connected to one with a lower ID."""
    members = _bucket_members(sets, minhash)
    # Near duplicates resemble their original more than each other, so it appears in the most and the largest buckets.
    sets = materialize(
        sets.join(members.groupBy("id").agg(F.sum("count").alias("centrality")), "id")
    )
    candidate_docs = docs.filter(bloom_might_contain(sets, *_ROW_KEYS)).dropDuplicates(
        _ROW_KEYS
    )
    texts = materialize(candidate_docs.join(sets, _ROW_KEYS).select("id", "text"))
    sets = materialize(_filter_linkable_sets(sets, texts, minhash))
    members = members.drop("count").join(sets.select("id", "centrality"), "id")
    members = materialize(members.withColumn("faint", lit(False)))
    roots = sets.select("id", col("id").alias("root")).limit(0)
    checked_pairs = roots.toDF("id", "partner")
    unfinished = None
    for pass_config in _SWEEPS:
        size = block_size * (ACROSS_BLOCKS_FACTOR if pass_config.across_blocks else 1)
        buckets = find_unresolved_buckets(
            _with_comparison_groups(members, roots, unfinished)
        )
        skewed_buckets = buckets.filter(
            col("size") - col("largest.count") > MOST_OPEN_BLOCKS * size
        )
        if (
            pass_config.across_blocks
            and unfinished is None
            and not skewed_buckets.isEmpty()
        ):
            members = split_skewed_buckets(
                _with_comparison_groups(members, roots, unfinished),
                skewed_buckets,
                texts,
                minhash,
                size,
            )
            buckets = find_unresolved_buckets(
                _with_comparison_groups(members, roots, unfinished)
            )
        tiles = deal_tiles(
            _with_comparison_groups(members, roots, unfinished),
            buckets,
            sets,
            size,
            pass_config.across_blocks,
        )
        top_pairs = materialize(
            select_top_candidates(tiles, minhash, pass_config.partners)
        )
        new_pairs = materialize(
            top_pairs.join(checked_pairs, ["id", "partner"], "left_anti")
            .drop("rank")
            .distinct()
        )
        if not new_pairs.isEmpty():
            roots = connected_components(
                roots.union(_verify_candidate_pairs(new_pairs, texts, minhash))
            )
            checked_pairs = checked_pairs.union(new_pairs)
        if pass_config.across_blocks:
            unfinished = top_pairs.filter(col("rank") == pass_config.partners).select(
                "id", col("id").alias("side")
            )
            if unfinished.isEmpty():
                break
    return roots


def _with_comparison_groups(
    members: DataFrame, roots: DataFrame, unfinished: DataFrame | None
) -> DataFrame:
    """Add ``side``, grouping members that need no mutual comparison: connected, ``faint`` or fully checked ones."""
    member_roots = _with_roots(members, roots)
    if unfinished is None:
        return member_roots.withColumn(
            "side", when(col("faint"), -1).otherwise(col("root"))
        )
    return member_roots.join(unfinished, "id", "left").fillna({"side": -1})


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))


def _bucket_members(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(id, band, bucket)`` for LSH buckets with more than one set, with the bucket size as ``count``."""
    width = minhash.band_rows
    keys = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    ]
    members = sets.select("id", posexplode(array(*keys)).alias("band", "bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    return materialize(members.join(shared_buckets, "bucket"))


def _filter_linkable_sets(
    sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep sets that can meet the threshold. ``n_common``, their count of non-unique shingles, bounds any overlap."""
    unique_shingle_counts = (
        texts.select(
            "id",
            explode(map_texts(col("text"), minhash.listing, "array<long>")).alias(
                "shingle"
            ),
        )
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("id").alias("id"))
        .filter(col("holders") == 1)
        .groupBy("id")
        .count()
    )
    return (
        sets.join(unique_shingle_counts, "id", "left")
        .join(
            texts.select(
                "id",
                map_texts(col("text"), minhash.parities, "binary").alias("parities"),
            ),
            "id",
        )
        .withColumn("n_common", col("n_shingles") - zeroifnull("count"))
        .select("id", "centrality", "n_shingles", "n_common", "signature", "parities")
        .filter(100 * col("n_common") >= minhash.similarity_pct * col("n_shingles"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(minhash.confirm(left_texts, right_texts), pa.bool_())

    # A central partner is a hot join key. Join on it last, when partition sizes reveal the skew and trigger a split.
    text_pairs = pairs.join(texts, "id").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    return text_pairs.filter(is_near_duplicate("text", "partner_text")).select(
        "id", "partner"
    )
