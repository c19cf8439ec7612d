"""Split skewed MinHash buckets of many sets that are similar but below the match threshold, such as templated pages.

Uses prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008). With shingles globally ordered by ascending frequency, the
overlap of two sets is bounded by the suffix of either from their first shared shingle, so matching sets share a shingle
in their prefixes. If that shingle is rare, they are compared in the small *prefix group* (the ``circle`` column) of sets
that contain it. A set therefore stays in a skewed bucket only if it could match on its frequent shingles alone. No
match is lost, and the other sets are no longer compared with the whole bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc_nulls_first,
    explode,
    lit,
    xxhash64,
)

from depotlens.llm.batches import map_texts
from depotlens.llm.minhash import MinHash
from depotlens.llm.tiles import ANY_BAND
from depotlens.operators.frames import materialize, union_all


def split_skewed_buckets(
    members: DataFrame,
    skewed_buckets: DataFrame,
    texts: DataFrame,
    method: MinHash,
    max_group_size: int,
) -> DataFrame:
    """Return all bucket members after splitting skewed buckets into prefix groups of at most ``max_group_size`` sets.

    A member is flagged ``faint`` if it cannot match another flagged member through the shingles its bucket represents.
    """
    largest_components = skewed_buckets.select(
        "bucket", col("largest.side").alias("family")
    )
    tagged_members = materialize(members.join(largest_components, "bucket", "left"))
    skewed_members = tagged_members.dropna(subset="family")
    skewed_sets = materialize(skewed_members.select("id", "centrality").distinct())
    prefix_groups = materialize(
        _get_prefix_groups(texts.join(skewed_sets, "id"), method, max_group_size)
    )

    retained_df = skewed_members.drop("faint").join(
        prefix_groups.filter("circle IS NULL"), "id"
    )
    # Members connected to a bucket's largest component need not be compared with that component either.
    retained_df = retained_df.withColumn(
        "faint", col("faint") & (col("side") != col("family"))
    )
    rebucketed_df = prefix_groups.filter("holders > 1").withColumns(
        {"bucket": col("circle"), "band": lit(ANY_BAND)}
    )
    result_df = union_all(
        [
            tagged_members.filter("family IS NULL"),
            retained_df,
            rebucketed_df.join(skewed_sets, "id"),
        ]
    )
    return materialize(result_df.select("id", "bucket", "band", "centrality", "faint"))


def _get_prefix_groups(
    texts: DataFrame, method: MinHash, max_group_size: int
) -> DataFrame:
    """Return the groups within each set's prefix. All frequent shingles form a single null group, ordered last."""
    shingle_hashes = map_texts(col("text"), method.listing, "array<long>")
    shingles = materialize(texts.select("id", explode(shingle_hashes).alias("shingle")))
    # Shingles that occur in exactly the same sets, such as those of a shared passage, get the same group key.
    group_key = bit_xor(xxhash64("id")).alias("circle")
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), group_key
    )
    rare_shingles = materialize(shingle_stats.filter(col("holders") <= max_group_size))
    groups = (
        shingles.join(rare_shingles, "shingle", "left")
        .groupBy("id", "holders", "circle")
        .count()
    )
    set_window = Window.partitionBy("id")
    suffix_window = set_window.orderBy(desc_nulls_first("holders"), "circle")
    groups = groups.withColumns(
        {
            "size": F.sum("count").over(set_window),
            "rest": F.sum("count").over(suffix_window),
        }
    )
    set_size = col("size")
    suffix_size = col("rest")
    prefix_groups = groups.filter(100 * suffix_size >= method.similarity_pct * set_size)
    return prefix_groups.select(
        "id",
        "holders",
        "circle",
        (~method.reaches(suffix_size, 2 * set_size)).alias("faint"),
    )
