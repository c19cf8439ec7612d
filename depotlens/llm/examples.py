"""Select labelled documents for training and evaluating a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from depotlens.llm.columns import text_or_empty
from depotlens.operators.frames import column, materialize

# Example ids are broadcast, so their count is capped.
MAX_EXAMPLES = 2_000_000


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a materialized ``(doc_id, text, label)`` table with one row per id whose ``label_col`` is 0 or 1.

    If more than ``max_examples`` ids are labelled, those with the lowest hashes are sampled.
    Null labels, conflicting labels and labels with no matching document are dropped. Rows that share an id are
    deduplicated, keeping the greatest text in code point order. Only the texts of duplicated ids are shuffled.
    """
    if not 0 < max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must lie between 1 and {MAX_EXAMPLES}")
    label = column(label_col).cast("int")
    sampled_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.groupBy("doc_id").count(), "doc_id")
        .select("doc_id", "label", (col("count") > 1).alias("is_repeated"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sampled_df = materialize(sampled_df)
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    unique_df = texts.join(
        broadcast(sampled_df.filter("NOT is_repeated")), "doc_id"
    ).drop("is_repeated")
    duplicated_df = texts.join(broadcast(sampled_df.filter("is_repeated")), "doc_id")
    return materialize(
        unique_df.union(
            duplicated_df.groupBy("doc_id").agg(F.max("text"), F.max("label"))
        )
    )
