"""From raw documents to training tokens: quality rules, toxicity, near duplicates, benchmark leaks and encoding.

Each stage takes the previous stage's output and the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. Its result is materialized as Parquet in shared storage, so losing an executor never
triggers recomputation of an earlier stage. The stage's intermediate tables are then deleted.

No stage truncates text, and empty input produces empty output. The first four stages preserve all input columns,
regardless of their names.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from depotlens.llm import byte_bpe
from depotlens.llm.decontamination import drop_contaminated
from depotlens.llm.minhash import MinHash
from depotlens.llm.near_duplicates import drop_near_duplicates
from depotlens.llm.quality_rules import drop_low_quality, fit_references
from depotlens.llm.queries import read_documents, read_table, toxicity_model
from depotlens.llm.toxicity import drop_toxic
from depotlens.operators.frames import materialize_result
from depotlens.session import build_session
from depotlens.sources.scratch import scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or unlike any language in the corpus.

    Every row is evaluated on its full text, including duplicates and rows with no id or language. Columns are
    unchanged, and empty input produces empty output.
    """
    return drop_low_quality(docs, fit_references(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Duplicate rows count once in training, but each is scored on its full text. A score of exactly 0.5 is toxic.
    Null and empty texts are kept, and columns are unchanged. Nothing is dropped if there are no documents or no labels.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate group (80% similarity on five-word shingles).

    Rows with no id or no words are not grouped and are kept. Texts are never truncated. Columns are unchanged,
    and empty input produces empty output.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity_pct=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept.

    The full text is searched, and duplicate rows are all kept or all dropped. Columns are unchanged. Nothing is
    dropped if there are no documents or no benchmark items.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens.

    Existing columns with those names are overwritten. Every row is encoded without truncation, including duplicates,
    and empty input produces empty output.
    """
    encoded_df = byte_bpe.encode(docs, byte_bpe.Vocabulary.load(spark))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokenized documents that pass every filter."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the tokens")
    options = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
