"""Predefined reports that run the corpus operators with production parameters.

Most take a directory of Parquet tables (``documents``, ``labels``, ``benchmark``, ``pages``); the rest take DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    zeroifnull,
)

from depotlens.llm import byte_bpe
from depotlens.llm.chat_layouts import normalize_turns
from depotlens.llm.chat_template import masked_texts, parse_turns, render
from depotlens.llm.decontamination import Winnowing, find_overlap
from depotlens.llm.examples import in_fold
from depotlens.llm.license_templates import UNIDENTIFIED
from depotlens.llm.licenses import scan_licenses
from depotlens.llm.manifest import build_manifest, verify_rows
from depotlens.llm.minhash import MinHash
from depotlens.llm.near_duplicates import near_duplicate_groups
from depotlens.llm.periodic_runs import find_runs
from depotlens.llm.quality_classifier import fit_quality_model, score_quality
from depotlens.llm.quality_rules import evaluate_corpus
from depotlens.llm.sharding import HashRing, assign_shards
from depotlens.llm.token_counts import CompiledTokenizer, count_tokens
from depotlens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from depotlens.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_urls
from depotlens.operators.frames import estimate_size_bytes, with_computed
from depotlens.sources import files

CRAWL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
N_SHARDS = 40
CONTEXT_TOKENS = 1_024
MIN_SPLIT_BYTES = 4 * 1024**2
# (held-out fold, number of folds) for each classifier.
QUALITY_TEST_FOLD = (2, 4)
TOXICITY_TEST_FOLD = (0, 5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(files.child_path(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for Spark to split across all cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * MIN_SPLIT_BYTES
        else docs
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, distances to the corpus's language references, and quality filter result."""
    return evaluate_corpus(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("lang")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on four-word shingles."""
    docs = read_documents(spark, data_dir)
    return near_duplicate_groups(
        docs, MinHash(shingle_words=4, similarity_pct=80)
    ).drop("text_hash")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against the crawl rules. Pages that match no rule are allowed."""
    return evaluate_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), CRAWL_RULES
    ).drop("url")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, stored size and checksum.

    The balance guarantee (``law``) is ``rows``: shard row counts differ by at most one. Overflow makes a row's shard
    depend on other rows, so its shard on a larger ring cannot be guaranteed and ``grown_shard`` is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(docs, HashRing(N_SHARDS)).select(
        *docs.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in ten-word benchmark windows, and which items they match."""
    docs = read_documents(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    serialized_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return (
        find_overlap(docs, benchmark_df, Winnowing(window_words=10))
        .report()
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("long").alias("n_items"),
            sha2(serialized_ids, 256).alias("items_sha256"),
            "contaminated",
        )
    )


def license_report(files_df: DataFrame) -> DataFrame:
    """Report each file's own or inherited license, setting ``needs_review`` if it is missing or unidentified."""
    return scan_licenses(files_df).withColumn(
        "needs_review", coalesce(col("license") == UNIDENTIFIED, lit(True))
    )


def chat_report(records: DataFrame) -> DataFrame:
    """Render each ``(conv_id, record)`` and report digests of the turns and masked text parsed from the output."""
    rendered_df = render(normalize_turns(records).select("conv_id", "layout", "turns"))
    formatted = col("formatted")
    masked_text = array_join(masked_texts(formatted, col("loss_spans")), "")
    parsed_df = with_computed(
        rendered_df.drop("turns"),
        {"turns": parse_turns(formatted), "masked": masked_text},
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "layout",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return byte_bpe.encode_and_decode(docs, byte_bpe.Vocabulary.load(spark)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds the model's context length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"),
        CompiledTokenizer.load(spark),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count and longest run, with digests of all runs and the collapsed text.

    Ties on length are broken by earliest start, then shortest period. Longest-run columns are null if there is no run.
    """
    keyed_runs = transform("runs", lambda run: struct(-run["length"], run.alias("run")))
    serialized_runs = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    single_spaced = trim(regexp_replace("collapsed", r"\s{2,}+|[\t-\r]", " "))
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("longest", array_min(keyed_runs)["run"])
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
            sha2(single_spaced, 256).alias("collapsed_sha256"),
        )
    )


def copy_audit(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Verify each copied row against the Merkle root of the originals' manifest, and report a digest of its proof."""
    siblings = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    return verify_rows(copies, build_manifest(originals)).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, with a decision threshold of 0.7."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_TEST_FOLD)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, 0.7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, with a decision threshold of 0.5."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored_df, in_fold(*TOXICITY_TEST_FOLD), 0.5)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, excluding the test fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_TEST_FOLD))
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
