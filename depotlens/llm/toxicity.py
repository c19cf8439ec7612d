"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic documents and one on ordinary documents.

A text's *margin* is its mean per-token log-likelihood under the toxic model minus that under the ordinary model.
Platt scaling, fitted on the training margins, converts it to a probability. Spark counts the bigrams; the model
keeps only fixed-size tables and the discriminative bigrams. Bigrams that do not fit in the broadcast are stored
in an overflow table and looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sha2,
    shiftright,
    when,
    zeroifnull,
)

from depotlens.llm.batches import (
    GOLDEN_RATIO_64,
    NOT_SPACE,
    Words,
    map_texts,
    text_slices,
)
from depotlens.llm.columns import (
    PASSTHROUGH_PREFIX,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from depotlens.llm.examples import build_labelled_examples
from depotlens.llm.kneser_ney import (
    N_TOKENS,
    TOKEN_BITS,
    ClassModels,
    extract_bigrams,
    discounted_probabilities,
)
from depotlens.operators.frames import materialize
from depotlens.operators.joins import join_lookup

CLASSES = ("ordinary", "toxic")
# Sentinel context outside the token ID range, used for unigram counts.
ANY_CONTEXT = N_TOKENS
# MinHash count and shingle length in words. Examples are treated as duplicates if any of their hashes match.
COPY_HASHES, COPY_RUN_WORDS = 4, 12
MAX_PAIRS = 4_000_000
# Size of the bitmap filter that lets most bigrams skip the join. It is prime, so both tokens affect the bit index.
FILTER_BITS = 67_108_859


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_examples`` labelled documents are used, without truncation.

    A token or bigram keeps its own counts if its document frequency in one class is at least ``min_ratio`` times
    that in the other, and the G statistic of the difference reaches ``token_evidence`` or ``pair_evidence``.
    All others back off. The top ``max_pairs`` bigrams by G statistic are broadcast and the rest are joined,
    so that limit affects performance but not scores.
    """

    max_examples: int = 1_000_000
    discount: float = 0.75
    min_ratio: float = 5.0
    token_evidence: float = 12.0
    pair_evidence: float = 16.0
    max_pairs: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.discount <= 1 and 0 <= self.max_pairs <= MAX_PAIRS):
            raise ValueError(
                f"discount must lie in (0, 1] and max_pairs between 0 and {MAX_PAIRS}"
            )


@dataclass(frozen=True)
class OverflowBigrams:
    """Log-likelihood ratio contributions ``(pair, gain)`` of the non-broadcast bigrams, and their bitmap filter."""

    gains: DataFrame
    bits: Broadcast


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast tables of both language models, and the calibration from margin to log-odds of toxicity."""

    tables: Broadcast
    slope: float
    intercept: float
    further: OverflowBigrams | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` and 0/1 labels. If either class has no examples, no text will score as toxic.

    Duplicate rows in either table count once, as does each group of exact or near-duplicate documents.
    """
    examples = _deduplicate_examples(
        build_labelled_examples(docs, labels, label, settings.max_examples)
    )
    class_aggs = [
        F.sum(when(F.col("label") == class_id, F.col(metric)).otherwise(0)).alias(
            f"{name}_{metric}"
        )
        for metric in ("uses", "texts")
        for class_id, name in enumerate(CLASSES)
    ]
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_ngrams, "pair long, label int, uses long, texts long"
    )
    counts = materialize(partial_counts.groupBy("pair").agg(*class_aggs))
    n_texts = examples.agg(
        *[count_if(F.col("label") == class_id) for class_id in (0, 1)]
    ).first()
    tables, overflow = _build_smoothed_tables(counts, n_texts, settings)
    if not all(n_texts):
        return ToxicityModel(tables, 0.0, -np.inf)
    examples = _with_gain(examples, overflow)
    # A margin is a difference of float32 logarithms, so rounding bounds the number of distinct values collected.
    histogram = (
        examples.groupBy(F.round(_margin(tables), 3).alias("margin"), "label")
        .count()
        .collect()
    )
    return ToxicityModel(
        tables,
        *_fit_platt_scaling(
            [tuple(row) for row in histogram if row.margin is not None]
        ),
        overflow,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, replacing any existing column of that name.

    Every row, including duplicates, is scored on its full text. Text that is null or has no words scores 0.
    """
    df = _with_gain(stash_columns(docs, text=F.col("text")), model.further)
    return restore_columns(df.withColumn(f"{PASSTHROUGH_PREFIX}score", _score(model)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    df = _with_gain(stash_columns(docs, text=F.col("text")), model.further)
    return restore_columns(df.where(_score(model) < threshold))


def _score(model: ToxicityModel) -> Column:
    return coalesce(
        1 / (1 + exp(-(model.slope * _margin(model.tables) + model.intercept))),
        lit(0.0),
    )


def _margin(tables: Broadcast) -> Column:
    def compute_margins(texts: pa.Array) -> pa.Array:
        ordinary, toxic = ClassModels(**tables.value).log_likelihoods(texts)
        return pa.array(toxic - ordinary, from_pandas=True)

    return map_texts(text_or_empty("text"), compute_margins, "double") + F.col("gain")


def _with_gain(df: DataFrame, overflow: OverflowBigrams | None) -> DataFrame:
    """Add ``gain``, the contribution of overflow bigrams to each text's margin."""
    if overflow is None:
        return df.withColumn("gain", lit(0.0))
    bitmap = overflow.bits

    def find_candidates(texts: pa.Array) -> pa.Array:
        bigrams, offsets = extract_bigrams(texts)
        slots = bigrams % FILTER_BITS
        hit_idx = np.flatnonzero((bitmap.value[slots >> 6] >> (slots & 63)) & 1)
        candidates = pa.ListArray.from_arrays(
            np.searchsorted(hit_idx, offsets), bigrams[hit_idx]
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets), pa.int64()), candidates], ["n_tokens", "pairs"]
        )

    keyed_df = df.withColumn("text_key", sha2(text_or_empty("text"), 256))
    candidates = map_texts(
        text_or_empty("text"),
        find_candidates,
        "struct<n_tokens: long, pairs: array<long>>",
    )
    texts = materialize(keyed_df.select("text_key", candidates.alias("found")))
    exploded_df = texts.select(
        "text_key", "found.n_tokens", posexplode("found.pairs").alias("nth", "pair")
    )
    # Duplicate texts share a key and each has one row with nth == 0, so divide by that count to avoid overcounting.
    gain = F.sum(F.col("gain") / F.col("n_tokens")) / count_if(F.col("nth") == 0)
    text_gains = materialize(
        join_lookup(exploded_df, overflow.gains, "pair", "left")
        .groupBy("text_key")
        .agg(gain.alias("gain"))
    )
    return join_lookup(
        keyed_df, text_gains, "text_key", "left", census=texts
    ).withColumn("gain", zeroifnull("gain"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per group of exact or near duplicates, whose words would otherwise all seem typical of the class."""
    keyed_df = examples.withColumn(
        "key", explode(map_texts(F.col("text"), _compute_dedup_keys, "array<long>"))
    )
    min_ids = keyed_df.groupBy("label", "key").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = materialize(
        min_ids.groupBy("doc_id")
        .count()
        .where(F.col("count") >= COPY_HASHES)
        .select("doc_id")
    )
    return examples.join(F.broadcast(canonical_ids), "doc_id")


def _compute_dedup_keys(texts: pa.Array) -> pa.Array:
    words = Words.split(texts, NOT_SPACE)
    shingle_hashes = words.run_hashes(COPY_RUN_WORDS)
    has_words = words.counts > 0
    keys = []
    for _ in range(COPY_HASHES):
        shingle_hashes = shingle_hashes * GOLDEN_RATIO_64
        keys.append(
            np.minimum.reduceat(shingle_hashes, words.offsets[:-1][has_words]).view(
                np.int64
            )
        )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(has_words * COPY_HASHES)), np.column_stack(keys).ravel()
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class occurrence and document counts for the bigrams and unigrams in each slice of texts."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for row_slice in text_slices(texts):
                ngrams, offsets = extract_bigrams(texts[row_slice])
                n_texts = len(offsets) - 1
                text_idx = np.repeat(np.arange(n_texts), np.diff(offsets))
                all_ngrams = np.stack(
                    [ngrams, ANY_CONTEXT * N_TOKENS + ngrams % N_TOKENS]
                )
                ngram_text_keys, counts = np.unique(
                    all_ngrams * n_texts + text_idx, return_counts=True
                )
                ngrams = ngram_text_keys // n_texts
                group_starts = np.flatnonzero(np.diff(ngrams, prepend=-1))
                yield pa.record_batch(
                    {
                        "pair": ngrams[group_starts],
                        "label": np.full(len(group_starts), label, np.int32),
                        "uses": np.add.reduceat(counts, group_starts),
                        "texts": np.diff(group_starts, append=len(ngrams)),
                    }
                )


def _build_smoothed_tables(
    counts: DataFrame, n_texts: tuple[int, int], settings: ToxicitySettings
) -> tuple[Broadcast, OverflowBigrams | None]:
    context = shiftright("pair", TOKEN_BITS)
    token = F.col("pair") % N_TOKENS
    count_cols = [F.col(f"{name}_uses") for name in CLASSES]
    g_stat = _g_statistic(
        [F.col(f"{name}_texts") for name in CLASSES], n_texts, settings.min_ratio
    )
    bigrams_df = counts.where(context != ANY_CONTEXT)

    def collect_by_token(df: DataFrame) -> np.ndarray:
        tokens, *values = df.toArrow().columns
        table = np.zeros((len(values), N_TOKENS))
        table[:, tokens.to_numpy()] = values
        return table

    is_selected = g_stat >= settings.pair_evidence
    top_bigrams = (
        bigrams_df.where(is_selected)
        .orderBy(g_stat.desc(), "pair")
        .limit(settings.max_pairs)
        .select("pair", *count_cols)
    )
    bigrams, *bigram_counts = top_bigrams.toArrow().columns
    discounted = [
        when(is_selected & (col > 0), col - settings.discount).otherwise(0.0)
        for col in count_cols
    ]
    context_stats = collect_by_token(
        bigrams_df.groupBy(context).agg(
            *map(F.sum, count_cols + discounted), count_if(is_selected)
        )
    )
    context_counts = context_stats[:2]
    selected_counts = context_stats[2:4]
    n_selected = context_stats[4].sum()
    models = ClassModels.from_counts(
        continuations=collect_by_token(
            bigrams_df.groupBy(token).agg(
                *[F.sum(col / (count_cols[0] + count_cols[1])) for col in count_cols]
            )
        ),
        telling=collect_by_token(
            counts.where(context == ANY_CONTEXT).select(token, g_stat)
        )[0]
        >= settings.token_evidence,
        context_uses=context_counts,
        kept_uses=selected_counts,
        pairs=bigrams.to_numpy(),
        pair_uses=np.array(bigram_counts),
        discount=settings.discount,
    )
    tables = counts.sparkSession.sparkContext.broadcast(vars(models))
    if n_selected == len(bigrams):
        return tables, None
    overflow_df = (
        bigrams_df.where(is_selected)
        .select("pair", *count_cols)
        .join(F.broadcast(top_bigrams.select("pair")), "pair", "anti")
    )
    return tables, _build_overflow_bigrams(
        overflow_df, tables, context_counts, settings.discount
    )


def _build_overflow_bigrams(
    counts: DataFrame, tables: Broadcast, context_counts: np.ndarray, discount: float
) -> OverflowBigrams:
    """Materialize the gains and build the bitmap filter for bigrams given as ``pair`` and per-class occurrence counts."""
    broadcast = counts.sparkSession.sparkContext.broadcast
    context_broadcast = broadcast(context_counts)

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams, *bigram_counts = (values.to_numpy() for values in batch.columns)
            probabilities = discounted_probabilities(
                bigrams, np.array(bigram_counts), context_broadcast.value, discount
            )
            ordinary, toxic = ClassModels(**tables.value).gains(bigrams, probabilities)
            yield pa.record_batch({"pair": bigrams, "gain": toxic - ordinary})

    gains = materialize(counts.mapInArrow(compute_gains, "pair long, gain double"))
    slots = gains.select((F.col("pair") % FILTER_BITS).alias("slot"))
    word_idx, bitmasks = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, slot))"))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(FILTER_BITS // 64 + 1, np.int64)
    bitmap[word_idx.to_numpy()] = bitmasks.to_numpy()
    return OverflowBigrams(gains, broadcast(bitmap))


def _g_statistic(
    doc_counts: list[Column], n_texts: tuple[int, int], min_ratio: float
) -> Column:
    """Return the G statistic of an n-gram's per-class document counts, or 0 if the lift ratio is below ``min_ratio``."""
    priors = [max(count, 1) / max(sum(n_texts), 1) for count in n_texts]
    lifts = [
        col / (doc_counts[0] + doc_counts[1]) / prior
        for col, prior in zip(doc_counts, priors, strict=True)
    ]
    statistic = sum(
        2 * col * zeroifnull(log(lift))
        for col, lift in zip(doc_counts, lifts, strict=True)
    )
    return when(greatest(*lifts) >= min_ratio * least(*lifts), statistic).otherwise(0.0)


def _fit_platt_scaling(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit a logistic curve to a ``(margin, label, count)`` histogram and return its slope and intercept."""
    if not histogram:
        return 0.0, -np.inf
    margins, labels, counts = np.array(sorted(histogram), np.float64).T
    n_toxic = counts @ labels
    n_ordinary = counts @ (1 - labels)
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features, coefs = np.stack([margins, np.ones_like(margins)]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, candidate @ features) - targets * (candidate @ features)
        )

    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -coefs @ features))
        hessian = (features * counts * probabilities * (1 - probabilities)) @ features.T
        step = np.linalg.pinv(hessian) @ features @ (counts * (probabilities - targets))
        coefs = min((coefs - step / 2**halvings for halvings in range(20)), key=loss)
    return float(coefs[0]), float(coefs[1])
