"""A supervised quality classifier on subword embeddings (Joulin et al., EACL 2017; Bojanowski et al., TACL 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document's vector is the
mean of its feature embeddings, and a softmax layer converts it to class probabilities.
Each epoch runs stochastic gradient descent on shards of the examples in parallel. The shard models are averaged on
the executors by bucket range, so the driver collects a single model regardless of the number of shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from depotlens.llm.batches import (
    GOLDEN_RATIO_64,
    NOT_SPACE,
    Words,
    segment_positions,
    hash_values,
    map_texts,
    segment_sums,
    text_slices,
    hash_to_bucket,
)
from depotlens.llm.columns import text_or_empty
from depotlens.llm.examples import build_labelled_examples
from depotlens.operators.frames import materialize

# The model is broadcast and collected to the driver, so its size is capped.
MAX_MODEL_BYTES = 256 * 1024**2
_RANGES_SCHEMA = "range long, shard long, weights binary"


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters for feature extraction, model size and training.

    Training uses at most ``max_examples`` labelled documents, untruncated, in shards of about ``shard_examples``.
    A small shard repeats its examples until it has taken at least ``min_steps`` steps in the epoch.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    shortest_gram: int = 2
    longest_gram: int = 4
    max_examples: int = 12_000
    shard_examples: int = 2_000
    epochs: int = 3
    min_steps: int = 2_000
    learning_rate: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if 4 * self.dimensions * 2**self.bucket_bits > MAX_MODEL_BYTES:
            raise ValueError(
                f"the embedding table would exceed {MAX_MODEL_BYTES} bytes"
            )


@dataclass(frozen=True)
class SubwordModel:
    """A trained model. ``embeddings`` has one row per hash bucket, and ``output`` one column per label (0 and 1)."""

    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Train on ``(doc_id, text)`` rows and 0/1 labels. With no training examples, the model scores every text 0.5.

    Duplicate examples count once. Shard assignment and example order are derived from the texts, so the model does
    not depend on partitioning or task retries.
    """
    examples = materialize(
        build_labelled_examples(docs, labels, label_col, settings.max_examples)
        .drop("doc_id")
        .distinct()
    )
    n_shards = math.ceil(examples.count() / settings.shard_examples)
    # Embeddings are initialized to zero, so features not seen in training carry no signal.
    output = (
        np.random.default_rng(settings.seed)
        .normal(size=(settings.dimensions, 2))
        .astype(np.float32)
    )
    weights = np.vstack(
        [np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32), output.T]
    )
    for epoch in range(settings.epochs if n_shards else 0):
        weights_bc = docs.sparkSession.sparkContext.broadcast(weights)
        shards = examples.groupBy(pmod(xxhash64("text"), lit(n_shards)).alias("shard"))
        shard_weights = shards.applyInArrow(
            _make_shard_trainer(settings, weights_bc, epoch, n_shards), _RANGES_SCHEMA
        )
        ranges = (
            shard_weights.groupBy("range")
            .applyInArrow(_average_weights, _RANGES_SCHEMA)
            .toArrow()
            .sort_by("range")["weights"]
        )
        weights = np.concatenate(list(map(_unpack_weights, ranges))).reshape(
            weights.shape
        )
        weights_bc.destroy()
    return SubwordModel(settings, weights[:-2], weights[-2:].T)


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows with ``text``, replacing any column of that name.

    Every row, including duplicates, is scored on its full text. A text that is null or has no words scores 0.5.
    """
    # Mean pooling and the output layer are both linear, so average each bucket's log-odds for label 1 instead.
    settings = model.settings
    log_odds_bc = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    )

    def predict_proba(texts: pa.Array) -> pa.Array:
        log_odds = Features(texts, settings).means(log_odds_bc.value)
        return pa.array(_softmax(np.stack([np.zeros_like(log_odds), log_odds]))[1])

    return docs.withColumn(
        "score", map_texts(text_or_empty("text"), predict_proba, "double")
    )


class Features:
    """Hashed features for a batch of texts. Word and character n-gram buckets are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings) -> None:
        self._words = words = Words.split(texts, NOT_SPACE, lower=False)
        code_points, lengths = words.spelling(b"<", b">")
        positions = segment_positions(lengths)
        remaining_chars = np.repeat(lengths, lengths) - positions
        hashes = [np.repeat(hash_values(words.vocabulary), lengths)]
        is_valid = [positions == 0]
        ngrams = np.ones_like(code_points)
        for size in range(1, settings.longest_gram + 1):
            ngrams = ngrams * GOLDEN_RATIO_64 + np.roll(code_points, 1 - size)
            if size >= settings.shortest_gram:
                hashes.append(ngrams)
                is_valid.append(remaining_chars >= size)
        is_valid = np.column_stack(is_valid)
        self._of_words = hash_to_bucket(
            np.column_stack(hashes)[is_valid], settings.bucket_bits
        )
        self._sizes = segment_sums(
            is_valid.sum(axis=1), np.append(0, np.cumsum(lengths))
        )
        self._starts = np.append(0, np.cumsum(self._sizes))
        # All repeated-word bigrams share one bucket, so the repetition signal generalizes to unseen words.
        is_repeat = (words.ids == np.roll(words.ids, -1)) & (words.remaining > 1)
        self._of_pairs = hash_to_bucket(
            words.run_hashes(2) * ~is_repeat, settings.bucket_bits
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features, or 0 for a text with no features."""
        ids = self._words.ids
        offsets = self._words.offsets
        word_sums = segment_sums(
            bucket_values[self._of_words].astype(np.float64), self._starts
        )
        totals = segment_sums(word_sums[ids] + bucket_values[self._of_pairs], offsets)
        return totals / np.maximum(segment_sums(self._sizes[ids] + 1, offsets), 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        for start, stop in pairwise(self._words.offsets):
            ids = self._words.ids[start:stop]
            word_buckets = self._of_words[
                np.repeat(self._starts[ids], self._sizes[ids])
                + segment_positions(self._sizes[ids])
            ]
            buckets, counts = np.unique(
                np.append(word_buckets, self._of_pairs[start:stop]).astype(np.int32),
                return_counts=True,
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _make_shard_trainer(
    settings: SubwordSettings, weights_bc: Broadcast, epoch: int, n_ranges: int
):
    def train_shard(key: tuple, examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
        weights = _run_sgd_epoch(weights_bc.value.copy(), examples, settings, epoch)
        ranges = [part.tobytes() for part in np.array_split(weights, n_ranges)]
        return pa.table(
            {
                "range": np.arange(n_ranges),
                "shard": [key[0].as_py()] * n_ranges,
                "weights": ranges,
            }
        )

    return train_shard


def _average_weights(by_shard: pa.Table) -> pa.Table:
    """Average one weight range across shards. With as many ranges as shards, the input is the size of one model."""
    by_shard = by_shard.sort_by("shard")
    mean = sum(map(_unpack_weights, by_shard["weights"])) / len(by_shard)
    return by_shard.slice(0, 1).set_column(2, "weights", [[mean.tobytes()]])


def _unpack_weights(weights: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(weights.as_buffer(), np.float32)


def _run_sgd_epoch(
    weights: np.ndarray, examples: pa.Table, settings: SubwordSettings, epoch: int
) -> np.ndarray:
    """Run one epoch of per-example SGD on the cross-entropy loss. The learning rate decays linearly to 0 over training.

    ``weights`` holds the embeddings, followed by an output vector for each of the two labels.
    """
    embeddings, output = weights[:-2], weights[-2:]
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_pylist()
    bags = [
        bag
        for batch in text_slices(texts)
        for bag in Features(texts[batch], settings).bags()
    ]
    shuffle_indices = partial(
        np.random.default_rng([settings.seed, epoch]).permutation, len(bags)
    )
    order = np.concatenate(
        [shuffle_indices() for _ in range(math.ceil(settings.min_steps / len(bags)))]
    )
    for step, example_idx in enumerate(order):
        learning_rate = settings.learning_rate * (
            1 - (epoch + step / len(order)) / settings.epochs
        )
        buckets, frequencies = bags[example_idx]
        feature_embeddings = embeddings.take(buckets, axis=0)
        doc_vector = frequencies @ feature_embeddings
        error = _softmax(output @ doc_vector)
        error[labels[example_idx]] -= 1
        embeddings[buckets] = feature_embeddings - np.outer(
            frequencies, learning_rate * error @ output
        )
        output -= learning_rate * np.outer(error, doc_vector)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
