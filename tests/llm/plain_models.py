"""Per-feature and per-token reference implementations of both classifiers, used to validate the vectorized code."""

import math
import re
from collections import Counter, defaultdict
from functools import reduce
from itertools import pairwise, zip_longest

import numpy as np
from xxhash import xxh3_64_intdigest

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_bucket(value: int, bits: int) -> int:
    return value * HASH_MULTIPLIER % 2**64 >> 64 - bits


def feature_shares(text: str | None, settings) -> dict[int, float]:
    """Return the relative frequency of each hash bucket over words, character n-grams and word bigrams."""
    words, hashes = (text or "").encode().split(), []
    for word, next_word in zip_longest(words, words[1:]):
        word_hash, padded_word = xxh3_64_intdigest(word), f"<{word.decode()}>"
        bigram_hash = word_hash * HASH_MULTIPLIER + (
            xxh3_64_intdigest(next_word) if next_word else 0
        )
        hashes += [word_hash, 0 if word == next_word else bigram_hash]
        for size in range(settings.shortest_gram, settings.longest_gram + 1):
            ngrams = [
                padded_word[i : i + size] for i in range(len(padded_word) - size + 1)
            ]
            hashes += [
                reduce(lambda acc, char: acc * HASH_MULTIPLIER + ord(char), ngram, 1)
                for ngram in ngrams
            ]
    counts = Counter(hash_bucket(value, settings.bucket_bits) for value in hashes)
    return {bucket: count / len(hashes) for bucket, count in counts.items()}


def train_reference_subword_model(
    shards: list[list[tuple[str, int]]], settings
) -> tuple[np.ndarray, np.ndarray]:
    """Train with per-epoch parameter averaging across shards and return the embeddings and output weights."""
    output_weights = np.random.default_rng(settings.seed).normal(
        size=(settings.dimensions, 2)
    )
    model = np.zeros((2**settings.bucket_bits, settings.dimensions)), output_weights
    for epoch in range(settings.epochs):
        shard_models = [
            _train_epoch(*map(np.copy, model), sorted(examples), epoch, settings)
            for examples in shards
        ]
        model = tuple(
            np.mean(layers, axis=0) for layers in zip(*shard_models, strict=True)
        )
    return model


def _train_epoch(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    examples: list,
    epoch: int,
    settings,
) -> tuple:
    rng = np.random.default_rng([settings.seed, epoch])
    shuffled = []
    while len(shuffled) < settings.min_steps:
        shuffled += [examples[i] for i in rng.permutation(len(examples))]
    for step, (text, label) in enumerate(shuffled):
        learning_rate = settings.learning_rate * (
            1 - (epoch + step / len(shuffled)) / settings.epochs
        )
        features = feature_shares(text, settings)
        mean_embedding = sum(
            (weight * embeddings[bucket] for bucket, weight in features.items()),
            np.zeros(settings.dimensions),
        )
        exp_logits = np.exp(mean_embedding @ output_weights)
        logit_gradient = exp_logits / exp_logits.sum() - [label == 0, label == 1]
        for bucket, weight in features.items():
            embeddings[bucket] -= (
                learning_rate * weight * (output_weights @ logit_gradient)
            )
        output_weights -= learning_rate * np.outer(mean_embedding, logit_gradient)
    return embeddings, output_weights


def token_pairs(text: str) -> list[tuple[int, int]]:
    """Return bigrams of hashed word pieces of up to four characters, using 0 as the start token."""
    tokens = [0]
    for word in re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower()):
        for offset in range(0, len(word), 4):
            powers = enumerate(word[offset : offset + 4], 1 if offset else 5)
            tokens.append(
                hash_bucket(
                    sum(ord(char) * HASH_MULTIPLIER**power for power, char in powers),
                    20,
                )
            )
    return list(pairwise(tokens))


class KneserNeyPair:
    """Reference Kneser-Ney bigram models, one per class. Counts are stored as [non-toxic, toxic] pairs."""

    def __init__(self, texts: list[str], labels: list[int], settings):
        self.uses, doc_freqs, self.contexts, continuations = (
            defaultdict(lambda: np.zeros(2)) for _ in range(4)
        )
        for text, label in zip(texts, labels, strict=True):
            bigrams = token_pairs(text)
            for bigram in bigrams:
                self.uses[bigram][label] += 1
            for ngram in {*bigrams, *(token for _, token in bigrams)}:
                doc_freqs[ngram][label] += 1
        for (context, token), bigram_counts in self.uses.items():
            self.contexts[context] += bigram_counts
            continuations[token] += bigram_counts / bigram_counts.sum()

        def prune_and_discount(ngram_counts: dict, min_g_statistic: float) -> dict:
            def is_discriminative(doc_freq: np.ndarray) -> bool:
                lifts = doc_freq / doc_freq.sum() / (np.bincount(labels) / len(labels))
                g_statistic = sum(
                    2 * n * math.log(lift)
                    for n, lift in zip(doc_freq, lifts, strict=True)
                    if n
                )
                return (
                    max(lifts) >= settings.min_ratio * min(lifts)
                    and g_statistic >= min_g_statistic
                )

            return {
                key: (counts - settings.discount).clip(0)
                for key, counts in ngram_counts.items()
                if is_discriminative(doc_freqs[key])
            }

        self.kept_pairs = prune_and_discount(self.uses, settings.pair_evidence)
        self.kept_tokens = prune_and_discount(continuations, settings.token_evidence)
        self.n_continuations = sum(continuations.values())
        self.given_up = {
            token: sum(counts - self.kept_tokens.get(token, 0))
            for token, counts in continuations.items()
        }
        self.backoff = (1 - sum(self.kept_tokens.values()) / self.n_continuations) / (
            sum(self.given_up.values()) + 1
        )

    def probabilities(self, context: int, token: int) -> np.ndarray:
        backoff_prob = self.backoff * (self.given_up.get(token, 0) + 2**-20)
        unigram_prob = (
            self.kept_tokens.get(token, 0) / self.n_continuations + backoff_prob
        )
        total = self.contexts[context].clip(1)
        backoff_weight = (
            1
            - sum(
                counts
                for (prev_token, _), counts in self.kept_pairs.items()
                if prev_token == context
            )
            / total
        )
        return (
            self.kept_pairs.get((context, token), 0) / total
            + backoff_weight * unigram_prob
        )

    def margin(self, text: str) -> float:
        non_toxic, toxic = np.log(
            [self.probabilities(*bigram) for bigram in token_pairs(text)]
        ).mean(axis=0)
        return toxic - non_toxic
