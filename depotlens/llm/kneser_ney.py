"""Interpolated Kneser-Ney bigram models for two classes, with a shared backoff distribution.

For class ``c`` and discount ``D``::

    P_c(w | h) = (count_c(h, w) - D)+ / count_c(h)  +  backoff_c(h) * P_c(w)
    P_c(w)     = (contexts_c(w) - D)+ / contexts_c  +  backoff_c * P_shared(w)

``contexts_c(w)`` is the continuation count: the number of distinct tokens that precede ``w``, each split between the
classes in proportion to their counts. ``backoff`` is the remaining probability mass, so every distribution sums to 1.
N-grams that do not discriminate between the classes are pruned (Siivola, Hirsimaki and Virpioja, 2007). The discounted
and pruned mass of both classes forms ``P_shared``, so a rare n-gram is about equally likely under either class and adds
no noise to the likelihood ratio.

Tokens are subwords, so inflected forms share a stem and scripts without spaces are also segmented.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depotlens.llm.batches import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    Words,
    segment_positions,
    segment_sums,
    hash_to_bucket,
)

PIECE_LENGTH = 4
# Tokens are hashed to this many bits, which bounds the size of every per-token table.
TOKEN_BITS = 20
N_TOKENS = 2**TOKEN_BITS
# The context of a text's first token.
START_TOKEN = 0


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bigram, encoded as ``context * N_TOKENS + token``, and the texts' boundary offsets."""
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC, lower=False)
    code_points, lengths = words.spelling()
    positions = segment_positions(lengths)
    # A word's first subword uses separate hash weights to distinguish it from the same letters later in a word.
    powers = np.cumprod(np.full(2 * PIECE_LENGTH, GOLDEN_RATIO_64))
    weights = powers[
        positions % PIECE_LENGTH + PIECE_LENGTH * (positions < PIECE_LENGTH)
    ]
    subwords = segment_sums(
        code_points * weights,
        np.append(np.flatnonzero(positions % PIECE_LENGTH == 0), len(positions)),
    )
    subwords = hash_to_bucket(subwords, TOKEN_BITS)
    subword_counts = -(-lengths // PIECE_LENGTH)
    tokens_by_word = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(subword_counts)), subwords
    ).take(words.ids)
    tokens = tokens_by_word.values.to_numpy()
    offsets = tokens_by_word.offsets.to_numpy()[words.offsets]
    contexts = np.append(START_TOKEN, tokens)
    contexts[offsets] = START_TOKEN
    return contexts[:-1] * N_TOKENS + tokens, offsets


def discounted_probabilities(
    pairs: np.ndarray, pair_uses: np.ndarray, context_uses: np.ndarray, discount: float
) -> np.ndarray:
    """Return ``(count_c(h, w) - D)+ / count_c(h)`` for each bigram."""
    return np.maximum(pair_uses - discount, 0) / np.maximum(
        context_uses[:, pairs >> TOKEN_BITS], 1
    )


@dataclass(frozen=True)
class ClassModels:
    """Bigram models with one row per class in each table. ``pairs`` lists the sorted bigrams stored in the model.

    The backoff weights in ``rest`` also reserve mass for bigrams stored elsewhere; ``gains`` gives their contribution.
    """

    unigram: np.ndarray
    rest: np.ndarray
    pairs: np.ndarray
    pair_shares: np.ndarray

    @classmethod
    def from_counts(
        cls,
        continuations: np.ndarray,
        telling: np.ndarray,
        context_uses: np.ndarray,
        kept_uses: np.ndarray,
        pairs: np.ndarray,
        pair_uses: np.ndarray,
        discount: float,
    ) -> "ClassModels":
        """Build smoothed models from the per-class counts of all tokens and of the bigrams retained after pruning.

        ``telling`` marks the discriminative tokens, which keep their class-specific counts. ``kept_uses`` holds each
        context's discounted count over all retained bigrams, whether or not they are in ``pairs``.
        """
        class_mass = np.maximum(continuations - discount, 0) * telling
        # Spread one pseudocount uniformly to reserve probability mass for unseen tokens.
        shared_mass = (continuations - class_mass).sum(axis=0) + 1 / N_TOKENS
        class_mass /= np.maximum(continuations.sum(axis=1, keepdims=True), 1)
        unigram = (
            class_mass
            + (1 - class_mass.sum(axis=1, keepdims=True))
            * shared_mass
            / shared_mass.sum()
        )

        order = np.argsort(pairs)
        discounted_probs = discounted_probabilities(
            pairs[order], pair_uses[:, order], context_uses, discount
        )
        backoff_weights = 1 - kept_uses / np.maximum(context_uses, 1)
        return cls(
            unigram.astype(np.float32),
            backoff_weights.astype(np.float32),
            pairs[order],
            discounted_probs.astype(np.float32),
        )

    def probabilities(self, pairs: np.ndarray) -> np.ndarray:
        """Return ``P_c(w | h)`` for each bigram."""
        backoff_weights = self.rest.take(pairs >> TOKEN_BITS, axis=1)
        probs = backoff_weights * self.unigram.take(pairs & (N_TOKENS - 1), axis=1)
        if not len(self.pairs):
            return probs
        candidate_indices = np.flatnonzero(backoff_weights.min(axis=0) < 1)
        model_indices = (
            np.searchsorted(self.pairs, pairs[candidate_indices], side="right") - 1
        )
        is_stored = self.pairs[model_indices] == pairs[candidate_indices]
        probs[:, candidate_indices[is_stored]] += self.pair_shares[
            :, model_indices[is_stored]
        ]
        return probs

    def gains(self, pairs: np.ndarray, discounted_probs: np.ndarray) -> np.ndarray:
        """Return the log-probability gain from adding ``discounted_probs`` for bigrams not in ``self.pairs``."""
        return np.log1p(discounted_probs / self.probabilities(pairs))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-probability per token under each class, or NaN if it has no tokens."""
        pairs, offsets = extract_bigrams(texts)
        totals = [
            segment_sums(np.log(probs).astype(np.float64), offsets)
            for probs in self.probabilities(pairs)
        ]
        return np.stack(totals) / np.where(np.diff(offsets), np.diff(offsets), np.nan)
