"""MinHash signatures of shingle sets, and a sequential Bayesian test for pruning candidate pairs.

The test is the pruning step of BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from depotlens.llm.batches import NOT_SPACE, Words, hash_to_bucket

SKETCH_TYPE = "struct<n_shingles: long, digest: string, signature: binary>"
# A signature stores one byte per minimum, so two different minima collide with this probability.
COLLISION_PROBABILITY = 1 / 256
SHINGLES_PER_STEP = 256
PARITY_BITS = 12


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace, with A to Z
    lowercased. A shorter text is a single shingle. Two texts are near duplicates if the Jaccard similarity of their
    shingle sets is at least ``similarity_pct`` percent.

    Signatures have ``bands * band_rows`` values, and texts that match on an entire band are candidates. With the
    defaults, banding misses a pair exactly at the threshold about five times in a million. Candidates are compared
    ``batch_values`` values at a time, and pruned as soon as the posterior probability that they meet the
    threshold falls below ``miss_probability`` divided by the number of batches.
    """

    shingle_words: int = 5
    similarity_pct: int = 80
    bands: int = 40
    band_rows: int = 6
    batch_values: int = 24
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.batch_values) < 1:
            raise ValueError("shingles, bands and batches must not be empty")
        if not (0 < self.similarity_pct <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "similarity_pct must lie in (0, 100] and miss_probability in (0, 1)"
            )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @cached_property
    def pruning_bounds(self) -> list[tuple[slice, int]]:
        """The signature slice of each batch, with the minimum cumulative matches a pair needs to avoid pruning."""
        batches = list(
            pairwise([*range(0, self.n_values, self.batch_values), self.n_values])
        )
        cutoff = self.miss_probability / len(batches)
        return [
            (slice(start, stop), int((self.posterior(stop)[:-1] < cutoff).sum()))
            for start, stop in batches
        ]

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return the probability of meeting the threshold, given 0 to ``n_compared`` matches and a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * COLLISION_PROBABILITY
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            n_compared - matches
        ) * np.log1p(-match_prob)
        weight = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return weight[:, 100 * similarity >= self.similarity_pct].sum(
            axis=1
        ) / weight.sum(axis=1)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signature of each text's shingle set. An empty set has only a size."""
        factors, shifts = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(2, self.n_values), dtype=np.uint32
            )
            | 1
        )
        sketches = [
            (
                (
                    len(shingles),
                    xxhash.xxh3_128_hexdigest(shingles),
                    _compute_signature(shingles, factors, shifts),
                )
                if len(shingles)
                else (0, None, None)
            )
            for shingles in self._sets(texts)
        ]
        fields = {
            "n_shingles": pa.int64(),
            "digest": pa.string(),
            "signature": pa.binary(),
        }
        return pa.array(sketches, pa.struct(fields))

    def listing(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self._sets(texts)],
            pa.list_(pa.int64()),
        )

    def parities(self, texts: pa.Array) -> pa.Array:
        """Return a bitmap per text with the parity of its shingle count in each of 4,096 hash buckets.

        Their Hamming distance is a lower bound on that of the sets (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
        """
        counts = (
            np.bincount(hash_to_bucket(s, PARITY_BITS), minlength=2**PARITY_BITS)
            for s in self._sets(texts)
        )
        return pa.array(
            [np.packbits(count % 2).tobytes() for count in counts], pa.binary()
        )

    def reaches(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.similarity_pct * (total_size - overlap)

    def surviving(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass Bayesian pruning, with their counts of matching signature values."""
        matches = np.zeros(len(pairs), np.int32)
        for batch, min_matches in self.pruning_bounds:
            values = signatures[:, batch]
            matches += (values[pairs[:, 0]] == values[pairs[:, 1]]).sum(
                axis=1, dtype=np.int32
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs, matches

    def shared_bands(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return a mask, by pair and band, of the bands in which all signature values match."""
        is_equal = signatures[pairs[:, 0]] == signatures[pairs[:, 1]]
        return is_equal.reshape(-1, self.bands, self.band_rows).all(axis=2)

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> Iterator[bool]:
        """Yield whether each pair of texts meets the threshold, comparing exact shingles rather than hashes."""

        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[start:]
                        for start in range(min(self.shingle_words, len(words)))
                    )
                )
            )

        for pair in zip(left_texts, right_texts, strict=True):
            left, right = (get_shingles(text.as_buffer().to_pybytes()) for text in pair)
            overlap = len(left & right)
            yield overlap > 0 and self.reaches(overlap, len(left) + len(right))

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Words.split(texts, NOT_SPACE)
        ngram_hashes = words.run_hashes(self.shingle_words)
        for start, stop in pairwise(words.offsets.tolist()):
            shingles = np.sort(
                ngram_hashes[start:stop][
                    : max(stop - start - self.shingle_words, 0) + 1
                ]
            )
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _compute_signature(
    shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray
) -> bytes:
    shingles = hash_to_bucket(shingles, 32).astype(np.uint32)
    min_hashes = np.full(len(factors), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), SHINGLES_PER_STEP):
        permuted = shingles[start : start + SHINGLES_PER_STEP, None] * factors
        permuted += shifts
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    # The low byte of a minimum depends only on the low byte of its shingle, so hash all four bytes down to one.
    return hash_to_bucket(min_hashes, 8).astype(np.uint8).tobytes()
