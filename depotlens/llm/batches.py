"""Executor-side helpers for Arrow text batches: size-bounded slicing, word tokenization and hashing."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate amount of text a task processes at a time. Longer texts are never split.
SLICE_BYTES = 1024**2
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Regex character classes that define which bytes belong to a word.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges that each total less than ``target_size``, excluding their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``SLICE_BYTES`` each."""
    return (
        slice(*bounds)
        for bounds in split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    )


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a non-null text column one slice at a time. It must return one result per text.

    Spark holds several off-heap copies of each Arrow batch, so this limits the batch size to a few slices
    unless it is already set in the session config.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in text_slices(batch):
                yield func(batch[row_slice])

    return map_slices(texts)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - bits)).astype(np.int64)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``0 .. length - 1`` of each segment."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, with 0 for empty segments. The last offset is ``len(values)``."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    return sums


@dataclass
class Words:
    """Flattened, dictionary-encoded words of a text batch. Text ``i`` maps to ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: list[bytes]
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, char_class: bytes, *, lower: bool = True
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes in ``char_class``, lowercasing ASCII first if ``lower`` is set."""
        data, text_offsets = get_binary_buffers(
            pc.ascii_lower(texts) if lower else texts
        )
        is_word_byte = np.isin(
            np.arange(256), list(b"".join(re.findall(char_class, bytes(range(256)))))
        )[data]
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[text_offsets] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        word_data = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_data)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        return cls(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(),
            words.indices.to_numpy(),
            offsets,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_index(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return segment_positions(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.position

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_values(self.vocabulary)[self.ids]

    def spelling(
        self, prefix: bytes = b"", suffix: bytes = b""
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add a prefix and suffix to each vocabulary word and return the flattened code points and word lengths."""
        padded_words = [prefix + word + suffix for word in self.vocabulary]
        lengths = pc.utf8_length(pa.array(padded_words, pa.string())).to_numpy()
        return (
            np.frombuffer(
                b"".join(padded_words).decode().encode("utf-32-le"), "<u4"
            ).astype(np.uint64),
            lengths,
        )

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams are truncated at the end of their text."""
        ngram_hashes = self.hashes
        for offset in range(1, ngram_size):
            ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + np.roll(
                self.hashes, -offset
            ) * (self.remaining > offset)
        return ngram_hashes
