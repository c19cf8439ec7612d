"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Both sides hash their n-grams of ``gram_words`` words and keep the minimum hash in each sliding window. A window
covers ``window_words`` words, so texts that share that many consecutive words select the same fingerprint at the same
offset in the shared passage. Fingerprints are joined, and each candidate is verified by extending it over the actual
words on both sides, so no shared window is missed and hash collisions cause no false positives.

Matching never shuffles full texts. Each fingerprint carries only the context words needed for extension, and a
size-bounded Bloom filter of the benchmark fingerprints prunes those that cannot match before the join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    zeroifnull,
    zip_with,
)

from depotlens.llm.batches import ALPHANUMERIC, Words, segment_positions, map_texts
from depotlens.llm.bloom import BloomFilter, bloom_might_contain
from depotlens.llm.columns import (
    restore_columns,
    evaluate_once,
    stash_columns,
    text_or_empty,
)
from depotlens.operators.frames import materialize
from depotlens.operators.joins import join_lookup

FILTER_BITS_PER_FINGERPRINT = 128

_FINGERPRINTS_TYPE = (
    "struct<n_words: long, marks: array<struct<"
    "fingerprint: long, position: long, width: long, before: string, gram: string, after: string>>>"
)


@dataclass(frozen=True)
class Winnowing:
    """Winnowing settings that detect every shared sequence of ``window_words`` words. Shorter items must match in full.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
    """

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("gram_words must lie between 1 and window_words")

    @property
    def reach(self) -> int:
        """The maximum number of words in a window on either side of its fingerprint."""
        return self.window_words - self.gram_words

    def select(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint positions and hashes: the minimum hash of each window, taking the rightmost on ties."""
        hashes = words.run_hashes(self.gram_words)
        min_hashes = hashes
        min_offsets = np.zeros(len(hashes), np.int64)
        for step in range(1, self.reach + 1):
            shifted = np.roll(hashes, -step)
            min_offsets = np.maximum(min_offsets, (shifted <= min_hashes) * step)
            min_hashes = np.minimum(min_hashes, shifted)
        window_starts = np.flatnonzero(words.remaining >= self.window_words)
        positions = window_starts + min_offsets[window_starts]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        return positions, hashes[positions]


@dataclass(frozen=True)
class Overlap:
    """Matches between a corpus and a benchmark. Equal texts share a ``text_key``, so ids may be null or duplicated."""

    documents: DataFrame
    matches: DataFrame

    def spans(self) -> DataFrame:
        """Return ``(doc_id, item_id, start, stop)``: the maximal zero-based word ranges an item's windows cover."""
        spans = self.matches.select(
            "text_key", "item_id", inline(_merge_ranges(col("ranges")))
        )
        return self.documents.join(spans, "text_key").select(
            "doc_id", "item_id", "start", "stop"
        )

    def report(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_words``, ``n_hit`` (number of words in shared windows), sorted
        ``item_ids`` and ``contaminated`` flag. Null or empty text has no words and is not contaminated.
        """
        item_ids = sort_array(collect_list(struct("item_id")))["item_id"]
        ranges = _merge_ranges(flatten(collect_set("ranges")))
        n_hit = aggregate(
            ranges,
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        )
        text_stats = materialize(
            self.matches.groupBy("text_key").agg(
                n_hit.alias("n_hit"), item_ids.alias("item_ids")
            )
        )
        return join_lookup(self.documents, text_stats, "text_key", "left").select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )


def find_overlap(
    docs: DataFrame, items: DataFrame, method: Winnowing = Winnowing()
) -> Overlap:
    """Match ``(doc_id, text)`` documents against ``(item_id, text)`` benchmark items.

    Items without words never match. Items with the same id, including a null id, are treated as one item.
    Texts are never truncated and other columns are ignored. If the benchmark is empty, no document is contaminated.
    """
    item_fingerprints = map_texts(
        text_or_empty("text"), partial(_fingerprint_items, method), _FINGERPRINTS_TYPE
    )
    index = materialize(
        items.select("item_id", item_fingerprints.alias("item"))
        .select(
            "item_id",
            least("item.n_words", lit(method.window_words)).alias("needed"),
            inline("item.marks"),
        )
        .drop("position", "width")
        .withColumnsRenamed(
            {"before": "item_before", "gram": "item_gram", "after": "item_after"}
        )
        .distinct()
    )
    (lengths,) = index.agg(collect_set("needed")).first()
    short_lengths = sorted(set(lengths) - {method.window_words})
    bloom = BloomFilter.of(index.select("fingerprint"), FILTER_BITS_PER_FINGERPRINT)

    doc_fingerprints = map_texts(
        text_or_empty("text"),
        partial(_fingerprint_documents, method, short_lengths, bloom),
        _FINGERPRINTS_TYPE,
    )
    scanned_df = docs.select(
        "doc_id", _text_key().alias("text_key"), doc_fingerprints.alias("found")
    )
    scanned_df = materialize(scanned_df.select("doc_id", "text_key", "found.*"))
    # Deduplicate texts before the join. Adaptive query execution handles skew from fingerprints common to many texts.
    probes = (
        scanned_df.filter(size("marks") > 0)
        .dropDuplicates(["text_key"])
        .select("text_key", inline("marks"))
    )
    start = col("position") - _count_matching_words("before", "item_before")
    stop = col("position") + col("width") + _count_matching_words("after", "item_after")
    matches = (
        probes.join(index, "fingerprint")
        .filter((col("gram") == col("item_gram")) & (stop - start >= col("needed")))
        .groupBy("text_key", "item_id")
        .agg(
            collect_set(struct(start.alias("start"), stop.alias("stop"))).alias(
                "ranges"
            )
        )
    )
    return Overlap(scanned_df.drop("marks"), matches)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, method: Winnowing = Winnowing()
) -> DataFrame:
    """Drop rows whose text shares a window with any benchmark item, preserving all columns.

    Only rows flagged by a Bloom filter of the contaminated texts are shuffled for an exact check.
    """
    overlap = find_overlap(docs, items, method)
    contaminated_keys = materialize(overlap.matches.select("text_key").distinct())
    keyed_df = stash_columns(docs, text_key=_text_key())
    is_candidate = bloom_might_contain(contaminated_keys, "text_key")
    false_positives = join_lookup(
        keyed_df.filter(is_candidate),
        contaminated_keys,
        "text_key",
        "left_anti",
        census=overlap.documents,
    )
    return restore_columns(keyed_df.filter(~is_candidate)).union(
        restore_columns(false_positives)
    )


def _text_key() -> Column:
    return sha2(text_or_empty("text"), 256)


def _count_matching_words(doc_col: str, item_col: str) -> Column:
    """Return the common prefix length, in words, of two contexts that both run outward from the fingerprint."""
    is_match = zip_with(
        split(doc_col, " "),
        split(item_col, " "),
        lambda a, b: a.eqNullSafe(b) & (a != ""),
    )
    return array_position(array_append(is_match, False), False) - 1


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Starts and stops sort separately; a start past the prior stop is a gap."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
        )
        new_stops = F.filter(
            stops, lambda stop, i: (i == size(stops) - 1) | (stop < get(starts, i + 1))
        )
        return zip_with(
            new_starts,
            new_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    starts = sort_array(ranges["start"])
    stops = sort_array(ranges["stop"])
    return evaluate_once(
        struct(starts.alias("starts"), stops.alias("stops")), merge_sorted_bounds
    )


def _fingerprint_items(method: Winnowing, texts: pa.Array) -> pa.StructArray:
    words = Words.split(texts, ALPHANUMERIC)
    groups = [(*method.select(words), method.gram_words)]
    for length in set(words.counts.tolist()).intersection(
        range(1, method.window_words)
    ):
        starts = words.offsets[:-1][words.counts == length]
        groups.append((starts, words.run_hashes(length)[starts], length))
    return _build_fingerprint_array(words, groups, method.reach)


def _fingerprint_documents(
    method: Winnowing, short_lengths: list[int], bloom: BloomFilter, texts: pa.Array
) -> pa.StructArray:
    words = Words.split(texts, ALPHANUMERIC)
    positions, hashes = method.select(words)
    is_candidate = bloom.may_hold(hashes)
    groups = [(positions[is_candidate], hashes[is_candidate], method.gram_words)]
    # A short item is a window with a single n-gram, so every n-gram of that length is a fingerprint.
    for length in short_lengths:
        hashes = words.run_hashes(length)
        positions = np.flatnonzero((words.remaining >= length) & bloom.may_hold(hashes))
        groups.append((positions, hashes[positions], length))
    return _build_fingerprint_array(words, groups, method.reach)


def _build_fingerprint_array(
    words: Words, groups: list[tuple[np.ndarray, np.ndarray, int]], context_size: int
) -> pa.StructArray:
    """Build each text's word count and fingerprint list from ``(positions, hashes, n-gram width)`` groups."""
    parts = [
        (positions, hashes.view(np.int64), np.full(len(positions), width))
        for positions, hashes, width in groups
    ]
    table = np.hstack([np.stack(part) for part in parts])
    positions, fingerprints, widths = table[:, np.argsort(table[0], kind="stable")]
    vocabulary = pa.array(words.vocabulary, pa.string())

    def join_words(starts: np.ndarray, lengths: np.ndarray, direction: int) -> pa.Array:
        ids = words.ids[
            np.repeat(starts, lengths) + direction * segment_positions(lengths)
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(lengths)), vocabulary.take(ids)
            ),
            " ",
        )

    fields = {
        "fingerprint": fingerprints,
        "position": words.position[positions],
        "width": widths,
        "before": join_words(
            positions - 1, np.minimum(words.position[positions], context_size), -1
        ),
        "gram": join_words(positions, widths, 1),
        "after": join_words(
            positions + widths,
            np.minimum(words.remaining[positions] - widths, context_size),
            1,
        ),
    }
    by_text = pa.ListArray.from_arrays(
        np.searchsorted(positions, words.offsets),
        pa.record_batch(fields).to_struct_array(),
    )
    return pa.record_batch(
        {"n_words": words.counts, "marks": by_text}
    ).to_struct_array()
