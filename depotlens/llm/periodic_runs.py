"""Detect consecutively repeated word sequences, such as those produced by a looping generator or scraper.

A *run* is a span of words that repeats at some smallest lag (its period), covers at least two periods, and cannot be
extended in either direction. Every word in a run therefore occurs in it at least twice, so a word that is unique in a
segment belongs to no run and splits the segment. Splitting makes more words unique and is repeated until convergence.
This filters out almost all ordinary prose, and only the remaining segments are scanned at each lag. Words are compared
exactly, never by hash, and no shuffle is required.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from depotlens.llm.batches import (
    NOT_SPACE,
    Words,
    segment_positions,
    map_texts,
    split_by_size,
)
from depotlens.llm.columns import restore_columns, stash_columns, text_or_empty

MIN_WORDS = 12
# Number of vectorized splitting rounds per batch. The few segments that have not converged are finished individually.
ROUNDS_IN_STEP = 6
PROBES_PER_STEP = 2**20

_FOUND_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_WORD_END = re.compile(rb"(?<=\S)(?=\s)")


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and the ``collapsed`` text to rows with ``text``, replacing columns of those names.

    Words are split on ASCII whitespace, case-sensitive and indexed from 0. ``runs`` lists the ``start``, ``length``
    and ``period`` of every run of at least ``min_words`` words, sorted by start and then period; runs may overlap or
    be nested. The collapsed text omits every word that falls in a run after its first period, along with the
    preceding whitespace. Null text is treated as empty. Texts are searched in full, with no limit on length or
    period. Duplicate rows each get a result, and empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    stashed_df = stash_columns(docs, text=text_or_empty("text"))
    runs_df = stashed_df.withColumn(
        "found", map_texts(col("text"), partial(_search, min_words), _FOUND_TYPE)
    )
    output_columns = {
        "runs": col("found.runs"),
        "collapsed": coalesce("found.collapsed", "text"),
    }
    return restore_columns(runs_df.withColumns(output_columns), *output_columns)


def find_candidate_segments(
    ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return ``(start, stop)`` for each text's maximal segments with at least ``min_words`` words, none unique."""
    before, after = _find_adjacent_occurrences(ids)
    starts = offsets[:-1]
    stops = offsets[1:]
    converged = []
    for _ in range(ROUNDS_IN_STEP):
        starts, stops = (
            starts[stops - starts >= min_words],
            stops[stops - starts >= min_words],
        )
        segment_ids, positions = _expand_segments(starts, stops)
        is_unique = (before[positions] < starts[segment_ids]) & (
            after[positions] >= stops[segment_ids]
        )
        needs_split = np.bincount(segment_ids[is_unique], minlength=len(starts)) > 0
        converged += zip(
            starts[~needs_split].tolist(), stops[~needs_split].tolist(), strict=True
        )
        starts = np.sort(np.append(starts[needs_split], positions[is_unique] + 1))
        stops = np.sort(np.append(stops[needs_split], positions[is_unique]))
    converged += _split_from_both_ends(
        np.column_stack([starts, stops]).tolist(), before, after, min_words
    )
    return np.array(sorted(converged), np.int64).reshape(-1, 2)


def scan_lags(ids: np.ndarray, segments: np.ndarray, min_words: int) -> np.ndarray:
    """Return the start, length and period of every run in the segments, sorted by start and then period.

    In a run, a full period of consecutive words matches the words one period later. It is therefore enough to probe a
    segment at multiples of each lag and extend the matching probes in both directions.
    """
    segment_ids, positions = _expand_segments(*segments.T)
    block_ids = _build_block_ids(segment_ids * len(ids) + ids[positions])
    sizes = segments[:, 1] - segments[:, 0]
    lags = segment_positions(sizes // 2) + 1
    offsets = np.repeat(np.cumsum(sizes) - sizes, sizes // 2)
    n_probes = (np.repeat(sizes, sizes // 2) - 1) // lags
    run_batches = [np.empty((0, 3), np.int64)]
    for first, last in split_by_size(n_probes, PROBES_PER_STEP):
        lag, offset = (
            np.repeat(values[first:last], n_probes[first:last])
            for values in (lags, offsets)
        )
        probe = offset + lag * segment_positions(n_probes[first:last])
        is_match = block_ids[0][probe] == block_ids[0][probe + lag]
        probe, lag = probe[is_match], lag[is_match]
        backward_length = _backward_match_length(block_ids, probe, lag)
        # A match that extends a full lag backward is already covered by an earlier probe.
        start = (probe - backward_length)[backward_length < lag]
        lag = lag[backward_length < lag]
        length = _forward_match_length(block_ids, start, lag) + lag
        run_batches.append(
            np.column_stack([positions[start], length, lag])[
                length >= np.maximum(2 * lag, min_words)
            ]
        )
    # A run is also found at multiples of its period. Those come later, so deduplicate by keeping the first.
    runs = np.vstack(run_batches)
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(min_words: int, texts: pa.Array) -> pa.StructArray:
    """Return each text's runs and its collapsed text, which is null if there are no runs."""
    words = Words.split(texts, NOT_SPACE, lower=False)
    segments = find_candidate_segments(words.ids, words.offsets, min_words)
    starts, lengths, periods = scan_lags(words.ids, segments, min_words).T
    n_opened, n_closed = (
        np.bincount(starts + offset, minlength=len(words.ids) + 1)
        for offset in (periods, lengths)
    )
    is_kept = np.cumsum(n_opened - n_closed) == 0
    run_offsets = np.searchsorted(starts, words.offsets)
    collapsed = [None] * len(texts)
    for i in np.flatnonzero(np.diff(run_offsets)).tolist():
        keep_mask = is_kept[words.offsets[i] : words.offsets[i + 1]].tolist()
        collapsed[i] = b"".join(
            compress(
                _WORD_END.split(texts[i].as_buffer().to_pybytes()), [*keep_mask, True]
            )
        )
    runs = {
        "start": starts - np.repeat(words.offsets[:-1], np.diff(run_offsets)),
        "length": lengths,
        "period": periods,
    }
    runs_by_text = pa.ListArray.from_arrays(
        run_offsets, pa.record_batch(runs).to_struct_array()
    )
    return pa.StructArray.from_arrays(
        [runs_by_text, pa.array(collapsed, pa.string())], ["runs", "collapsed"]
    )


def _expand_segments(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat arrays with the segment index and batch position of every word in the segments."""
    segment_ids = np.repeat(np.arange(len(starts)), stops - starts)
    return segment_ids, starts[segment_ids] + segment_positions(stops - starts)


def _find_adjacent_occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of each word's previous and next occurrence, defaulting to -1 and ``len(ids)``."""
    words, positions = np.divmod(
        np.sort(ids.astype(np.int64) * len(ids) + np.arange(len(ids))), max(len(ids), 1)
    )
    is_repeat = words[1:] == words[:-1]
    prev_positions = positions[:-1][is_repeat]
    next_positions = positions[1:][is_repeat]
    before = np.full(len(ids), -1)
    after = np.full(len(ids), len(ids))
    before[next_positions], after[prev_positions] = prev_positions, next_positions
    return before, after


def _split_from_both_ends(
    pending: list, before: np.ndarray, after: np.ndarray, min_words: int
) -> Iterator[tuple]:
    """Split segments at unique words. A split costs only the length of its shorter part, avoiding quadratic time."""
    while pending:
        start, stop = pending.pop()
        if stop - start < min_words:
            continue
        scan_order = (
            stop - 1 - step // 2 if step % 2 else start + step // 2
            for step in range(stop - start)
        )
        split_pos = next(
            (pos for pos in scan_order if before[pos] < start and after[pos] >= stop),
            None,
        )
        if split_pos is None:
            yield start, stop
        else:
            pending += [(start, split_pos), (split_pos + 1, stop)]


def _build_block_ids(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ..., assign IDs that match at two positions if and only if the ``2 ** k`` words starting there do.

    The list ends before the first block length with no repeats (Karp, Miller and Rosenberg, 1972).
    """
    levels, keys = [], np.append(words, -1)
    while True:
        distinct_keys, block_ids = np.unique(keys, return_inverse=True)
        if len(distinct_keys) == len(keys):
            return levels
        keys = block_ids * len(distinct_keys) + np.roll(block_ids, -(2 ** len(levels)))
        levels.append(block_ids.astype(np.int32))


def _forward_match_length(
    names: list[np.ndarray], positions: np.ndarray, lag: np.ndarray
) -> np.ndarray:
    """Count the consecutive words starting at each position that match the words ``lag`` positions later."""
    end = positions.copy()
    for level in reversed(range(len(names))):
        end += (names[level][end] == names[level][end + lag]) * 2**level
    return end - positions


def _backward_match_length(
    names: list[np.ndarray], positions: np.ndarray, lag: np.ndarray
) -> np.ndarray:
    """Count the consecutive words before each position that match at ``lag``. May stop once the count reaches it."""
    start = positions.copy()
    for level in reversed(range(min(len(names), int(lag.max(initial=0)).bit_length()))):
        block_start = start - 2**level
        start -= (
            (block_start >= 0)
            & (names[level][block_start] == names[level][block_start + lag])
        ) * 2**level
    return positions - start
