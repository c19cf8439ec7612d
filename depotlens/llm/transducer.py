"""Byte-level BPE encoding with a finite-state transducer, and an incremental UTF-8 decoder for streaming output.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded in
isolation (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The merges therefore
define a nondeterministic transducer that guesses token boundaries and tracks only the previous token. Its subset
construction is far too large to precompute, but real text visits few of the states, so they are built lazily.
"""

import math
from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from depotlens.llm.batches import get_binary_buffers, split_by_size, hash_to_bucket

# A candidate tokenization: the tokens not yet emitted, followed by the bytes read so far of the next token.
Hypothesis = tuple[bytes, ...]

# The alphabet is all bytes plus an end-of-piece symbol. States are multiples of its size: state + symbol is an arc key.
START, END, N_SYMBOLS = 0, 256, 257
# Cached states are cleared above this many arcs (about 150 MB). Rebuilding them costs time but does not affect results.
MAX_ARCS = 500_000
ARC_CACHE_BITS = 21
# Minimum number of active pieces for vectorization to pay off.
MIN_VECTORIZED_LANES = 32


class Transducer:
    """BPE encoder driven by a table of token ranks. The pair that forms the lowest-ranked token is merged first.

    A state is the set of hypotheses consistent with the bytes read so far. A token is emitted once all hypotheses
    agree on it, so the lookahead depends on the vocabulary rather than the input length.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_arcs: int = MAX_ARCS) -> None:
        self._ranks, self._most_arcs = ranks, most_arcs
        self._growable = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._stay_apart = lru_cache(2**16)(self._merges_to_itself)
        self._forget()

    @property
    def longest_lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._states))

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a list of token ranks."""
        # Each byte adds at most one arc, so chunking by byte size bounds the growth of the arc table.
        chunks = split_by_size(np.diff(get_binary_buffers(pieces)[1]), self._most_arcs)
        encoded = [self._run(pieces[start:stop]) for start, stop in chunks]
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def _run(self, pieces: pa.Array) -> pa.ListArray:
        """Advance all pieces in lockstep, one symbol at a time, then finish the last few in a scalar loop."""
        if len(self._arcs) > self._most_arcs:
            self._forget()
        data, offsets = get_binary_buffers(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        arc_ids = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.full(len(pieces), START, np.int64)
        while len(positions) >= MIN_VECTORIZED_LANES:
            inputs = symbols[positions]
            arc_ids[positions] = arcs = self._arcs_at(states + inputs)
            positions = positions[inputs != END] + 1
            states = np.frombuffer(self._targets, np.int64)[arcs[inputs != END]]
        for start, state in zip(positions.tolist(), states.tolist(), strict=True):
            for i, symbol in enumerate(
                symbols[start : offsets[offsets > start][0]].tolist(), start
            ):
                arc_ids[i] = arc = self._arc_at(state + symbol)
                state = self._targets[arc]
        by_symbol = pa.ListArray.from_arrays(
            np.array(self._output_ends), np.array(self._outputs)
        ).take(arc_ids)
        return pa.ListArray.from_arrays(
            by_symbol.offsets.take(offsets), by_symbol.values
        )

    def _forget(self) -> None:
        self._states: dict[bytes, int] = {b"": START}
        self._guesses: list[tuple[Hypothesis, ...]] = [((b"",),)]
        # Arc IDs are assigned in creation order. Each arc has a target state and the token ranks it emits.
        self._arcs: dict[int, int] = {}
        self._targets, self._outputs, self._output_ends = (
            array("q"),
            array("i"),
            array("i", [0]),
        )
        self._recent = np.full((2**ARC_CACHE_BITS, 2), -1, np.int32)

    def _arcs_at(self, keys: np.ndarray) -> np.ndarray:
        """Vectorized ``_arc_at``. Most lookups are served from a direct-mapped cache."""
        slots = hash_to_bucket(keys.view(np.uint64), ARC_CACHE_BITS)
        cached_keys, arcs = self._recent.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        unique_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        resolved_arcs = np.fromiter(map(self._arc_at, unique_keys.tolist()), np.int64)
        self._recent[slots[misses[first_indices]]] = np.column_stack(
            [unique_keys, resolved_arcs]
        )
        arcs[misses] = resolved_arcs[inverse]
        return arcs

    def _arc_at(self, key: int) -> int:
        if key not in self._arcs:
            state, symbol = divmod(key, N_SYMBOLS)
            target, emitted = self._step(self._guesses[state], symbol)
            self._arcs[key] = len(self._targets)
            self._targets.append(target)
            self._outputs.extend(self._ranks[token] for token in emitted)
            self._output_ends.append(len(self._outputs))
        return self._arcs[key]

    def _step(
        self, hypotheses: tuple[Hypothesis, ...], symbol: int
    ) -> tuple[int, Hypothesis]:
        """Return the next state and the emitted tokens. A state's last hypothesis is the one at a token boundary."""
        if symbol == END:
            return START, hypotheses[-1][:-1]
        next_byte = bytes((symbol,))
        extended = [(*hyp[:-1], hyp[-1] + next_byte) for hyp in hypotheses]
        # Every byte string has a unique encoding, so exactly one hypothesis can complete its token here.
        completed = next(
            hyp
            for hyp in extended
            if hyp[-1] in self._ranks and self._stay_apart(hyp[-2:])
        )
        viable = [hyp for hyp in extended if hyp[-1] in self._growable] + [
            (*completed, b"")
        ]
        prefix_len = len(commonprefix([hyp[:-1] for hyp in viable]))
        # Input after an emitted token is encoded independently of it, so the pending bytes identify the state.
        pending = b"".join(completed[prefix_len:])
        if pending not in self._states:
            self._states[pending] = len(self._guesses) * N_SYMBOLS
            self._guesses.append(tuple(hyp[prefix_len:] for hyp in viable))
        return self._states[pending], completed[:prefix_len]

    def _merges_to_itself(self, tokens: Hypothesis) -> bool:
        data = b"".join(tokens)
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts) == tokens


_CONTINUATION_BYTES = range(0x80, 0xC0)
# Valid continuation byte ranges for each lead byte, per the Unicode Standard's definition of well-formed UTF-8.
_CONTINUATION_RANGES = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers incomplete characters and replaces invalid bytes with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk of bytes, buffering any incomplete trailing character."""
        data = self._held + data
        # The state is the byte ranges still expected. UTF-8 is self-synchronizing, so the last three bytes suffice.
        expected, char_start = (), 0
        for i in range(max(len(data) - 3, 0), len(data)):
            if expected and data[i] in expected[0]:
                expected = expected[1:]
            else:
                expected = _CONTINUATION_RANGES.get(data[i], ())
                char_start = i
        boundary = char_start if expected else len(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer. Return U+FFFD if the stream ends mid-character, otherwise an empty string."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
