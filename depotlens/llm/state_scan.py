"""Data-parallel execution of a deterministic transducer using a prefix scan (Ladner and Fischer, JACM 1980).

A chunk's entry state depends on all preceding input, so each chunk is run from every possible entry state. This gives
its *state map*, from entry state to exit state and output sum. Map composition is associative, so a recursive-doubling
prefix scan resolves each chunk's actual entry state and running total.
Each map entry is a *lane*. Lanes are vectorized, advancing with one array operation per symbol position in a chunk.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from depotlens.llm.batches import segment_positions

# Maximum number of chunks whose lanes are in memory at once. Each scan passes its final state to the next.
CHUNKS_PER_SCAN = 4_096


class Machine(Protocol):
    """A transducer with integer state IDs below ``2 ** 32`` and initial state 0."""

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and output for each (state, symbol) pair."""

    def entry_states(
        self, symbols: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of boundary indices and states, covering all known states possible at each boundary."""

    def tidy(self, state: int) -> int:
        """Free memory between scans and return the possibly remapped ID of ``state``."""


@dataclass(frozen=True)
class Chunks:
    """The symbols of a batch of texts, one row per chunk. Text ``i`` occupies rows ``firsts[i]:firsts[i + 1]``."""

    grid: np.ndarray
    is_text: np.ndarray
    firsts: np.ndarray

    @classmethod
    def cut(
        cls, symbols: np.ndarray, offsets: np.ndarray, width: int, end_symbol: int
    ) -> "Chunks":
        """Split texts into chunks, appending one ``end_symbol`` to each text and padding its last chunk with more."""
        lengths = np.diff(offsets)
        n_chunks = lengths // width + 1
        is_text = (
            np.arange(width)
            < (np.repeat(lengths, n_chunks) - width * segment_positions(n_chunks))[
                :, None
            ]
        )
        grid = np.full(is_text.shape, end_symbol, symbols.dtype)
        grid[is_text] = symbols
        return cls(grid, is_text, np.append(0, np.cumsum(n_chunks)))

    def totals(self, machine: Machine) -> np.ndarray:
        """Return the sum of the transducer's outputs for each text."""
        return np.diff(prefix_scan(machine, self.grid)[1][self.firsts])

    def outputs(self, machine: Machine) -> tuple[np.ndarray, np.ndarray]:
        """Return the transducer's output at each text symbol and at the next symbol, which may be the end symbol.

        Outputs are computed by replaying each chunk from its resolved entry state.
        """
        states = prefix_scan(machine, self.grid)[0]
        outputs = []
        for symbols in np.ascontiguousarray(self.grid.T):
            states, output = machine.advance(states, symbols)
            outputs.append(output)
        flat_outputs = np.column_stack(outputs).ravel()
        is_text = self.is_text.ravel()
        return flat_outputs[is_text], flat_outputs[1:][is_text[:-1]]


def prefix_scan(machine: Machine, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's entry state, and the cumulative output before each chunk and after the last."""
    entry_states = np.zeros(len(grid), np.int64)
    totals = np.zeros(len(grid) + 1, np.int64)
    state = 0
    for first in range(0, len(grid), CHUNKS_PER_SCAN):
        last = min(first + CHUNKS_PER_SCAN, len(grid))
        entries, exits, sums, next_lanes = _build_state_maps(
            machine, grid, first, last, machine.tidy(state)
        )
        lanes, running_totals = _compose_state_maps(next_lanes, sums, last - first)
        entry_states[first:last], totals[first + 1 : last + 1] = (
            entries[lanes],
            totals[first] + running_totals,
        )
        state = int(exits[lanes[-1]])
    return entry_states, totals


def _build_state_maps(
    machine: Machine, grid: np.ndarray, first: int, last: int, state: int
) -> tuple[np.ndarray, ...]:
    """Return the entry state, exit state, output sum and successor of each lane in chunks ``first:last``, in order."""
    columns = np.ascontiguousarray(grid[first:last].T)
    while True:
        boundary_idx, states = machine.entry_states(
            grid.ravel(), len(columns) * np.arange(first + 1, last)
        )
        lane_keys = np.unique(np.append(state, (boundary_idx + 1) << 32 | states))
        chunk_idx, entries = np.divmod(lane_keys, 2**32)
        exits = entries
        sums = np.zeros(len(lane_keys), np.int64)
        for symbols in columns:
            exits, output = machine.advance(exits, symbols[chunk_idx])
            sums += output
        next_keys = (chunk_idx + 1) << 32 | exits
        next_lanes = np.searchsorted(lane_keys, next_keys)
        # A lazily compiled transducer may exit a chunk in a newly discovered state. If so, retry to include it.
        if (np.append(lane_keys, -1)[next_lanes] == next_keys)[
            chunk_idx < last - first - 1
        ].all():
            return entries, exits, sums, next_lanes


def _compose_state_maps(
    next_lanes: np.ndarray, sums: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's resolved lane and inclusive prefix sum. After ``r`` rounds, each map spans ``2 ** r`` chunks."""
    next_lanes = np.append(next_lanes, len(next_lanes))
    sums = np.append(sums, 0)
    lanes = prefix_sums = np.zeros(1, np.int64)
    while len(lanes) <= n_chunks:
        lanes, prefix_sums = np.append(lanes, next_lanes[lanes]), np.append(
            prefix_sums, prefix_sums + sums[lanes]
        )
        next_lanes, sums = next_lanes[next_lanes], sums + sums[next_lanes]
    return lanes[:n_chunks], prefix_sums[1 : n_chunks + 1]
