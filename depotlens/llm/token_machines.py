"""A byte-level BPE tokenizer implemented as two deterministic transducers that count tokens without materializing them.

The first reads character classes and marks the start of each *piece*, a pre-token that is encoded independently. The
second reads the bytes of those pieces and outputs the number of tokens emitted on each transition.
"""

import math
from collections.abc import Mapping
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex

from depotlens.llm.batches import segment_positions, hash_to_bucket
from depotlens.llm.byte_bpe import NEWER_CHARACTERS

# Suffixes that are split into separate pieces.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Each class is represented by one character. Characters used in contractions each have their own class.
END, OTHER, LETTER, NUMBER, BLANK, SPACE = "$.a0\n "
CLASSES = [
    END,
    OTHER,
    LETTER,
    NUMBER,
    BLANK,
    SPACE,
    *sorted(set("".join(CONTRACTIONS))),
]
# Pre-tokenizer output flags: a piece starts at the current character or at the previous one.
STARTS_HERE, STARTS_BEFORE = 1, 2

# The counter's input symbols: bytes, offset by LAST_OF_PIECE if they end a piece, and an end-of-text marker.
LAST_OF_PIECE = 256
END_OF_TEXT = 512
N_SYMBOLS = 513
# The transition cache is cleared above this size (about 120 MB). This costs time but does not affect results.
MOST_TRANSITIONS = 400_000
RECENT_BITS = 21


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class index, based on Unicode 16.0."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), CLASSES.index(OTHER), np.uint8)
    for pattern, char_class in (
        (r"\p{L}", LETTER),
        (r"\p{N}", NUMBER),
        (r"\s", BLANK),
        (NEWER_CHARACTERS, OTHER),
    ):
        for match in regex.finditer(f"{pattern}+", all_chars):
            classes[match.start() : match.end()] = CLASSES.index(char_class)
    for character in CLASSES[CLASSES.index(SPACE) :]:
        classes[ord(character)] = CLASSES.index(character)
    return classes


class PreTokenizer:
    """Splits text into contractions, whitespace, and runs of letters, numbers or symbols with an optional leading space.

    The state space is small, so the full transition table is precomputed.
    """

    def __init__(self) -> None:
        states, transitions = [END], []
        for state in states:
            for character in CLASSES:
                target, output = _split_step(state, character)
                if target not in states:
                    states.append(target)
                transitions.append((states.index(target), output))
        targets, outputs = np.array(transitions).T
        self._targets = targets.copy()
        self._outputs = outputs.astype(np.uint8)
        self._leads_to = np.zeros((len(CLASSES), len(states)), bool)
        self._leads_to[np.arange(len(transitions)) % len(CLASSES), targets] = True

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the piece-start flags."""
        keys = states * len(CLASSES) + symbols
        return self._targets.take(keys), self._outputs.take(keys)

    def entry_states(
        self, symbols: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states reachable via the character before each boundary."""
        return self._leads_to[symbols[boundaries - 1]].nonzero()

    def tidy(self, state: int) -> int:
        """Return ``state`` unchanged; the tables are fixed-size, so there is nothing to free."""
        return state


def _split_step(state: str, character: str) -> tuple[str, int]:
    """Return the next state and flags. A state is the current run's class, a contraction prefix, or ``END`` between pieces."""
    if state.startswith("'"):
        if state + character in CONTRACTIONS:
            return END, 0
        if any(suffix.startswith(state + character) for suffix in CONTRACTIONS):
            return state + character, 0
        if state == "'":
            return _split_step(OTHER, character)
        target, output = _split_step(LETTER, character)
        return target, output | STARTS_BEFORE
    new_piece_state = LETTER if character.isalpha() else character
    char_class = OTHER if character == "'" else new_piece_state
    if state.isspace() and char_class != END:
        if char_class.isspace():
            return char_class, 0
        # Split off the last character of a whitespace run. If it is a space, it becomes the next piece's prefix.
        return (
            (char_class, STARTS_BEFORE)
            if state == SPACE
            else (new_piece_state, STARTS_BEFORE | STARTS_HERE)
        )
    return (state, 0) if char_class == state else (new_piece_state, STARTS_HERE)


class BpeTokenCounter:
    """Counts the BPE tokens in each piece, applying merges with the lowest rank first.

    A token is emitted once no further bytes can change it, and a state represents the bytes still pending. The state
    space is finite (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023) but too large to enumerate, so
    transitions are compiled lazily on first use.
    """

    def __init__(self, ranks: Mapping[tuple[bytes, bytes], int]) -> None:
        self._ranks = ranks
        self._unfinished = {
            token[:size]
            for token in map(b"".join, ranks)
            for size in range(1, len(token))
        }
        self._forget()

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the number of tokens emitted by each transition."""
        keys = states * N_SYMBOLS + symbols
        slots = hash_to_bucket(keys.view(np.uint64), RECENT_BITS)
        transitions = self._recent.take(slots, axis=0)
        if len(misses := np.flatnonzero(transitions[:, 0] != keys)):
            transitions[misses] = self._recent[slots[misses]] = list(
                map(self._transition, keys[misses].tolist())
            )
        return transitions[:, 1].astype(np.int64), transitions[:, 2]

    def entry_states(
        self, symbols: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each boundary's candidate states: one if its piece starts nearby, else one per possible pending suffix."""
        lookback = np.zeros(len(boundaries), np.int64)
        unresolved = np.arange(len(boundaries))
        while len(
            unresolved := unresolved[
                symbols[boundaries[unresolved] - lookback[unresolved] - 1]
                < LAST_OF_PIECE
            ]
        ):
            if lookback[unresolved[0]] == self._most_held:
                break
            lookback[unresolved] += 1
        boundary_idx = np.append(
            np.arange(len(boundaries)), np.repeat(unresolved, lookback[unresolved])
        )
        lookback = np.append(lookback, segment_positions(lookback[unresolved]))
        states = np.zeros(len(boundary_idx), np.int64)
        for distance in range(lookback.max(initial=0), 0, -1):
            active = np.flatnonzero(lookback >= distance)
            states[active] = self.advance(
                states[active], symbols[boundaries[boundary_idx[active]] - distance]
            )[0]
        return boundary_idx, states

    def tidy(self, state: int) -> int:
        """Clear the transition cache if it exceeds the limit, and return the possibly remapped ID of ``state``."""
        held = self._held[state]
        if self._transition.cache_info().currsize > MOST_TRANSITIONS:
            self._forget()
        return self._state_of(held)

    def _forget(self) -> None:
        self._held, self._numbers, self._most_held = [b""], {b"": 0}, 0
        self._transition, self._borders = cache(self._compile), cache(self._merge)
        self._recent = np.full((2**RECENT_BITS, 3), -1, np.int32)

    def _state_of(self, held: bytes) -> int:
        if held not in self._numbers:
            self._numbers[held], self._most_held = len(self._held), max(
                self._most_held, len(held)
            )
            self._held.append(held)
        return self._numbers[held]

    def _compile(self, key: int) -> tuple[int, int, int]:
        """Compile a transition into ``(key, target state, token count)``."""
        state, symbol = divmod(key, N_SYMBOLS)
        buffer = self._held[state] + (
            b"" if symbol == END_OF_TEXT else bytes((symbol % 256,))
        )
        stable_boundaries = self._borders(buffer)
        if symbol < LAST_OF_PIECE:
            # A token completed by later bytes may start at any offset, and the bytes before it are encoded independently.
            for start in range(len(buffer)):
                if buffer[start:] in self._unfinished:
                    stable_boundaries &= self._borders(buffer[:start])
        return (
            key,
            self._state_of(buffer[stable_boundaries.bit_length() :]),
            stable_boundaries.bit_count(),
        )

    def _merge(self, data: bytes) -> int:
        """BPE-encode ``data`` in isolation and return a bitmask with bit ``i`` set if a token ends after byte ``i``."""
        tokens = [bytes((byte,)) for byte in data]
        while ranks := [self._ranks.get(pair, math.inf) for pair in pairwise(tokens)]:
            if min(ranks) == math.inf:
                break
            left = ranks.index(min(ranks))
            tokens[left] += tokens.pop(left + 1)
        return sum(1 << end - 1 for end in accumulate(map(len, tokens)))
