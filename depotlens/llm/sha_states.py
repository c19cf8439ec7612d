"""Vectorized SHA-256 (FIPS 180-4) that exposes the intermediate state between blocks.

``hashlib`` can copy this *midstate* but cannot serialize it for storage or transfer. Messages here consist of
complete 64-byte blocks. Each block is a row of bytes, and each state is a row of eight 32-bit words.
"""

import numpy as np

BLOCK_BYTES, STATE_BYTES = 64, 32

# FIPS 180-4 constants: the first 32 fractional bits of the square and cube roots of the first primes.
_PRIMES = np.array(
    [
        number
        for number in range(2, 312)
        if all(number % factor for factor in range(2, number))
    ]
)
INITIAL_STATE = (np.sqrt(_PRIMES[:8]) % 1 * 2**32).astype(np.uint32)
_ROUND_CONSTANTS = (np.cbrt(_PRIMES) % 1 * 2**32).astype(np.uint32)


def compress_blocks(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Apply the compression function to each state and its next block, returning the updated states."""
    schedule = list(np.ascontiguousarray(blocks.view(">u4").T, np.uint32))
    for t in range(16, 64):
        w15, w2 = schedule[t - 15], schedule[t - 2]
        sigma_sum = (_xor_rotations(w15, 7, 18) ^ w15 >> 3) + (
            _xor_rotations(w2, 17, 19) ^ w2 >> 10
        )
        schedule.append(schedule[t - 16] + schedule[t - 7] + sigma_sum)
    a, b, c, d, e, f, g, h = np.ascontiguousarray(states.T)
    for word, constant in zip(schedule, _ROUND_CONSTANTS, strict=True):
        t1 = h + _xor_rotations(e, 6, 11, 25) + (g ^ e & (f ^ g)) + constant + word
        t2 = _xor_rotations(a, 2, 13, 22) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = t1 + t2, a, b, c, t1 + d, e, f, g
    return states + np.column_stack([a, b, c, d, e, f, g, h])


def resume_hashing(
    states: np.ndarray,
    n_processed: np.ndarray | int,
    blocks: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Finish hashing from the midstates after ``n_processed`` blocks, reading ``counts`` blocks from ``starts``.

    Return the digests as hex-encoded blocks, and a copy of the midstate before each block, grouped by message.
    """
    states = states.copy()
    midstates = np.empty((counts.sum(), 8), np.uint32)
    offsets = np.cumsum(counts) - counts
    for step in range(counts.max(initial=0)):
        active = np.flatnonzero(counts > step)
        midstates[offsets[active] + step] = states[active]
        states[active] = compress_blocks(states[active], blocks[starts[active] + step])
    padding = np.zeros((len(states), 8), ">u8")
    padding[:, 0], padding[:, -1] = 2**63, 8 * BLOCK_BYTES * (n_processed + counts)
    digests = (
        serialize_states(compress_blocks(states, padding.view(np.uint8))).hex().encode()
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, BLOCK_BYTES), midstates


def serialize_states(states: np.ndarray) -> bytes:
    """Serialize states as concatenated big-endian words, matching the byte order of a digest."""
    return states.astype(">u4").tobytes()


def deserialize_states(data: np.ndarray) -> np.ndarray:
    """Decode states written by ``serialize_states``."""
    return data.view(">u4").reshape(-1, 8).astype(np.uint32)


def _xor_rotations(words: np.ndarray, *shifts: int) -> np.ndarray:
    result = np.zeros_like(words)
    for shift in shifts:
        result ^= words >> shift
        result ^= words << 32 - shift
    return result
