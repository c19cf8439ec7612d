"""Vectorized clustering routines that run inside Spark tasks on bounded batches of points.

Positions and centres are arrays of (latitude, longitude) rows. This module imports nothing else from the
package and is pickled by value with the tasks, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of neighbouring positions per tile. A tile is compared only with centres that could be nearest to part of it.
TILE_POINTS = 64
TILES_PER_STEP = 2_048
# Tiles per block. Consecutive tiles are spatially close, so a distant centre can be pruned for a whole block.
BLOCK_TILES = 16
# Tile statistics: bounding box, mean offset from the south-west corner, and sum of squared distances from the mean.
_FIGURES = ("south", "west", "north", "east", "mean_north", "mean_east", "spread")
TILE_COLUMNS = ", ".join(
    [
        "group_no bigint, n_points bigint, places binary, weights binary",
        *(f"{name} double" for name in _FIGURES),
    ]
)
_POSITIONS_PER_STEP = 1_024
_CENTRES_PER_STEP = 32
# Scaling any finite coordinate by this power of two prevents its square from overflowing.
_SHRINK = 2.0**-600
# Safety factor on the sampling key threshold, so that rounding error cannot prune a valid sample.
_ROUNDING_MARGIN = 1 + 1e-9
# The multipliers of the SplitMix64 hash.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def as_positions(latitude: pa.Array, longitude: pa.Array) -> np.ndarray:
    """Stack two Arrow columns into a NumPy array of positions."""
    return np.column_stack([latitude.to_numpy(), longitude.to_numpy()])


def squared_distances(positions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return squared distances from the positions to a centre, or to a column of centres. Overflow yields infinity."""
    with np.errstate(over="ignore"):
        d_lat, d_lng = positions[:, 0] - centre[0], positions[:, 1] - centre[1]
        d_lat *= d_lat
        d_lng *= d_lng
        return np.add(d_lat, d_lng, out=d_lat)


def find_nearest_centres(
    positions: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each position's nearest centre and the squared distance to it. Ties use the lowest index."""
    labels, min_sq_dists = _scan_nearest_centres(np.asfortranarray(positions), centres)
    if (overflowed := np.isinf(min_sq_dists)).any():
        labels[overflowed] = _scan_nearest_centres(
            positions[overflowed] * _SHRINK, centres * _SHRINK
        )[0]
    return labels, min_sq_dists


def _ignore_overflow(function: Callable) -> Callable:
    """Suppress NumPy overflow and invalid-value warnings, as infinite distances are expected for extreme coordinates."""

    @wraps(function)
    def wrapper(*args, **kwargs):
        with np.errstate(over="ignore", invalid="ignore"):
            return function(*args, **kwargs)

    return wrapper


def compute_opening_costs(
    positions: np.ndarray,
    weights: np.ndarray,
    sites: np.ndarray,
    opened: list[int],
    planned: list[int],
) -> np.ndarray:
    """Compute the total weighted distance to the nearest open site if one more site opened, with one column per site.

    The first row assumes only the ``opened`` sites are already open. Each subsequent row adds the next ``planned`` site.
    """
    positions, weights, costs = (
        positions[weights > 0],
        weights[weights > 0],
        np.zeros((len(planned) + 1, len(sites))),
    )
    for start in range(0, len(positions), _POSITIONS_PER_STEP):
        chunk = slice(start, start + _POSITIONS_PER_STEP)
        distances = np.sqrt(squared_distances(positions[chunk], sites.T[..., None]))
        running_min = np.minimum.accumulate(
            [distances[opened].min(axis=0, initial=np.inf), *distances[planned]]
        )
        costs += [
            (np.minimum(distances, min_dists) * weights[chunk]).sum(axis=1)
            for min_dists in running_min
        ]
    return costs


class _TileCandidates(NamedTuple):
    """Candidate centre indices for all tiles, flattened into ``met``.

    Each tile has ``counts`` candidates, stored in ascending order from its offset in ``firsts``.
    """

    met: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    reach: np.ndarray
    """Per-tile upper bound on the squared distance from any position to its nearest centre."""


class Tiles(NamedTuple):
    """A batch of tiles from one group. A partial tile is padded with zero-weight copies of its last position."""

    group_no: int
    latitude: np.ndarray
    longitude: np.ndarray
    weights: np.ndarray
    n_points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def points(
        self, tile_indices: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and weights in the selected tiles."""
        return (
            np.stack(
                [
                    self.latitude[tile_indices].ravel(),
                    self.longitude[tile_indices].ravel(),
                ]
            ).T,
            self.weights[tile_indices].ravel(),
        )

    @_ignore_overflow
    def tally(self, centres: np.ndarray) -> np.ndarray:
        """Sum the weight, weighted north and east offsets, and cost of the positions nearest to each centre.

        Tiles with a single candidate centre use their precomputed statistics, so their positions are not scanned.
        """
        candidates = _find_tile_candidates(self.low, self.high, centres)
        interior_tiles = np.flatnonzero(candidates.counts == 1)
        tile_labels = candidates.met[candidates.firsts[interior_tiles]]
        weights = self.n_points[interior_tiles]
        d_lat, d_lng = (
            self.low.take(interior_tiles, axis=0)
            - centres.take(tile_labels, axis=0)
            + self.mean.take(interior_tiles, axis=0)
        ).T
        sums = _weighted_sums_by_label(
            tile_labels,
            weights,
            [
                d_lat,
                d_lng,
                self.spread[interior_tiles] / weights + (d_lat**2 + d_lng**2),
            ],
            len(centres),
        )
        positions, weights, labels, sq_dists = self._search(
            centres, candidates, np.flatnonzero(candidates.counts > 1)
        )
        return sums + _weighted_sums_by_label(
            labels,
            weights,
            [*(positions.T - centres.T.take(labels, axis=1)), sq_dists],
            len(centres),
        )

    @_ignore_overflow
    def draw(
        self, centres: np.ndarray, n: int, salt: int, deadline: float = np.inf
    ) -> np.ndarray:
        """Draw a weighted sample of ``n`` positions, returned as rows of (sampling key, latitude, longitude).

        Each key is exponentially distributed, with a rate of the position's weight times its squared distance to the
        nearest of ``centres`` (if any), so taking the smallest keys samples in proportion to those rates. Randomness
        comes from a hash of the position and is the same in every task. If ``n`` positions elsewhere already have keys
        at or below ``deadline``, tiles that cannot meet that threshold are skipped.
        """
        min_variates = _hash_to_exponential(
            _hash_positions(self.latitude, self.longitude, salt).max(axis=1)
        )
        if len(centres):
            candidates = _find_tile_candidates(self.low, self.high, centres)
            is_pruned = (
                min_variates
                > self.weights.max(axis=1)
                * candidates.reach
                * deadline
                * _ROUNDING_MARGIN
            )
            positions, weights, _, sq_dists = self._search(
                centres, candidates, np.flatnonzero(~is_pruned)
            )
            rates = weights * sq_dists
        else:
            is_pruned = (
                min_variates > self.weights.max(axis=1) * deadline * _ROUNDING_MARGIN
            )
            positions, rates = self.points(np.flatnonzero(~is_pruned))
        eligible = np.flatnonzero(rates > 0)
        keys = (
            _hash_to_exponential(_hash_positions(*positions.T, salt)[eligible])
            / rates[eligible]
        )
        selected = (
            keys <= np.partition(keys, n - 1)[n - 1] if len(keys) > n else slice(None)
        )
        return np.column_stack([keys[selected], positions[eligible[selected]]])

    def _search(
        self, centres: np.ndarray, candidates: _TileCandidates, tile_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the selected tiles' ``points`` and their ``find_nearest_centres`` results, in arbitrary tile order."""
        tile_indices = tile_indices[np.argsort(-candidates.counts[tile_indices])]
        counts, offsets, (positions, weights) = (
            candidates.counts[tile_indices],
            candidates.firsts[tile_indices],
            self.points(tile_indices),
        )
        tile_positions = positions.T.reshape(
            2, len(tile_indices), TILE_POINTS
        ).swapaxes(0, 1)
        labels = np.zeros((len(tile_indices), TILE_POINTS), np.intp)
        min_sq_dists = np.full((len(tile_indices), TILE_POINTS), np.inf)
        for rank, n_tiles in enumerate(
            np.searchsorted(-counts, -np.arange(counts.max(initial=0))).tolist()
        ):
            centre_indices = candidates.met[offsets[:n_tiles] + rank]
            sq_dists = squared_distances(
                tile_positions[:n_tiles], centres[centre_indices].T[..., None]
            )
            np.copyto(
                labels[:n_tiles],
                centre_indices[:, None],
                where=sq_dists < min_sq_dists[:n_tiles],
            )
            np.minimum(min_sq_dists[:n_tiles], sq_dists, out=min_sq_dists[:n_tiles])
        labels = labels.ravel()
        min_sq_dists = min_sq_dists.ravel()
        if (overflowed := np.isinf(min_sq_dists)).any():
            labels[overflowed] = find_nearest_centres(positions[overflowed], centres)[0]
            min_sq_dists[weights == 0] = 0
        return positions, weights, labels, min_sq_dists


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's points, sorted by ``group_no``, into rows of ``TILE_COLUMNS`` using a bounded buffer."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= TILE_POINTS * TILES_PER_STEP:
            yield from map(_pack_tiles, _split_by_group(pa.concat_batches(buffer)))
            buffer = []
    if buffer:
        yield from map(_pack_tiles, _split_by_group(pa.concat_batches(buffer)))


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Tiles]:
    """Deserialize the output of ``pack`` into bounded batches of tiles."""
    for batch in batches:
        for offset in range(0, len(batch), TILES_PER_STEP):
            for rows in _split_by_group(batch.slice(offset, TILES_PER_STEP)):
                (position_bytes,) = _as_byte_arrays(rows["places"])
                weight_chunks = [
                    chunk.view(f"i{chunk.shape[1] // TILE_POINTS}")
                    for chunk in _as_byte_arrays(rows["weights"])
                ]
                stats = np.column_stack([rows[name].to_numpy() for name in _FIGURES])
                weight_fields = (
                    np.vstack(weight_chunks, dtype=np.int64),
                    rows["n_points"].to_numpy(),
                )
                stat_fields = stats[:, :2], stats[:, 2:4], stats[:, 4:6], stats[:, 6]
                yield Tiles(
                    rows["group_no"][0].as_py(),
                    *np.hsplit(position_bytes.view(np.float64), 2),
                    *weight_fields,
                    *stat_fields,
                )


def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand packed tiles into one row per point, dropping the padding."""
    for tiles in unpack(batches):
        columns = {
            "latitude": tiles.latitude,
            "longitude": tiles.longitude,
            "n_points": tiles.weights,
        }
        yield pa.record_batch(
            {name: values[tiles.weights > 0] for name, values in columns.items()}
        )


def _split_by_group(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        rows[start:stop]
        for start, stop in _iter_run_bounds(rows["group_no"].to_numpy())
    ]


def _iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal values. Values must be non-negative."""
    return pairwise(
        [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    )


def _as_byte_arrays(values: pa.Array) -> list[np.ndarray]:
    """Return zero-copy views of binary values as rows of bytes, with one array per run of equal-length values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    data, lengths = np.frombuffer(data, np.uint8), np.diff(offsets)
    return [
        data[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        for start, stop in _iter_run_bounds(lengths)
    ]


@_ignore_overflow
def _pack_tiles(points: pa.RecordBatch) -> pa.RecordBatch:
    positions = as_positions(points["latitude"], points["longitude"])
    order = _tile_order(positions)
    padding = (0, -len(points) % TILE_POINTS)
    tile_positions = (
        positions[np.pad(order, padding, "edge")]
        .reshape(-1, TILE_POINTS, 2)
        .swapaxes(1, 2)
    )
    weights = np.pad(points["n_points"].to_numpy()[order], padding).reshape(
        -1, 1, TILE_POINTS
    )
    low = tile_positions.min(axis=2, keepdims=True)
    n_points = weights.sum(axis=2, keepdims=True)
    mean = ((tile_positions - low) * (weights / n_points)).sum(axis=2, keepdims=True)
    sse = np.sum(
        weights * (tile_positions - low - mean) ** 2, axis=(1, 2), where=weights > 0
    )
    stats = [*low[..., 0].T, *tile_positions.max(axis=2).T, *mean[..., 0].T, sse]
    # Every pass reads the weights, so downcast them to the smallest signed type that fits.
    downcast_weights = weights.astype(np.min_scalar_type(-1 - np.abs(weights).max()))
    binary_columns = {
        "places": [tile.tobytes() for tile in tile_positions],
        "weights": [tile.tobytes() for tile in downcast_weights],
    }
    columns = {
        "group_no": points["group_no"][: len(tile_positions)],
        "n_points": n_points.ravel(),
        **binary_columns,
    }
    return pa.record_batch(columns | dict(zip(_FIGURES, stats, strict=True)))


def _tile_order(positions: np.ndarray) -> np.ndarray:
    """Return indices in k-d tree order, bisecting the widest axis at tile boundaries until each leaf is one tile."""
    order = np.arange(len(positions))
    coords = np.ascontiguousarray(positions.T)
    stack = [(0, len(positions))]
    while stack:
        start, stop = stack.pop()
        if stop - start > TILE_POINTS:
            node_coords = coords.take(order[start:stop], axis=1)
            split = -((start - stop) // (2 * TILE_POINTS)) * TILE_POINTS
            order[start:stop] = order[start:stop][
                np.argpartition(
                    node_coords[np.ptp(node_coords, axis=1).argmax()], split
                )
            ]
            stack += [(start, start + split), (start + split, stop)]
    return order


def _hash_positions(
    latitude: np.ndarray, longitude: np.ndarray, salt: int
) -> np.ndarray:
    hashes = np.full(latitude.shape, salt, np.uint64)
    shifted = np.empty(latitude.shape, np.uint64)
    for coordinate in (latitude, longitude):
        hashes ^= coordinate.view(np.uint64)
        for multiplier in _MIXERS:
            hashes ^= np.right_shift(hashes, 30, out=shifted)
            hashes *= multiplier
    return hashes


def _hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to exponential variates with rate 1. Larger hashes give smaller values."""
    return -np.log(((hashes >> 12) + 0.5) / 2**52)


def _weighted_sums_by_label(
    labels: np.ndarray, weights: np.ndarray, value_arrays: list[np.ndarray], k: int
) -> np.ndarray:
    weights = weights.astype(float)
    return np.column_stack(
        [np.bincount(labels, weights * values, k) for values in (1.0, *value_arrays)]
    )


def _scan_nearest_centres(
    positions: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find nearest centres in chunks. Position order affects only how many centres are pruned, never the result."""
    labels = np.zeros(len(positions), np.intp)
    min_sq_dists = np.full(len(positions), np.inf)
    starts = np.arange(0, len(positions), _POSITIONS_PER_STEP)
    bounds = np.minimum.reduceat(positions, starts), np.maximum.reduceat(
        positions, starts
    )
    with np.errstate(over="ignore"):
        for start, is_candidate in zip(
            starts.tolist(), _candidate_mask(*bounds, centres), strict=True
        ):
            chunk, (candidates,) = (
                slice(start, start + _POSITIONS_PER_STEP),
                is_candidate.nonzero(),
            )
            for offset in range(0, len(candidates), _CENTRES_PER_STEP):
                centre_indices = candidates[offset : offset + _CENTRES_PER_STEP]
                sq_dists = squared_distances(
                    positions[chunk], centres[centre_indices].T[..., None]
                )
                chunk_min = sq_dists.min(axis=0)
                np.putmask(
                    labels[chunk],
                    chunk_min < min_sq_dists[chunk],
                    centre_indices[(sq_dists == chunk_min).argmax(axis=0)],
                )
                np.minimum(min_sq_dists[chunk], chunk_min, out=min_sq_dists[chunk])
    return labels, min_sq_dists


def _candidate_mask(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the candidate centres for each bounding box.

    A centre is pruned if its minimum distance to the box exceeds another centre's maximum distance.
    """
    min_sq_dists, max_sq_dists = _extremes(
        low.T[..., None], high.T[..., None], np.ascontiguousarray(centres.T)
    )
    return ~(min_sq_dists > max_sq_dists.min(axis=1, keepdims=True))


def _find_tile_candidates(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray
) -> _TileCandidates:
    """Apply the ``_candidate_mask`` rule to consecutive tiles, checking each only against its block's candidates."""
    lows = _reshape_into_blocks(low)
    highs = _reshape_into_blocks(high)
    block_indices, centre_indices = _find_block_candidate_pairs(
        lows.min(axis=1).T, highs.max(axis=1).T, centres
    )
    min_sq_dists, max_sq_dists = _extremes(
        lows.take(block_indices, axis=2),
        highs.take(block_indices, axis=2),
        centres.T.take(centre_indices, axis=1),
    )
    upper_bounds = np.minimum.reduceat(
        max_sq_dists, np.flatnonzero(np.diff(block_indices, prepend=-1)), axis=1
    )
    index_in_block, pair_indices = (
        ~(min_sq_dists > upper_bounds.take(block_indices, axis=1))
    ).nonzero()
    counts = np.bincount(
        index_in_block * upper_bounds.shape[1] + block_indices[pair_indices],
        minlength=upper_bounds.size,
    )
    offsets, counts = (
        values.reshape(upper_bounds.shape).T.ravel()[: len(low)]
        for values in (np.cumsum(counts) - counts, counts)
    )
    return _TileCandidates(
        centre_indices[pair_indices],
        offsets,
        counts,
        upper_bounds.T.ravel()[: len(low)],
    )


def _find_block_candidate_pairs(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (block, candidate centre) index pairs, recursively grouping the blocks if there are many."""
    if len(low) <= BLOCK_TILES:
        return _candidate_mask(low, high, centres).nonzero()
    candidates = _find_tile_candidates(low, high, centres)
    block_indices = np.repeat(np.arange(len(low)), candidates.counts)
    shifts = candidates.firsts + candidates.counts - np.cumsum(candidates.counts)
    return (
        block_indices,
        candidates.met[np.arange(len(block_indices)) + shifts[block_indices]],
    )


def _reshape_into_blocks(corners: np.ndarray) -> np.ndarray:
    """Reshape tile corners to (axis, index in block, block), padding the last block by repeating the last tile."""
    tile_indices = np.arange(BLOCK_TILES)[:, None] + np.arange(
        0, len(corners), BLOCK_TILES
    )
    return corners.T.take(tile_indices, axis=1, mode="clip")


def _extremes(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum squared distances between bounding boxes and centres.

    The first dimension of all three inputs is the coordinate axis.
    """
    min_sq_dists = max_sq_dists = 0
    for axis in (0, 1):
        below = low[axis] - centres[axis]
        above = centres[axis] - high[axis]
        min_sq_dists += np.maximum(np.maximum(below, above), 0) ** 2
        max_sq_dists += np.minimum(below, above) ** 2
    return min_sq_dists, max_sq_dists
