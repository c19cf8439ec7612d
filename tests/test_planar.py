"""Test per-tile pruning of distant centres against a brute-force nearest-centre search."""

import numpy as np
import pyarrow as pa
import pytest

from depotlens.operators import planar


def build_tiles(positions: np.ndarray, groups: np.ndarray) -> list[planar.Tiles]:
    """Pack points into tiles, using each point's 1-based row number as its weight."""
    columns = [groups, *positions.T, np.arange(len(positions)) + 1]
    points = pa.table(
        columns, names=["group_no", "latitude", "longitude", "n_points"]
    ).sort_by("group_no")
    return list(planar.unpack(planar.pack(points.to_batches(10_000))))


@pytest.mark.parametrize("n", [1, 1_024, 9_001])
@pytest.mark.parametrize("k", [1, 3, 200])
def test_nearest_centre_breaks_ties_by_lowest_index_for_any_point_order(n, k):
    rng = np.random.default_rng([n, k])
    # Rounding to whole degrees produces many ties and some duplicate centres.
    unsorted_positions, centres = (
        rng.normal(0, 8, (size, 2)).round() for size in (n, k)
    )
    (tiles,) = build_tiles(unsorted_positions, np.zeros(n, int))
    tiled_positions, weights = tiles.points()
    for positions in (unsorted_positions, tiled_positions):
        sq_dists = ((positions[:, None] - centres) ** 2).sum(axis=2)
        labels, min_sq_dists = planar.find_nearest_centres(positions, centres)
        assert (
            labels.tolist() == sq_dists.argmin(axis=1).tolist()
            and min_sq_dists.tolist() == sq_dists.min(axis=1).tolist()
        )
    expected = [
        np.bincount(labels, weights * term, k)
        for term in (1, *(tiled_positions - centres[labels]).T, min_sq_dists)
    ]
    assert tiles.tally(centres) == pytest.approx(np.column_stack(expected), abs=1e-6)


def test_nearest_centre_handles_squared_distance_overflow():
    positions = np.array([[0, 0], [1e300, 0], [9, 9]])
    centres = np.array([[10, 10], [1, 1], [1e299, 0]])
    assert planar.find_nearest_centres(positions, centres)[0].tolist() == [1, 2, 0]


def test_tiling_preserves_point_groups_and_weights():
    rng = np.random.default_rng(0)
    positions = rng.random((5_000, 2))
    groups = rng.integers(3, size=5_000)
    for group_no, tiles in zip(range(3), build_tiles(positions, groups), strict=True):
        tiled_positions, weights = tiles.points()
        row_indices = weights[weights > 0] - 1
        assert (
            tiles.group_no == group_no
            and sorted(row_indices) == np.flatnonzero(groups == group_no).tolist()
        )
        assert np.array_equal(tiled_positions[weights > 0], positions[row_indices])


def test_tiles_have_few_candidates_and_single_candidate_tiles_skip_point_reads():
    rng = np.random.default_rng(0)
    (tiles,), centres = build_tiles(
        rng.random((130_000, 2)), np.zeros(130_000, int)
    ), rng.random((30, 2))
    n_candidates = planar._candidate_mask(tiles.low, tiles.high, centres).sum(axis=1)
    assert n_candidates.mean() < 2 and (n_candidates == 1).mean() > 0.5
    masked_tiles = tiles._replace(
        latitude=np.where(n_candidates[:, None] == 1, np.nan, tiles.latitude)
    )
    assert np.array_equal(masked_tiles.tally(centres), tiles.tally(centres))


def test_pruning_reduces_comparisons_without_dropping_candidates(monkeypatch):
    def extremes_spy(*args):
        lower_bounds, upper_bounds = original_extremes(*args)
        n_compared.append(lower_bounds.size)
        return lower_bounds, upper_bounds

    rng = np.random.default_rng(0)
    (tiles,), centres = build_tiles(
        rng.random((129_000, 2)), np.zeros(129_000, int)
    ), rng.random((120, 2))
    low, high = tiles.low[:-3], tiles.high[:-3]
    candidates, offsets, counts = planar._find_tile_candidates(low, high, centres)[:3]
    actual = [
        candidates[offset : offset + count].tolist()
        for offset, count in zip(offsets, counts, strict=True)
    ]
    assert actual == [
        np.flatnonzero(row).tolist()
        for row in planar._candidate_mask(low, high, centres)
    ]
    original_extremes = planar._extremes
    n_compared = []
    monkeypatch.setattr(planar, "_extremes", extremes_spy)
    tiles.tally(centres)
    assert sum(n_compared) < len(tiles.low) * len(centres) / 5


def test_sampling_threshold_prunes_most_tiles_without_changing_samples(monkeypatch):
    def search_spy(self, centres, candidates, tiles):
        n_searched.append(len(tiles))
        return original_search(self, centres, candidates, tiles)

    rng = np.random.default_rng(0)
    (tiles,), selected_centres = build_tiles(
        rng.random((130_000, 2)), np.zeros(130_000, int)
    ), rng.random((30, 2))
    samples = sorted(tiles.draw(selected_centres, 30, 7).tolist())
    original_search = planar.Tiles._search
    n_searched = []
    monkeypatch.setattr(planar.Tiles, "_search", search_spy)
    assert (
        sorted(tiles.draw(selected_centres, 30, 7, deadline=samples[-1][0]).tolist())
        == samples
    )
    assert n_searched[0] < len(tiles.low) / 10
    assert tiles.draw(selected_centres, 30, 7, deadline=0.0).shape == (0, 3)


def test_sampling_threshold_prunes_most_tiles_in_first_round(monkeypatch):
    def points_spy(self, tiles=slice(None)):
        n_read.append(len(self.low[tiles]))
        return original_points(self, tiles)

    (tiles,), empty_centres = build_tiles(
        np.random.default_rng(0).random((64_000, 2)), np.zeros(64_000, int)
    ), np.empty((0, 2))
    samples = sorted(tiles.draw(empty_centres, 30, 7).tolist())
    original_points, n_read = planar.Tiles.points, []
    monkeypatch.setattr(planar.Tiles, "points", points_spy)
    assert (
        sorted(tiles.draw(empty_centres, 30, 7, deadline=samples[-1][0]).tolist())
        == samples
    )
    assert n_read[0] < len(tiles.low) / 10


def test_small_weights_pack_compactly_and_mixed_weights_round_trip():
    def pack_with_weight(weight):
        columns = {
            "group_no": [0] * 640,
            "latitude": np.arange(640.0),
            "longitude": np.ones(640),
        }
        return next(
            planar.pack([pa.record_batch(columns | {"n_points": [weight] * 640})])
        )

    weights = [127, 128, 2**15, 2**31 - 1, 2**31, 2**50 + 1, 1]
    assert pack_with_weight(127).nbytes < 19 * 640
    (unpacked,) = planar.listed(
        [pa.concat_batches([pack_with_weight(weight) for weight in weights]).slice(1)]
    )
    assert (
        unpacked["n_points"].to_pylist()
        == np.repeat(weights, 640)[planar.TILE_POINTS :].tolist()
    )
