"""Weighted planar k-means with multiple initializations, each run on all points until convergence.

1. Each run samples candidates from all points over a few rounds, favouring distant and high-weight points, and selects
   its seeds from them (Bahmani et al., "Scalable k-means++", VLDB 2012). Sampling is based on coordinate hashes.
2. Lloyd iterations update the centres until each is within a tolerance of the mean of its points.
3. The run with the lowest cost is selected.

All initializations, cluster counts and groups share each pass over the points, and the result is independent of
partitioning. Points have ``latitude``, ``longitude`` and a weight ``n_points``. DataFrame inputs are first materialized
as ``PointTiles``, so an iteration only scans individual points in tiles that lie on a cluster boundary.
"""

from bisect import insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number
from pyspark.sql.types import StructType

from depotlens.errors import ConvergenceError, CoverageError
from depotlens.functions.geometry import squared_distance_to_centre
from depotlens.functions.sizing import cluster_count
from depotlens.operators.frames import (
    iter_row_batches,
    literal_frame,
    materialize,
    materialize_summary,
    union_all,
    with_scalar_columns,
)
from depotlens.operators.nearest import with_nearest_site
from depotlens.operators.planar import Tiles, squared_distances
from depotlens.operators.point_tiles import PointTiles

SEEDING_ROUNDS = 4
# Each seeding round samples max(k, MIN_SEED_CANDIDATES) candidates.
MIN_SEED_CANDIDATES = 16
# For tightly clustered points, the tolerance is capped at this fraction of their RMS distance to the nearest centre.
SPREAD_TOLERANCE = 0.02
# Means are rounded to this many decimal places to mask differences caused by summation order.
_DECIMAL_PLACES = 10
# Cap on squared distances during seed selection, which keeps the sampling weights finite.
_MAX_SQUARED_DISTANCE = 1e250


@dataclass(frozen=True)
class KMeansSettings:
    """Initialization and convergence settings for k-means."""

    seed: int = 42
    starts: int = 10
    tolerance: float = 0.005
    """Maximum distance in degrees between a final centre and the mean of its points."""
    most_passes: int = 1_000
    """Maximum number of iterations. A run that has not converged by then raises ``ConvergenceError``."""


DEFAULT_SETTINGS = KMeansSettings()
Points = DataFrame | PointTiles


class KMeansRun(NamedTuple):
    """State of a single k-means run. ``cost`` is ``None`` until the run converges."""

    group_no: int
    k: int
    start: int
    centres: np.ndarray
    cost: float | None = None

    def numbered_centres(self) -> list[tuple[int, float, float]]:
        """Return the index, latitude and longitude of each centre."""
        return [(index, *centre) for index, centre in enumerate(self.centres.tolist())]


def choose_cluster_count(points: PointTiles, requested: int | None = None) -> int:
    """Choose the number of clusters from the precomputed point count. Raise ``CoverageError`` if it is zero."""
    if not points.n_points:
        raise CoverageError("no customer has valid coordinates")
    count_df = literal_frame(
        points.table.sparkSession, [(points.n_points,)], "n_points bigint"
    )
    return count_df.select(cluster_count(col("n_points"), requested)).first()[0]


def fit_centres(
    points: Points, k: int, settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit at most ``k`` centres, or none if the input is empty.

    ``cluster_id`` is zero-based and assigned in order of ``latitude`` and ``longitude``.
    """
    return fit_cluster_counts(points, [k], settings).drop("k")


def fit_cluster_counts(
    points: Points, k_values: Sequence[int], settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit centres for each ``k`` in ``k_values``, sharing each pass over the data between the fits."""
    points = PointTiles.of(points)
    best_runs = _select_best_runs(run_to_convergence(points, 1, k_values, settings))
    rows = [(run.k, *centre) for run in best_runs for centre in run.numbered_centres()]
    return literal_frame(
        points.table.sparkSession,
        rows,
        "k int, cluster_id int, latitude double, longitude double",
    )


def fit_groups(
    points: DataFrame,
    groups: DataFrame,
    k: int,
    settings: KMeansSettings = DEFAULT_SETTINGS,
    block_size: int = 500,
) -> DataFrame:
    """Fit centres, indexed by ``sub_cluster``, for each group in the single-column DataFrame ``groups``.

    Batches of up to ``block_size`` groups share each pass over the data, and every group is spread over all tasks.
    """
    spark, (key_field,) = points.sparkSession, groups.schema.fields
    schema = (
        StructType([key_field])
        .add("sub_cluster", "integer")
        .add("latitude", "double")
        .add("longitude", "double")
    )
    result_df = None
    for block in iter_row_batches(groups, block_size):
        indexed_groups = [(group, group_no) for group_no, (group,) in enumerate(block)]
        group_lookup = literal_frame(
            spark, indexed_groups, StructType([key_field]).add("group_no", "integer")
        )
        tiles = PointTiles.of(
            points.join(broadcast(group_lookup), key_field.name), census=points
        )
        best_runs = _select_best_runs(
            run_to_convergence(tiles, len(block), [k], settings)
        )
        rows = [
            (*block[run.group_no], *centre)
            for run in best_runs
            for centre in run.numbered_centres()
        ]
        block_df = literal_frame(spark, rows, schema)
        result_df = (
            block_df
            if result_df is None
            else materialize(union_all([result_df, block_df]))
        )
    return literal_frame(spark, [], schema) if result_df is None else result_df


def describe_clusters(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each non-empty cluster's centre, ``n_points`` and ``sse``, along with the overall ``total_points``."""
    clusters = materialize_summary(
        with_nearest_site(points, centres, "cluster_id")
        .groupBy(
            "cluster_id",
            col("centre_lat").alias("latitude"),
            col("centre_lng").alias("longitude"),
        )
        .agg(F.sum("n_points").alias("n_points"), cluster_cost().alias("sse"))
    )
    return with_scalar_columns(
        clusters, clusters.agg(F.sum("n_points").alias("total_points"))
    )


def cluster_cost() -> Column:
    """Return an aggregate expression for the weighted sum of squared distances to the assigned centres."""
    return F.sum(col("n_points") * squared_distance_to_centre())


def run_to_convergence(
    points: Points, n_groups: int, k_values: Sequence[int], settings: KMeansSettings
) -> list[KMeansRun]:
    """Return a converged run for each initialization, cluster count and non-empty ``group_no`` below ``n_groups``."""
    if min(k_values) < 1 or settings.starts < 1:
        raise ValueError("a fit needs at least one cluster and one start")
    point_tiles = PointTiles.of(points)
    runs = [
        KMeansRun(*run_key, np.empty((0, 2)))
        for run_key in product(range(n_groups), k_values, range(settings.starts))
    ]
    runs, converged_runs = _initialize_runs(point_tiles, runs, settings.seed), []
    for _ in range(settings.most_passes):
        updated_runs = [
            _step(run, stats, settings.tolerance)
            for run, stats in _aggregate_run_stats(point_tiles, runs)
        ]
        converged_runs += [run for run in updated_runs if run.cost is not None]
        if not (runs := [run for run in updated_runs if run.cost is None]):
            return converged_runs
    raise ConvergenceError(
        f"{len(runs)} k-means starts were still moving after {settings.most_passes} passes"
    )


def _select_best_runs(runs: list[KMeansRun]) -> list[KMeansRun]:
    best_runs = {}
    for run in sorted(runs, key=lambda run: (run.cost, run.start)):
        best_runs.setdefault((run.group_no, run.k), run)
    return list(best_runs.values())


def _step(run: KMeansRun, stats: np.ndarray, tolerance: float) -> KMeansRun:
    """Move the centres of non-empty clusters to their means, or set the run's cost if it has converged."""
    non_empty = stats[:, 0] > 0
    centres = run.centres[non_empty]
    shifts = stats[non_empty, 1:3] / stats[non_empty, :1]
    if not np.isfinite(shifts).all():
        raise ConvergenceError(
            "the points of a cluster lie too far apart for their mean to be computed"
        )
    # Ignore shifts within floating-point error, which can be large for very large coordinates.
    shifts[np.abs(shifts) <= 1e-12 * np.abs(centres)] = 0
    weight = stats[:, 0].sum()
    cost = float(stats[:, 3].sum())
    if np.hypot(*shifts.T).max() <= min(
        tolerance,
        max(SPREAD_TOLERANCE * np.sqrt(cost / weight), 10.0**-_DECIMAL_PLACES),
    ):
        return run._replace(centres=centres, cost=cost)
    return run._replace(centres=_sort_unique_centres(centres + shifts))


def _initialize_runs(
    point_tiles: PointTiles, runs: list[KMeansRun], seed: int
) -> list[KMeansRun]:
    """Seed each run independently and apply its first Lloyd iteration. Runs without points are dropped."""
    for round_no in range(SEEDING_ROUNDS):
        candidates = _sample_candidates(point_tiles, runs, [seed, round_no])
        runs = [
            run._replace(centres=np.vstack([run.centres, *candidates[run_no]]))
            for run_no, run in enumerate(runs)
        ]
        if all(
            len(candidates[run_no]) < _candidate_count(run)
            for run_no, run in enumerate(runs)
        ):
            break
    seeded_runs = [
        run._replace(
            centres=_select_greedy_seeds(
                run.centres,
                stats[:, 0],
                run.k,
                np.random.default_rng([seed, run.start]),
            )
        )
        for run, stats in _aggregate_run_stats(
            point_tiles, [run for run in runs if len(run.centres)]
        )
    ]
    return [
        _step(run, stats, -np.inf)
        for run, stats in _aggregate_run_stats(point_tiles, seeded_runs)
    ]


def _candidate_count(run: KMeansRun) -> int:
    return max(run.k, MIN_SEED_CANDIDATES)


def _sample_candidates(
    point_tiles: PointTiles, runs: list[KMeansRun], entropy: list[int]
) -> dict[int, list[tuple[float, float]]]:
    """Sample additional seed candidates for all runs in one pass. Each task emits only its local reservoirs."""
    runs_by_group = defaultdict(list)
    for run_no, run in enumerate(runs):
        salt = np.random.default_rng([*entropy, run.start]).integers(2**63)
        runs_by_group[run.group_no].append(
            (run_no, run.centres, _candidate_count(run), salt)
        )
    columns = ["run_no", "time", "latitude", "longitude"]

    def sample_partition(tile_batches: Iterator[Tiles]) -> Iterator[pa.RecordBatch]:
        reservoirs = defaultdict(lambda: np.empty((0, 3)))
        for tiles in tile_batches:
            for run_no, centres, n_samples, salt in runs_by_group[tiles.group_no]:
                threshold = (
                    reservoirs[run_no][-1, 0]
                    if len(reservoirs[run_no]) == n_samples
                    else np.inf
                )
                merged = np.vstack(
                    [
                        reservoirs[run_no],
                        tiles.draw(centres, n_samples, salt, threshold),
                    ]
                )
                reservoirs[run_no] = merged[np.lexsort(merged.T[::-1])[:n_samples]]
        for run_no, reservoir in reservoirs.items():
            yield pa.record_batch(
                [np.full(len(reservoir), run_no), *reservoir.T], names=columns
            )

    def merge_reservoirs(samples_df: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy("run_no").orderBy(*columns[1:]))
        return (
            samples_df.withColumn("rank", rank)
            .filter(col("rank") <= max(map(_candidate_count, runs)))
            .drop("rank")
        )

    schema = "run_no long, time double, latitude double, longitude double"
    samples = point_tiles.gather(
        sample_partition, schema, sum(map(_candidate_count, runs)), merge_reservoirs
    ).to_pydict()
    candidates = defaultdict(list)
    for run_no, _, *position in sorted(zip(*samples.values(), strict=True)):
        if len(candidates[run_no]) < _candidate_count(runs[run_no]):
            insort(candidates[run_no], position)
    return candidates


def _select_greedy_seeds(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` seeds using greedy k-means++.

    For each seed, sample a few candidates by weight times squared distance and keep the one that minimizes the cost.
    """
    seed_indices = []
    min_sq_dists = np.full(len(candidates), _MAX_SQUARED_DISTANCE)
    sampling_weights = weights
    while len(seed_indices) < k and sampling_weights.any():
        trial_indices = rng.choice(
            len(candidates),
            2 + int(np.log(k)) if seed_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_dists = np.minimum(
            min_sq_dists,
            [
                squared_distances(candidates, position)
                for position in candidates[trial_indices]
            ],
        )
        best_trial = (trial_sq_dists @ weights).argmin()
        seed_indices.append(trial_indices[best_trial])
        min_sq_dists = trial_sq_dists[best_trial]
        sampling_weights = weights * min_sq_dists
    return candidates[seed_indices]


def _aggregate_run_stats(
    point_tiles: PointTiles, runs: list[KMeansRun]
) -> list[tuple[KMeansRun, np.ndarray]]:
    """Aggregate the ``Tiles.tally`` statistics for all runs in one pass. Each task emits at most one row per centre."""
    if not runs:
        return []
    runs_by_group = defaultdict(list)
    end_offsets = np.cumsum([len(run.centres) for run in runs]).tolist()
    for run, end in zip(runs, end_offsets, strict=True):
        runs_by_group[run.group_no].append(
            (slice(end - len(run.centres), end), run.centres)
        )
    stat_cols = ["weight", "north", "east", "cost"]

    def aggregate_partition(tile_batches: Iterator[Tiles]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((end_offsets[-1], len(stat_cols)))
        for tiles in tile_batches:
            for run_slice, centres in runs_by_group[tiles.group_no]:
                sums[run_slice] += tiles.tally(centres)
        non_empty = np.flatnonzero(sums[:, 0])
        yield pa.record_batch(
            [non_empty, *sums[non_empty].T], names=["centre_no", *stat_cols]
        )

    schema = "centre_no bigint, " + ", ".join(f"{name} double" for name in stat_cols)
    centre_no, *sums = point_tiles.gather(
        aggregate_partition,
        schema,
        end_offsets[-1],
        lambda df: df.groupBy("centre_no").sum(*stat_cols),
    )
    stats = np.column_stack(
        [
            np.bincount(centre_no.to_numpy(), column.to_numpy(), end_offsets[-1])
            for column in sums
        ]
    )
    return list(zip(runs, np.split(stats, end_offsets[:-1]), strict=True))


def _sort_unique_centres(centres: np.ndarray) -> np.ndarray:
    return np.unique(
        [
            [round(value, _DECIMAL_PLACES) for value in centre]
            for centre in centres.tolist()
        ],
        axis=0,
    )
