"""Single-machine reference implementations of the clustering steps, used to validate the Spark jobs."""

import numpy as np
import pandas as pd

from depotlens.plans.common_sql import CLEAN_CTES, POINT_CTES, build_query
from tests.compare import run_sql


def load_all_points(data_dir: str) -> pd.DataFrame:
    """Load every customer-position pair: ``customer_id``, ``zip``, ``region``, ``lat`` and ``lng``."""
    return run_sql(
        build_query(CLEAN_CTES, POINT_CTES, select="FROM points"), data_dir
    ).to_pandas()


def to_weighted_positions(points: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    counts = points.groupby(["lat", "lng"]).size()
    return counts.index.to_frame().to_numpy(), counts.to_numpy()


def assign_to_centres(
    positions: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = (positions[:, :1] - centres[:, 0]) ** 2 + (
        positions[:, 1:] - centres[:, 1]
    ) ** 2
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def lloyd_step(
    positions: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration. Return the updated centres and the weight assigned to each before the update."""
    labels, _ = assign_to_centres(positions, centres)
    new_centres = centres.copy()
    for label in np.unique(labels):
        new_centres[label] = np.average(
            positions[labels == label], axis=0, weights=weights[labels == label]
        )
    return new_centres, np.bincount(labels, weights, len(centres))


def best_kmeans_cost(positions: np.ndarray, weights: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten standard k-means++ runs."""
    costs = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centre_indices = []
        sq_distances = np.inf
        sampling_weights = weights
        while len(centre_indices) < k and sampling_weights.any():
            centre_indices.append(
                rng.choice(len(positions), p=sampling_weights / sampling_weights.sum())
            )
            sq_distances = np.minimum(
                sq_distances,
                assign_to_centres(positions, positions[centre_indices[-1:]])[1],
            )
            sampling_weights = weights * sq_distances
        centres = positions[centre_indices]
        for _ in range(30):
            centres, previous_centres = (
                lloyd_step(positions, weights, centres)[0],
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        costs.append(weights @ assign_to_centres(positions, centres)[1])
    return min(costs)


def trim_outliers(points: pd.DataFrame) -> pd.DataFrame:
    distances = np.hypot(points.lat - points.lat.mean(), points.lng - points.lng.mean())
    return points[distances <= np.percentile(distances, 95) + 1e-12]
