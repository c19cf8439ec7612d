"""Greedy site opening order, where each step minimises the mean customer distance to the nearest open site.

Each selection depends on the previous ones, so a naive implementation scans all points once per site. Instead, the
next selections are predicted from a small summary, and one pass computes the exact cost of every candidate after each
prediction. Selections are accepted up to and including the first that corrects a prediction. The summary therefore
affects only the number of passes, never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, rint
from pyspark.sql.types import StructType

from depotlens.functions.geometry import mean_position
from depotlens.operators.frames import literal_frame
from depotlens.operators.planar import Tiles, as_positions, compute_opening_costs
from depotlens.operators.point_tiles import PointTiles

# Cap the site count, since all sites are sent to every task and each needs its own greedy step.
MOST_SITES = 2_000
STEPS_PER_PASS = 32
# The summary keeps the grid cells with the most points, at this grid resolution.
SUMMARY_CELLS, CELLS_PER_DEGREE = 5_000, 4
# Mean distances within this tolerance are treated as equal.
TIE = 1e-9


def compute_opening_order(
    points: PointTiles, sites: DataFrame, site_col: str
) -> DataFrame:
    """Return each site's 1-based ``opening_rank`` and the points' ``mean_distance`` to the nearest site open so far.

    Ties are broken by the lowest site ID. The result is empty if there are no points.
    """
    columns = [site_col, "latitude", "longitude"]
    site_rows = (
        sorted(sites.select(*columns).take(MOST_SITES + 1)) if points.n_points else []
    )
    if len(site_rows) > MOST_SITES:
        raise ValueError(
            f"an opening order can be planned for at most {MOST_SITES} sites"
        )
    places = np.array([row[1:] for row in site_rows])
    summary = _summarize_points(points)
    mean_by_site: dict[int, float] = {}
    while len(mean_by_site) < len(places):
        opened, guessed = list(mean_by_site), []
        while len(guessed) < min(STEPS_PER_PASS, len(places) - len(opened)):
            guessed.append(
                _select_next_site(
                    compute_opening_costs(*summary, places, opened + guessed, [])[0],
                    opened + guessed,
                )
            )
        for guess, costs in zip(
            guessed, _mean_distances(points, places, opened, guessed[:-1]), strict=True
        ):
            best_site = _select_next_site(costs, list(mean_by_site))
            mean_by_site[best_site] = min(
                [float(costs[best_site]), *mean_by_site.values()]
            )
            if best_site != guess:
                break
    rows = [
        (*site_rows[index], rank, mean)
        for rank, (index, mean) in enumerate(mean_by_site.items(), 1)
    ]
    schema = StructType(list(sites.select(*columns).schema)).add(
        "opening_rank", "integer"
    )
    return literal_frame(
        sites.sparkSession, rows, schema.add("mean_distance", "double")
    )


def _select_next_site(costs: np.ndarray, opened: list[int]) -> int:
    candidates = np.setdiff1d(np.arange(len(costs)), opened)
    return int(
        candidates[np.argmax(costs[candidates] <= costs[candidates].min() + TIE)]
    )


def _summarize_points(points: PointTiles) -> tuple[np.ndarray, np.ndarray]:
    cell_keys = [
        rint(col(axis) * CELLS_PER_DEGREE) for axis in ("latitude", "longitude")
    ]
    cells = points.points().groupBy(*cell_keys).agg(*mean_position())
    top_cells = cells.orderBy(desc("n_points")).limit(SUMMARY_CELLS).toArrow()
    return (
        as_positions(top_cells["latitude"], top_cells["longitude"]),
        top_cells["n_points"].to_numpy(),
    )


def _mean_distances(
    points: PointTiles, places: np.ndarray, opened: list[int], guessed: list[int]
) -> np.ndarray:
    """Evaluate ``compute_opening_costs`` over all points in one pass and divide by the point count."""
    n_costs = (len(guessed) + 1) * len(places)

    def compute_partition_costs(batches: Iterator[Tiles]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(n_costs)
        for tiles in batches:
            costs += compute_opening_costs(
                *tiles.points(), places, opened, guessed
            ).ravel()
        yield pa.record_batch({"outcome": np.arange(n_costs), "travel": costs})

    def sum_costs(partial_costs: DataFrame) -> DataFrame:
        return partial_costs.groupBy("outcome").sum("travel")

    indices, costs = points.gather(
        compute_partition_costs, "outcome bigint, travel double", n_costs, sum_costs
    )
    return (
        np.bincount(indices.to_numpy(), costs.to_numpy(), n_costs).reshape(
            -1, len(places)
        )
        / points.n_points
    )
