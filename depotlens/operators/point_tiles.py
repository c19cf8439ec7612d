"""Weighted points materialized as small spatial tiles, for iterative jobs that scan them repeatedly."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from depotlens.functions.statistics import total
from depotlens.operators import planar
from depotlens.operators.frames import estimate_size_bytes, materialize_with_metrics

# Partial results of up to this many rows across all tasks are collected directly, skipping the combine shuffle.
MOST_GATHERED_ROWS = 200_000
# Size bounds for a range partition, in bytes of the source table. Each partition becomes one file and one task per pass.
LEAST_RANGE_BYTES = 1024**2
MOST_RANGE_BYTES = 96 * 1024**2
# Packed coordinates gain nothing from dictionary encoding or compression, and every pass would have to decompress them.
_PLAIN = {"compression": "none", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class PointTiles:
    """One row per tile: its ``group_no``, bounding box, statistics and packed points. ``n_points`` is the total weight.

    Tiles are built from range partitions of the sorted positions, so denser data gives smaller bounding boxes.
    """

    table: DataFrame
    n_points: int

    @classmethod
    def of(
        cls, points: DataFrame | PointTiles, census: DataFrame | None = None
    ) -> PointTiles:
        """Sum ``n_points`` by ``latitude``, ``longitude`` and an optional ``group_no``, and materialize the tiles.

        ``census`` is the materialized source table of the points. If given, its size is used to spread the tiles evenly
        across all cores. This affects only load balancing, never the result.
        """
        if isinstance(points, cls):
            return points
        group_no = (
            (col("group_no") if "group_no" in points.columns else lit(0))
            .cast("bigint")
            .alias("group_no")
        )
        positions_df = points.groupBy(group_no, "latitude", "longitude").agg(
            F.sum("n_points").alias("n_points")
        )
        partition_cols = ["group_no", "latitude", "longitude"]
        if census is None:
            partitioned_df = positions_df.repartitionByRange(*partition_cols)
        else:
            partitioned_df = positions_df.repartitionByRange(
                _choose_partition_count(census), *partition_cols
            )
        # A single numeric sort key lets Spark use radix sort. This key orders by group, then by latitude.
        sorted_df = partitioned_df.sortWithinPartitions(
            expr("4 * group_no + latitude / (90 + abs(latitude))")
        )
        tiles_df = sorted_df.mapInArrow(planar.pack, planar.TILE_COLUMNS)
        table, metrics = materialize_with_metrics(
            tiles_df, _PLAIN, n_points=total("n_points")
        )
        return cls(table, metrics["n_points"])

    def points(self) -> DataFrame:
        """Return the ``latitude``, ``longitude`` and ``n_points`` of each distinct position."""
        return self.table.mapInArrow(
            planar.listed, "latitude double, longitude double, n_points bigint"
        )

    def gather(
        self,
        partition_fn: Callable[[Iterator[planar.Tiles]], Iterator[pa.RecordBatch]],
        schema: str,
        rows_per_task: int,
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> pa.Table:
        """Apply ``partition_fn`` to each partition of tiles and collect the results, at most ``rows_per_task`` per task.

        If the total could exceed ``MOST_GATHERED_ROWS``, Spark applies ``combine_fn`` first, so the caller must produce
        the same result from combined and uncombined rows.
        """
        unpack = planar.unpack
        partial_df = self.table.mapInArrow(
            lambda batches: partition_fn(unpack(batches)), schema
        )
        can_collect_directly = self._n_tasks * rows_per_task <= MOST_GATHERED_ROWS
        return (
            partial_df
            if can_collect_directly
            else combine_fn(partial_df).toDF(*partial_df.columns)
        ).toArrow()

    @cached_property
    def _n_tasks(self) -> int:
        return self.table.rdd.getNumPartitions()


def _choose_partition_count(census: DataFrame) -> int:
    """Choose a partition count that fills whole task waves, since leftover tasks would add a wave to every pass."""
    spark = census.sparkSession
    size_bytes = max(estimate_size_bytes(census), 1)
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = min(size_bytes, max(cores, shuffle_partitions) * MOST_RANGE_BYTES)
    return min(
        math.ceil(size_bytes / LEAST_RANGE_BYTES),
        cores * math.ceil(size_bytes / (cores * MOST_RANGE_BYTES)),
    )
