"""Assign points to their nearest site without a shuffle or a cross join."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    collect_list,
    get,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from depotlens.functions.geometry import (
    mean_position,
    squared_distance_to,
    squared_distance_to_centre,
)
from depotlens.operators.frames import (
    iter_row_batches,
    materialize,
    materialize_summary,
    union_all,
    with_computed,
)
from depotlens.operators.geocoding import as_centres
from depotlens.operators.joins import join_lookup
from depotlens.operators.planar import as_positions, find_nearest_centres

# Maximum number of sites sent to the tasks at once. Each additional block requires another pass over the points.
SITES_PER_BLOCK = 20_000
# Movement below this many degrees is treated as rounding error.
_STANDSTILL = 1e-11


def with_nearest_site(points: DataFrame, sites: DataFrame, site_col: str) -> DataFrame:
    """Add each point's nearest site ID as ``site_col`` and the site's coordinates as ``centre_lat`` and ``centre_lng``.

    Both DataFrames must have ``latitude`` and ``longitude``. Ties are broken by the lowest site ID.
    """
    match_type = _match_type(site_col, sites.schema[site_col].dataType)
    matched_df = points.withColumn("_match", lit(None).cast(match_type))
    for block_no, block in enumerate(
        iter_row_batches(
            sites.select(site_col, "latitude", "longitude"), SITES_PER_BLOCK
        )
    ):
        match = _nearest_site_column(block, match_type)
        if block_no > 0:
            matched_df = materialize(matched_df)
            match = least("_match", match)
        matched_df = matched_df.withColumn("_match", match)
    return matched_df.select(*points.columns, "_match.*").drop("_squared_distance")


def with_nearest_site_in_group(
    points: DataFrame, sites: DataFrame, group_col: str, site_col: str, max_sites: int
) -> DataFrame:
    """Like ``with_nearest_site``, but match within groups of up to ``max_sites`` sites each.

    Points whose group has no sites are dropped.
    """
    sites_by_group = sites.groupBy(group_col).agg(
        collect_list(struct(site_col, "latitude", "longitude")).alias("_sites")
    )

    def build_match(index: int) -> Column:
        candidate = get("_sites", index)
        match_struct = struct(
            squared_distance_to(candidate.latitude, candidate.longitude).alias(
                "_squared_distance"
            ),
            candidate[site_col].alias(site_col),
            candidate.latitude.alias("centre_lat"),
            candidate.longitude.alias("centre_lng"),
        )
        return when(candidate.isNotNull(), match_struct)

    best_match = array_min(array(*map(build_match, range(max_sites))))
    matched_df = with_computed(
        join_lookup(points, sites_by_group, group_col), {"_match": best_match}
    )
    return matched_df.select(*points.columns, "_match.*").drop("_squared_distance")


def relocate_sites(
    points: DataFrame, sites: DataFrame, site_col: str, max_iterations: int
) -> DataFrame:
    """Run Lloyd's algorithm from the given sites, repeatedly moving each to the mean of its assigned points.

    Sites without points do not move. Returns each site's final coordinates and its ``n_points`` in the last iteration.
    ``points`` is scanned once per iteration, so it should be materialized.
    """
    if max_iterations < 1:
        raise ValueError("sites need at least one step to be relocated")
    points = points.select("latitude", "longitude", "n_points")
    sites = materialize_summary(sites.select(site_col, "latitude", "longitude"))
    for _ in range(max_iterations):
        assignments = union_all(
            [with_nearest_site(points, sites, site_col), as_centres(sites, site_col)]
        )
        previous_coords = [
            F.max(name).alias(name) for name in ("centre_lat", "centre_lng")
        ]
        sites = materialize_summary(
            assignments.groupBy(site_col)
            .agg(*mean_position(), *previous_coords)
            .select(
                site_col,
                coalesce("latitude", "centre_lat").alias("latitude"),
                coalesce("longitude", "centre_lng").alias("longitude"),
                zeroifnull("n_points").alias("n_points"),
                (squared_distance_to_centre() > _STANDSTILL**2).alias("moved"),
            )
        )
        if sites.where("moved").isEmpty():
            break
    return sites.drop("moved")


def _match_type(site_col: str, site_type: DataType) -> StructType:
    """Build the match schema, with fields ordered so that matches sort by distance, then by site ID."""
    schema = StructType().add("_squared_distance", "double").add(site_col, site_type)
    return schema.add("centre_lat", "double").add("centre_lng", "double")


def _nearest_site_column(sites: Sequence[Row], match_type: StructType) -> Column:
    sites = sorted(sites)
    site_ids = pa.array(
        [row[0] for row in sites], to_arrow_type(match_type[1].dataType)
    )
    site_coords = np.array([row[1:] for row in sites])
    field_names = match_type.names

    @arrow_udf(match_type)
    def nearest_site(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        labels, sq_dists = find_nearest_centres(
            as_positions(latitude, longitude), site_coords
        )
        fields = [
            sq_dists,
            site_ids.take(labels),
            site_coords[labels, 0],
            site_coords[labels, 1],
        ]
        return pa.StructArray.from_arrays(fields, field_names)

    return nearest_site("latitude", "longitude")
