"""A stream-stream inner join that adaptively salts hot keys to spread their state.

Each key's state is a grid of left salts by right salts. A row is assigned one salt on its *own* side and is replicated
across every salt of the *other* side, so each left/right pair matches in exactly one cell. A key starts with one cell.
When it needs more, existing state stays in place: the grid gains rows or columns, new rows are spread over all salts,
and earlier rows from the other side are backfilled into the new cells, where they produce no duplicate matches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depotlens.operators.frames import (
    column,
    literal_frame,
    materialize_summary,
    union_all,
)
from depotlens.operators.joins import find_hot_keys, join_lookup
from depotlens.streaming.relay import Job, Relay
from depotlens.streaming.runtime import Destination

SIDES = ("left", "right")
_SALT_COUNT_INCREASED = "left_pieces > left_before OR right_pieces > right_before"


def join_streams(
    left: DataFrame,
    right: DataFrame,
    key: str,
    destination: Destination,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> Job:
    """Join on non-null keys and pass the result to ``start_query``. Each match is emitted once, however late."""
    spark = left.sparkSession
    combined = union_all(
        df.select(
            column(key).alias("key"),
            struct(*map(column, df.drop(key).columns)).alias(side),
        )
        for side, df in zip(SIDES, (left, right), strict=True)
    )
    cell_schema = (
        StructType(list(combined.schema))
        .add("own_piece", "integer")
        .add("other_piece", "integer")
    )
    split_schema = StructType(
        [
            combined.schema["key"],
            *StructType.fromDDL("side string, pieces int, batch_id long"),
        ]
    )
    cells = destination.relay(spark, "cells", cell_schema)
    splits = destination.relay(spark, "splits", split_schema)

    def salt_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        # Persist salt counts before using them, so a retried batch uses the same ones.
        if not splits.has(batch_id) and (
            hot_keys := _detect_hot_keys(batch, batch_id, cells)
        ):
            new_splits = literal_frame(spark, hot_keys, split_schema)
            if (
                not _get_salt_grids(splits.read().union(new_splits), batch_id)
                .filter(_SALT_COUNT_INCREASED)
                .isEmpty()
            ):
                splits.put(batch_id, new_splits)
        grids = materialize_summary(_get_salt_grids(splits.read(), batch_id))
        return _assign_salt_cells(batch, grids, cells).select(*cell_schema.names)

    def start_join_query(salted: DataFrame) -> StreamingQuery:
        keys = ["key", "left_piece", "right_piece"]
        left_df = (
            salted.select("key", "own_piece", "other_piece", "left")
            .toDF(*keys, "left")
            .dropna(subset="left")
        )
        right_df = (
            salted.select("key", "other_piece", "own_piece", "right")
            .toDF(*keys, "right")
            .dropna(subset="right")
        )
        return start_query(
            left_df.join(right_df, keys).select(
                col("key").alias(key), "left.*", "right.*"
            )
        )

    return destination.in_two_steps(
        combined.dropna(subset="key"), salt_batch, cells, start_join_query
    )


def _detect_hot_keys(batch: DataFrame, batch_id: int, cells: Relay) -> list[tuple]:
    """Find keys that are hot on either side, in this batch or in a trailing window of batches.

    Every second batch checks the last two, every fourth the last four, and so on, to catch skew that builds slowly.
    """
    span = (batch_id + 1) & -(batch_id + 1)
    windows = [batch]
    if span > 1:
        windows.append(
            union_all(
                [
                    batch,
                    cells.read(range(batch_id + 1 - span, batch_id)).filter(
                        "other_piece = 0"
                    ),
                ]
            )
        )
    return [
        (value, side, n_salts, batch_id)
        for window_df in windows
        for side in SIDES
        for value, n_salts in find_hot_keys(
            window_df.dropna(subset=side), "key", even_if_small=True
        ).items()
    ]


def _get_salt_grids(splits: DataFrame, batch_id: int) -> DataFrame:
    """Return each salted key's salt count per side, as of this batch and as of the previous one."""

    def salt_count(side: str, last_batch: int) -> Column:
        return F.max(
            when(
                (col("side") == side) & (col("batch_id") <= last_batch), col("pieces")
            ).otherwise(1)
        )

    return splits.groupBy("key").agg(
        *[salt_count(side, batch_id).alias(f"{side}_pieces") for side in SIDES],
        *[salt_count(side, batch_id - 1).alias(f"{side}_before") for side in SIDES],
    )


def _assign_salt_cells(batch: DataFrame, grids: DataFrame, cells: Relay) -> DataFrame:
    """Salt and replicate the batch's rows, and backfill earlier rows into any cells this batch adds."""

    def by_side(left_col: str, right_col: str) -> Column:
        return coalesce(
            when(col("left").isNotNull(), col(left_col)).otherwise(col(right_col)),
            lit(1),
        )

    # A nondeterministic salt is safe because it is persisted before use. It also spreads identical rows.
    own_salt = pmod(
        xxhash64(monotonically_increasing_id()), by_side("left_pieces", "right_pieces")
    ).cast("int")
    salted = join_lookup(batch, grids, "key", "left").withColumns(
        {"own_piece": own_salt, "first": lit(0)}
    )
    if not (expanded_grids := grids.filter(_SALT_COUNT_INCREASED)).isEmpty():
        backfill = join_lookup(
            cells.read().filter("other_piece = 0"), expanded_grids, "key"
        )
        salted = union_all(
            [
                salted,
                backfill.withColumn("first", by_side("right_before", "left_before")),
            ]
        )
    max_salt = by_side("right_pieces", "left_pieces") - 1
    return salted.filter(col("first") <= max_salt).withColumn(
        "other_piece", explode(sequence("first", max_salt))
    )
