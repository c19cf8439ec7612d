"""Distributed row numbering within arbitrarily large groups, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from depotlens.operators.frames import column, materialize


def with_rank(df: DataFrame, group_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the ``group_size``. The group key must not be null.

    Rows are range-partitioned and sorted, and each partition's ranks are offset by the preceding partitions' counts,
    so no task has to hold an entire group. Tied rows get distinct ranks.
    """
    # A unique ID lets ties span partitions. IDs and partitions are materialized so they stay stable on task retries.
    indexed_df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    sorted_df = indexed_df.repartitionByRange(
        group_col, *order_cols, "_serial"
    ).sortWithinPartitions(group_col, *order_cols)
    position_cols = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(position_cols))
    partition_stats = partitioned_df.groupBy(group_col, "_part").agg(
        F.min("_serial").alias("first"), count("*").alias("size")
    )
    group_window = Window.partitionBy(group_col)
    offset = (
        F.sum("size").over(group_window.orderBy("_part")) - col("size") - col("first")
    )
    offsets_df = partition_stats.select(
        group_col,
        "_part",
        offset.alias("_shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    joined_df = partitioned_df.join(materialize(offsets_df), [group_col, "_part"])
    return joined_df.select(
        *map(column, df.columns),
        (col("_serial") + col("_shift")).alias("rank"),
        "group_size"
    )
