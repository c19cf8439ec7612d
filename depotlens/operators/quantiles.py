"""Weighted quantiles of continuous values for groups of any size.

``percentile`` keeps every distinct value of a group in one task, and ``percentile_approx`` does not support weights.
Instead, each pass builds a histogram per group using map-side aggregation and keeps only the bucket containing the
target rank. Two passes resolve a group of millions of rows, and each additional pass handles a group thousands of
times larger.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    floor,
    lead,
    lit,
    log2,
    when,
    zeroifnull,
)

from depotlens.operators.frames import materialize_summary, union_all
from depotlens.operators.joins import join_lookup

# The first pass uses logarithmic buckets because the value range is not yet known.
BUCKETS_PER_DOUBLING = 16
# Later passes split the remaining range into this many buckets, or into one per value if it has at most this many rows.
BUCKETS_PER_RANGE = 32_768


def weighted_quantile(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    value: Column,
    weight: str,
    q: float,
    *,
    rank_error: float = 0.0,
) -> DataFrame:
    """Add each group's weighted ``quantile`` of ``value``, interpolated at zero-based rank ``q * (group_weight - 1)``.

    ``groups`` has one row per key, with the total weight of the key's rows as ``group_weight``. ``value`` may reference
    columns of both DataFrames and must be non-negative; weights must be positive integers. The result is exact unless
    ``rank_error`` allows the rank to deviate by that fraction of the group's weight, which saves passes.
    ``rows`` is scanned once per pass, so it should be materialized.
    """
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
    rank = (col("group_weight") - 1) * lit(Decimal(str(q)))
    pending_groups = groups.withColumns(
        {"_rank": floor(rank).cast("bigint"), "_fraction": (rank % 1).cast("double")}
    )
    agg_exprs = [
        *[first(name).alias(name) for name in pending_groups.columns if name != key],
        F.sum(weight).alias("_weight"),
        count("*").alias("_n_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]
    in_range = lit(True)
    bucket = floor(log2("_value") * BUCKETS_PER_DOUBLING)

    resolved_dfs = []
    while True:
        candidates = (
            join_lookup(rows, pending_groups, key)
            .withColumn("_value", value)
            .filter(in_range)
        )
        histogram = candidates.groupBy(key, bucket.alias("_bucket")).agg(*agg_exprs)
        target_buckets = materialize_summary(
            _find_bucket_at_rank(histogram, key, rank_error)
        )
        resolved_dfs.append(
            target_buckets.filter("quantile IS NOT NULL").select(
                *groups.columns, "quantile"
            )
        )
        pending_groups = target_buckets.filter("quantile IS NULL")
        if pending_groups.isEmpty():
            return union_all(resolved_dfs)
        in_range = expr("_value BETWEEN _low AND _high")
        bucket = _bucket_within_range()


def _bucket_within_range() -> Column:
    normalized_value = expr("(_value - _low) / (_high - _low)")
    has_few_rows = col("_n_rows") <= BUCKETS_PER_RANGE
    return when(has_few_rows, col("_value")).otherwise(
        floor(normalized_value * BUCKETS_PER_RANGE)
    )


def _find_bucket_at_rank(
    histogram: DataFrame, key: str, rank_error: float
) -> DataFrame:
    """Return the bucket containing each group's target rank, the rank within it, and the quantile if resolved."""
    window = Window.partitionBy(key).orderBy("_bucket")
    preceding_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = histogram.withColumns(
        {
            "_rank": col("_rank") - zeroifnull(preceding_weight),
            "_next": lead("_low").over(window),
        }
    )
    quantile_sql = f"""CASE
        WHEN _rank = _weight - 1 AND _fraction > 0 THEN _high + _fraction * (_next - _high)
        WHEN _rank = _weight - 1 OR _low = _high THEN _high
        WHEN _weight <= group_weight * {float(rank_error)}D THEN _low + (_high - _low) * (_rank + _fraction) / _weight
    END"""
    return buckets.filter("_rank BETWEEN 0 AND _weight - 1").withColumn(
        "quantile", expr(quantile_sql)
    )
