"""Top items by weight in each group, computed exactly or approximated with a sketch."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from depotlens.operators.frames import materialize
from depotlens.operators.joins import join_lookup

# A frequent-items sketch tracking m items over n input rows has a count error of at most this factor times n / m.
_SKETCH_ERROR_FACTOR = 3.5


def top_n_per_group(
    totals: DataFrame, group_col: str, item_col: str, weight_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` non-null items by weight, with a 1-based ``rank``. Ties go to the lower item.

    Spark also applies the limit within each map task, so a group of any size shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(group_col).orderBy(desc(weight_col), item_col)
    ranked_df = totals.filter(col(item_col).isNotNull()).withColumn(
        "rank", row_number().over(window)
    )
    return ranked_df.filter(col("rank") <= n)


def frequent_items(
    df: DataFrame,
    group_col: str,
    item_col: str,
    weight_col: str,
    *,
    share: float,
    error: float
) -> DataFrame:
    """Return items whose estimated weight exceeds ``share`` of their group's total, without shuffling the long tail.

    The result has the exact ``group_weight`` and an ``estimate`` accurate to within ``error * group_weight``. The sketch
    only counts rows, so the few rows with a weight above 1 are summed exactly in a separate aggregation.
    """
    top_k = math.ceil(2 / error)
    sketch = call_function(
        "approx_top_k",
        col(item_col),
        lit(top_k),
        lit(math.ceil(top_k * _SKETCH_ERROR_FACTOR)),
    )
    df = df.filter(col(item_col).isNotNull())
    is_weighted = col(weight_col) > 1
    weight_sum = F.sum(weight_col).alias("weight")
    approx_df = (
        df.filter(~is_weighted)
        .groupBy(group_col)
        .agg(weight_sum, sketch.alias("counted"))
    )
    exact_counts = array(
        struct(col(item_col).alias("item"), col("weight").alias("count"))
    )
    exact_df = (
        df.filter(is_weighted)
        .groupBy(group_col, item_col)
        .agg(weight_sum)
        .select(group_col, "weight", exact_counts.alias("counted"))
    )
    counts_df = materialize(approx_df.unionByName(exact_df))
    group_weights = counts_df.groupBy(group_col).agg(
        F.sum("weight").alias("group_weight")
    )
    estimates = (
        counts_df.select(group_col, inline("counted"))
        .groupBy(group_col, col("item").alias(item_col))
        .agg(F.sum("count").alias("estimate"))
    )
    return join_lookup(estimates, group_weights, group_col).filter(
        col("estimate") > share * col("group_weight")
    )
