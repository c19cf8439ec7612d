"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most lookups here
are already aggregated by the join key, which prevents that, so hot keys are detected and salted explicitly.
"""

import math
import re
from collections.abc import Mapping
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from depotlens.operators.frames import (
    column,
    estimate_size_bytes,
    fits_in_broadcast,
    materialize,
    materialize_bucketed,
)

# Minimum target row count per salt bucket; smaller splits are not worth the overhead.
MIN_ROWS_PER_PIECE = 1_000
# The top-k sketch reports this many keys, so any other key accounts for at most about 0.1% of the rows.
MOST_HOT_KEYS = 1_000
# Target sample size for the sketch. A single task merges all partial sketches, so sampling bounds its work.
SKETCHED_BYTES = 128 * 1024**2
LEAST_SKETCHED_FRACTION = 1e-5
_UNHASHABLE = re.compile("map<|variant")

HotKeys = Mapping[Any, int]
"""The number of salt buckets for each hot key. None represents the null key."""

# Hot keys cached by DataFrame and key column while the DataFrame is referenced. A Shop keeps one DataFrame per table.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, HotKeys]] = WeakKeyDictionary()


def find_hot_keys(
    census: DataFrame, key: str, *, even_if_small: bool = False
) -> HotKeys:
    """Find the keys in ``census`` that would fill more than half a shuffle partition, in one scan of the key column.

    A table small enough to broadcast cannot overload a task, so it is skipped unless ``even_if_small`` is set.
    """
    if not even_if_small and fits_in_broadcast(census):
        return {}
    table_cache = _hot_key_cache.setdefault(census, {})
    if key not in table_cache:
        table_cache[key] = _scan_for_hot_keys(census, key)
    return table_cache[key]


def _scan_for_hot_keys(census: DataFrame, key: str) -> HotKeys:
    sketch = call_function(
        "approx_top_k", column(key), lit(MOST_HOT_KEYS), lit(10 * MOST_HOT_KEYS)
    )
    fraction = min(
        max(
            SKETCHED_BYTES / max(estimate_size_bytes(census), 1),
            LEAST_SKETCHED_FRACTION,
        ),
        1.0,
    )
    n_rows, top_keys = (
        census.select(column(key))
        .sample(fraction, seed=0)
        .agg(F.count("*"), sketch)
        .first()
    )
    n_partitions = int(census.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(n_rows / (2 * n_partitions), MIN_ROWS_PER_PIECE * fraction, 1)
    return {
        value: math.ceil(count / rows_per_salt)
        for value, count in top_keys or ()
        if count > rows_per_salt
    }


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise the hot keys detected in ``census`` are salted.
    ``census`` defaults to ``rows``; pass their stored source table when that is cheaper to scan. It affects
    only load balancing, never the result.
    """
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    return join_salted(
        rows,
        lookup,
        key,
        how,
        left_hot=find_hot_keys(rows if census is None else census, key),
    )


class StaticLookup:
    """A lookup table that is materialized once and joined to many batches without being reshuffled.

    It is broadcast if it is small enough, and is otherwise bucketed by the join key.
    """

    def __init__(self, table: DataFrame, key: str):
        self._key = key
        table = materialize(table, compact=True)
        self._is_small = fits_in_broadcast(table)
        self._table = table if self._is_small else materialize_bucketed(table, key)

    def join(self, rows: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Inner join one batch to the lookup. If the batch may be skewed, pass its stored source as ``census``.

        Rows with hot keys then bypass the bucketed join and are joined separately to the matching lookup rows.
        This affects only load balancing, never the result.
        """
        key = self._key
        rows = rows.filter(column(self._key).isNotNull())
        if self._is_small:
            return rows.join(broadcast(self._table), key)
        hot_keys = (
            []
            if census is None
            else [value for value in find_hot_keys(census, key) if value is not None]
        )
        if not hot_keys:
            return rows.join(self._table, key)
        is_hot = column(key).isin(hot_keys)
        hot_joined = join_lookup(
            rows.filter(is_hot),
            materialize(self._table.filter(is_hot)),
            key,
            census=census,
        )
        return rows.filter(~is_hot).join(self._table, key).unionByName(hot_joined)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Join two DataFrames, salting each side's hot keys and replicating the other side's matching rows per salt."""
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_hot and how != "inner"
    ):
        raise ValueError(f"salting would repeat unmatched rows of a {how} join")
    salt_cols = []
    if left_hot:
        left = _add_salt(left, key, left_hot, "_left_salt")
        right = _replicate_across_salts(right, key, left_hot, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot:
        right = _add_salt(right, key, right_hot, "_right_salt")
        left = _replicate_across_salts(left, key, right_hot, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [key, *salt_cols], how).drop(*salt_cols)


def _add_salt(rows: DataFrame, key: str, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    # Derive the salt from a hash of the row so that it is deterministic across task retries.
    cols = [
        column(name).cast("string") if _UNHASHABLE.search(dtype) else column(name)
        for name, dtype in rows.dtypes
    ]
    return rows.withColumn(
        salt_col, pmod(xxhash64(*cols), _pieces(rows, key, hot_keys)).cast("int")
    )


def _replicate_across_salts(
    rows: DataFrame, key: str, hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    salt_values = explode(sequence(lit(0), _pieces(rows, key, hot_keys) - 1))
    return rows.filter(column(key).isNotNull()).withColumn(salt_col, salt_values)


def _pieces(rows: DataFrame, key: str, hot_keys: HotKeys) -> Column:
    n_salts = when(column(key).isNull(), hot_keys.get(None, 1))
    values = [value for value in hot_keys if value is not None]
    if values:
        literals = [lit(value).cast(rows.schema[key].dataType) for value in values]
        n_salts_by_key = map_from_arrays(
            array(*literals), lit([hot_keys[value] for value in values])
        )
        n_salts = n_salts.when(column(key).isin(*literals), n_salts_by_key[column(key)])
    return n_salts.otherwise(1)
