"""Data quality metrics: column profiles, rows removed by cleaning, and join coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from depotlens.functions.statistics import total, has_multiple_values
from depotlens.functions.times import time_fault
from depotlens.operators.cleaning import is_delivered, is_empty_row
from depotlens.operators.frames import (
    column,
    materialize,
    union_all,
    with_scalar_columns,
)
from depotlens.operators.joins import join_lookup


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and ``n_chars`` (total code points, strings only) per ``column_name``."""

    def profile_field(field: StructField) -> Column:
        value = column(field.name)
        n_chars = (
            total(length(value))
            if isinstance(field.dataType, StringType)
            else lit(None).cast("bigint")
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(value)).alias("n_null"),
            n_chars.alias("n_chars"),
        )

    return df.agg(array(*map(profile_field, df.schema)).alias("columns")).select(
        inline("columns")
    )


def summarize_cleaning(
    table_name: str, raw: DataFrame, cleaned: DataFrame
) -> DataFrame:
    """Return one row that breaks a table's ``rows_read`` down into filtered, duplicate, empty and kept rows."""
    passes_filter = is_delivered(raw) if table_name == "orders" else lit(True)
    raw_counts = raw.agg(
        count("*").alias("rows_read"),
        count_if(passes_filter).alias("rows_passed"),
        # All-null rows are identical, so only one counts as empty and the rest count as duplicates.
        least(count_if(passes_filter & is_empty_row(raw)), lit(1)).alias("rows_empty"),
    )
    return with_scalar_columns(
        raw_counts, cleaned.agg(count("*").alias("rows_kept"))
    ).select(
        "rows_read",
        (col("rows_read") - col("rows_passed")).alias("rows_filtered"),
        (col("rows_passed") - col("rows_empty") - col("rows_kept")).alias(
            "rows_repeated"
        ),
        "rows_empty",
        "rows_kept",
    )


def find_malformed_times(df: DataFrame, key: str, time_columns: list[str]) -> DataFrame:
    """Report malformed timestamps with the failure ``reason`` and ``n_rows`` per key, ``column_name`` and ``bad_text``."""

    def check_column(name: str) -> Column:
        text = column(name)
        return struct(
            lit(name).alias("column_name"),
            text.alias("bad_text"),
            time_fault(text).alias("reason"),
        )

    malformed = df.select(key, inline(array(*map(check_column, time_columns)))).dropna(
        subset="reason"
    )
    return malformed.groupBy(*malformed.columns).agg(count("*").alias("n_rows"))


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return ``n_rows``, ``n_versions`` and ``differing_columns`` per non-null ``key_value`` with conflicting rows."""

    def name_if_differing(name: str) -> Column:
        value = column(name)
        return when(
            has_multiple_values(value) | has_multiple_values(value.isNull()), name
        )

    differing_columns = [name_if_differing(name) for name in df.columns if name != key]
    keyed_rows = df.filter(column(key).isNotNull())
    versions = keyed_rows.groupBy(*map(column, df.columns)).agg(
        count("*").alias("_copies")
    )
    counts = versions.groupBy(column(key)).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_versions")
    )
    # Compare values only for conflicting keys, to avoid shuffling long strings in the other rows again.
    return (
        join_lookup(keyed_rows, materialize(counts.filter(col("_versions") > 1)), key)
        .groupBy(column(key).cast("string"), "_rows", "_versions")
        .agg(concat_ws(",", *differing_columns))
        .toDF("key_value", "n_rows", "n_versions", "differing_columns")
    )


def join_coverage(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return one row of match and cardinality metrics from each side's per-key row counts, without running the join."""
    combined = union_all(
        [
            left.select(join_key, lit(True).alias("is_left")),
            right.select(join_key, lit(False).alias("is_left")),
        ]
    )
    key_counts = combined.groupBy(join_key).agg(
        count_if("is_left").alias("lefts"), count_if(~col("is_left")).alias("rights")
    )
    n_left = col("lefts")
    n_right = col("rights")
    has_key = col(join_key).isNotNull()
    is_matched = has_key & (n_left > 0) & (n_right > 0)
    return key_counts.agg(
        total(n_left).alias("n_left"),
        total(when(~has_key, n_left)).alias("n_null_key"),
        total(when(has_key & (n_right == 0), n_left)).alias("n_unmatched"),
        total(when(is_matched, n_left)).alias("n_matched"),
        total(when(is_matched, n_left * n_right)).alias("n_pairs"),
        zeroifnull(F.max(when(is_matched, n_right))).alias("max_matches"),
    )
