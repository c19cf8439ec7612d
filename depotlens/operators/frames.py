"""General utilities for combining and materializing DataFrames."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotlens.sources.scratch import new_scratch_path, scratch_scope

# Maximum row count for a summary to be embedded in the query plan as a local relation.
SUMMARY_ROW_LIMIT = 20_000
# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
ALWAYS_BROADCAST_BYTES = 32 * 1024


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= max(threshold, ALWAYS_BROADCAST_BYTES)


def create_zstd_writer(frame: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer using Zstandard, which halves the size of random IDs that Snappy cannot compress."""
    return frame.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


def materialize(frame: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet in the shared scratch directory and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer an accurate size.
    ``compact`` uses Zstandard, which makes ID-heavy tables smaller but is slower to read.
    """
    return _write_and_reload(
        frame, new_scratch_path(frame.sparkSession, "table"), compact
    )


def materialize_with_metrics(
    frame: DataFrame, options: Mapping[str, str] | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics during the write, avoiding a second scan.

    ``options`` are passed to the Parquet writer.
    """
    observation = Observation()
    observed = frame.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return (
        _write_and_reload(
            observed, new_scratch_path(frame.sparkSession, "table"), **(options or {})
        ),
        observation.get,
    )


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and clean up its intermediate tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(build(), path)


def materialize_sorted(frame: DataFrame, *order: str) -> DataFrame:
    """Materialize a DataFrame in sorted order. Sorting directly would compute it twice, once to sample range bounds."""
    return materialize_result(
        frame.sparkSession, lambda: materialize(frame).orderBy(*order)
    )


def _write_and_reload(
    frame: DataFrame, path: str, compact: bool = False, **options: str
) -> DataFrame:
    (create_zstd_writer(frame) if compact else frame.write).options(**options).parquet(
        path
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, *keys: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``keys``, so that a join on them shuffles only the other side."""
    spark = frame.sparkSession
    name = f"depotlens_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = create_zstd_writer(frame.repartition(n_buckets, *keys)).bucketBy(
        n_buckets, *keys
    )
    writer.saveAsTable(name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed = spark.table(name)
    # Safe to drop the catalog entry: the DataFrame retains the bucket spec, and external table files are not deleted.
    spark.sql(f"DROP TABLE {name}")
    return bucketed


def materialize_if_large(frame: DataFrame, source: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless ``source`` is small enough to broadcast, where the write would not pay off."""
    return frame if fits_in_broadcast(source) else materialize(frame, compact=True)


def materialize_summary(frame: DataFrame) -> DataFrame:
    """Materialize a small aggregate on the driver, falling back to Parquet above ``SUMMARY_ROW_LIMIT`` rows."""
    head = frame.limit(SUMMARY_ROW_LIMIT + 1).toArrow()
    if head.num_rows > SUMMARY_ROW_LIMIT:
        return materialize(frame)
    return frame.sparkSession.createDataFrame(head, frame.schema)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its size and scanning it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def iter_row_batches(frame: DataFrame, size: int) -> Iterator[tuple[Row, ...]]:
    """Iterate over a parameter table, such as sites, in batches of up to ``size`` rows. One batch is typical."""
    head = frame.take(size + 1)
    return batched(head if len(head) <= size else frame.toLocalIterator(), size)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_labels(label: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column ``label`` that holds each row's source name."""
    return union_all(
        frame.select(lit(name).alias(label), "*") for name, frame in frames.items()
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quote_identifier(name))


def with_computed(frame: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter on it. A generator prevents this.
    """
    temp_names = {name: f"_computed_{index}" for index, name in enumerate(columns)}
    values = struct(*[expr.alias(temp_names[name]) for name, expr in columns.items()])
    computed = frame.select("*", inline(array(values)))
    return computed.withColumns({name: col(temp_names[name]) for name in columns}).drop(
        *temp_names.values()
    )


def with_scalar_columns(frame: DataFrame, *scalar_frames: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row, using scalar subqueries instead of a join."""
    for scalar_frame in scalar_frames:
        subquery = scalar_frame.select(struct("*")).scalar()
        frame = (
            frame.withColumn("_figures", subquery)
            .select("*", "_figures.*")
            .drop("_figures")
        )
    return frame


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small stages do not leave the cluster idle.

    Exceptions are raised only after all actions finish, so no write is still in progress when the caller resumes.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[T](
    spark: SparkSession, action: Callable[[str], T], names: Sequence[str]
) -> dict[str, T]:
    """Run ``action`` concurrently for each name and return the results keyed by name."""
    return dict(
        zip(
            names,
            run_concurrently(spark, *[partial(action, name) for name in names]),
            strict=True,
        )
    )
