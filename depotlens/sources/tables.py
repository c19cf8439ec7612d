"""Partitioned Parquet tables with partition-level updates."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from depotlens.operators.frames import literal_frame
from depotlens.operators.joins import join_lookup
from depotlens.sources import files

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by one low-cardinality column of simple values, such as months.

    Any Spark reader can read it. Concurrent writers are not supported.

    An update stages its new partitions in a hidden subdirectory and records them in a journal before overwriting any
    existing partition. If it is interrupted, the next update completes it first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not files.exists(self.spark, self.path):
            return literal_frame(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(self._gathered(df), "static").parquet(self.path)

    def replace_partition(self, value: str | int | None, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of ``df``, emptying it if there are none."""
        self._finish_update()
        self._update([value], df.filter(col(self.partition).eqNullSafe(value)))

    def merge(
        self,
        changes: DataFrame,
        key: str,
        *,
        keep: str | None = None,
        keys_move: bool = True,
    ) -> None:
        """Upsert ``changes`` by key. If ``keep`` names a column, keys for which it is not true are deleted instead.

        ``changes`` must have one row per key and is evaluated several times. Only affected partitions are rewritten.
        Pass ``keys_move=False`` if keys never change partition, to skip looking up their current partitions.
        """
        self._finish_update()
        existing, keys = self.read(), changes.select(key)
        upserts = (changes.filter(keep) if keep else changes).select(*self.schema.names)
        affected = changes
        if keys_move:
            affected = upserts.unionByName(
                join_lookup(existing, keys, key, "left_semi")
            )
        partitions = [
            value for (value,) in affected.select(self.partition).distinct().collect()
        ]
        if not partitions:
            return
        partition_col = col(self.partition)
        in_partitions = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        to_rewrite = existing.filter(
            in_partitions | (partition_col.isNull() & lit(None in partitions))
        )
        self._update(
            partitions,
            upserts.unionByName(join_lookup(to_rewrite, keys, key, "left_anti")),
        )

    def _update(self, partitions: list, df: DataFrame) -> None:
        self._writer(self._gathered(df), "static").parquet(self._staging)
        files.write_text(self.spark, self._journal, json.dumps(partitions))
        self._finish_update()

    def _finish_update(self) -> None:
        """Copy the staged partitions into the table if the journal records a pending update."""
        try:
            pending_partitions = json.loads(
                files.read_text(self.spark, self._journal) or "[]"
            )
        except json.JSONDecodeError:
            # The update was interrupted while writing the journal, so the table is still unmodified.
            return
        if not pending_partitions:
            return
        self._writer(
            self.spark.read.schema(self.schema).parquet(self._staging), "dynamic"
        ).parquet(self.path)
        for value in pending_partitions:
            if not files.exists(self.spark, self._folder(self._staging, value)):
                # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
                empty_df = literal_frame(self.spark, [], self.schema).drop(
                    self.partition
                )
                empty_df.write.mode("overwrite").parquet(self._folder(self.path, value))
        files.write_text(self.spark, self._journal, "[]")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance to write few files per partition. Unlike ``repartition``, this splits oversized partitions."""
        return df.select(*self.schema.names).hint("rebalance", self.partition)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(self.partition)
        )

    def _folder(self, table_path: str, value: str | int | None) -> str:
        return files.child_path(
            table_path,
            f"{self.partition}={_NULL_PARTITION if value is None else value}",
        )

    @property
    def _staging(self) -> str:
        return files.child_path(files.child_path(self.path, "_update"), "staged")

    @property
    def _journal(self) -> str:
        return files.child_path(files.child_path(self.path, "_update"), "pending.json")
