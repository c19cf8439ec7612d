"""Merge-on-read tables that support upserts by writing only the changed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import StructType

from depotlens.operators.frames import (
    column,
    create_zstd_writer,
    literal_frame,
    union_all,
)
from depotlens.operators.joins import join_lookup
from depotlens.sources import files
from depotlens.sources.commits import ManifestLog, new_slot_name, list_unused_slots

# A layer is compacted with all newer layers once their total row count reaches this multiple of its own.
COMPACTION_RATIO = 3


@dataclass(frozen=True)
class LayeredTable:
    """A table of Parquet layers, where rows in newer layers supersede rows with the same key in older ones.

    Each upsert adds a layer. Compaction is size-tiered, so the layer count and write amplification both grow
    logarithmically with table size. The manifest is committed last, so updates are atomic and snapshots that are
    already open stay readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._manifests.latest() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The base layer is not shuffled if the newer layers are small."""
        if not (manifests := self._manifests.recent(1)):
            raise FileNotFoundError(f"no layered table at {self.path}")
        return self._visible(manifests[0], manifests[0]["layers"])

    def upsert(self, df: DataFrame, key: str | None) -> None:
        """Upsert rows, replacing all stored rows with matching keys. Rows with a null key or no key are appended.

        The first call sets the schema and key. Columns missing from later writes are read as null. A missing key
        column or a type mismatch raises ``ValueError`` and leaves the table unchanged.
        """
        manifests = self._manifests.recent(1)
        manifest = (
            manifests[0]
            if manifests
            else {"schema": df.schema.jsonValue(), "key": key, "layers": []}
        )
        self._check_fit(manifest, df, key)
        layers = [layer for layer in [*manifest["layers"], self._write(df)] if layer[1]]
        sizes = [n_rows for _, n_rows in layers]
        compactable = [
            i
            for i, size in enumerate(sizes)
            if COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
        ]
        if compactable:
            to_compact = slice(compactable[0], None)
            layers[to_compact] = [
                self._write(
                    self._visible(manifest, layers[to_compact]).hint("rebalance")
                )
            ]
        self._manifests.append(manifest | {"layers": layers})

    def obsolete_folders(self, kept_versions: int = 2) -> list[str]:
        """List directories that no retained version references. They are safe to delete when no update is running."""
        used = {
            slot
            for version in self._manifests.recent(max(kept_versions, 1))
            for slot, _ in version["layers"]
        }
        return list_unused_slots(self.spark, self.path, used)

    def _check_fit(self, manifest: dict, df: DataFrame, key: str | None) -> None:
        """Validate the key and types. A mismatched layer could be written but would break later reads and compaction."""
        if key != manifest["key"]:
            raise ValueError(f"the key of {self.path} is {manifest['key']}, not {key}")
        if key is not None and key not in df.columns:
            raise ValueError(f"the rows for {self.path} lack its key {key}")
        types = {
            field.name.lower(): field.dataType.simpleString()
            for field in StructType.fromJson(manifest["schema"])
        }
        for name, dtype in df.dtypes:
            if (expected := types.get(name.lower(), dtype)) != dtype:
                raise ValueError(f"in {self.path}, {name} is {expected}, not {dtype}")

    def _visible(self, manifest: dict, layers: list) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        key = manifest["key"]
        layer_dfs = [
            self.spark.read.schema(schema).parquet(files.child_path(self.path, slot))
            for slot, _ in layers
        ]
        if len(layer_dfs) < 2 or key is None:
            return union_all(layer_dfs or [literal_frame(self.spark, [], schema)])
        indexed_dfs = [
            layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layer_dfs)
        ]
        latest_layer_df = (
            union_all(indexed_dfs[1:])
            .groupBy(column(key))
            .agg(F.max("_layer").alias("_highest"))
        )
        joined_df = join_lookup(union_all(indexed_dfs), latest_layer_df, key, "left")
        return joined_df.filter(col("_layer") >= zeroifnull("_highest")).select(
            *map(column, schema.names)
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        observation, slot = Observation(), new_slot_name()
        observed_df = df.observe(observation, count(lit(1)).alias("n_rows"))
        create_zstd_writer(observed_df).parquet(files.child_path(self.path, slot))
        return slot, observation.get["n_rows"]

    @property
    def _manifests(self) -> ManifestLog:
        return ManifestLog(self.spark, self.path)
