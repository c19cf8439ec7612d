"""Document collections with one document per row, fully overwritten on each publish."""

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    count,
    lit,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from depotlens.errors import PublishError
from depotlens.functions.numbers import finite_or_null
from depotlens.functions.times import format_timestamp
from depotlens.operators.frames import column, union_with_labels, map_concurrently
from depotlens.sources import files
from depotlens.sources.compression import get_text_write_options

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DocumentStore:
    """A store with one subdirectory per collection, in JSON Lines or any other format that Spark can write.

    ``{collection}`` in an option value is replaced with the collection name, so the format can be a database connector.
    Large JSON collections are gzipped unless the ``compression`` option is set; use 'none' to disable compression.
    """

    spark: SparkSession
    folder: str
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, collections: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite each collection with its DataFrame and return the document count per collection.

        An empty DataFrame clears its collection. If a write fails, ``PublishError`` is raised after the other writes
        finish and ``status`` reports the failure. Publishing is idempotent, so a failed run can be fixed by retrying.
        """
        counts: dict[str, int] = {}
        targets = self._targets(collections)

        def write_collection(name: str) -> None:
            counts[name] = self._replace(name, collections[name], targets[name])
            logger.info("collection %s now holds %d documents", name, counts[name])

        def write_status(state: str) -> None:
            unfinished = [name for name in collections if name not in counts]
            status = {"state": state, "documents": counts, "unfinished": unfinished}
            files.write_text(
                self.spark, self._status_file, json.dumps(status, sort_keys=True)
            )

        write_status("running")
        try:
            map_concurrently(self.spark, write_collection, list(collections))
        except Exception as error:
            write_status("failed")
            raise PublishError(
                f"not replaced: {', '.join(self.status()['unfinished'])}"
            ) from error
        self._switch_to(targets, counts)
        write_status("complete")
        return {name: counts[name] for name in collections}

    def status(self) -> dict | None:
        """Return the status of the last publish: its ``state``, ``documents`` counts and ``unfinished`` collections.

        Collections are only consistent with each other when the state is 'complete'.
        """
        text = files.read_text(self.spark, self._status_file)
        return json.loads(text) if text else None

    def path(self, name: str) -> str:
        """Return the directory of a collection."""
        return files.child_path(self.folder, name)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a collection as a DataFrame."""
        return self.spark.read.options(**self._options(name)).load(
            self.path(name), self.format, schema
        )

    def documents(self, name: str) -> DataFrame:
        """Read a collection as single-line JSON strings in a ``document`` column."""
        if self.format == "json":
            return (
                self.spark.read.options(**self._options(name))
                .text(self.path(name))
                .toDF("document")
            )
        return self.read(name).select(
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("document")
        )

    def counts(self, *names: str) -> DataFrame:
        """Read back each ``collection`` and return its document count as ``n_documents``."""
        count_dfs = {
            name: self.documents(name).agg(count("*").alias("n_documents"))
            for name in names
        }
        return union_with_labels("collection", count_dfs)

    def _targets(self, names: Collection[str]) -> dict[str, str]:
        return {name: self.path(name) for name in names}

    def _switch_to(self, targets: Mapping[str, str], counts: Mapping[str, int]) -> None:
        """Do nothing: collections written in place are visible without a commit step."""

    def _replace(self, name: str, df: DataFrame, target: str) -> int:
        observation = Observation()
        observed_df = as_documents(df).observe(
            observation, count(lit(1)).alias("n_documents")
        )
        writer = observed_df.write
        if self.format == "json" and "compression" not in map(str.lower, self.options):
            writer = writer.options(**get_text_write_options(df))
        writer.options(**self._options(name)).save(target, self.format, "overwrite")
        return observation.get["n_documents"]

    def _options(self, name: str) -> dict[str, str]:
        resolved = {
            key: str(value).replace("{collection}", name)
            for key, value in self.options.items()
        }
        return (
            {"ignoreNullFields": "false", **resolved}
            if self.format == "json"
            else resolved
        )

    @property
    def _status_file(self) -> str:
        return files.child_path(self.folder, "_publish_status.json")


def as_documents(df: DataFrame) -> DataFrame:
    """Make a DataFrame JSON-safe by recursively converting timestamps to strings and non-finite numbers to null."""
    return df.select(
        *[
            _to_json_safe(column(col.name), col.dataType).alias(col.name)
            for col in df.schema
        ]
    )


def _to_json_safe(value: Column, dtype: DataType) -> Column:
    match dtype:
        case TimestampType() | TimestampNTZType():
            return format_timestamp(value)
        case DoubleType() | FloatType():
            return finite_or_null(value)
        case ArrayType():
            return transform(
                value, lambda element: _to_json_safe(element, dtype.elementType)
            )
        case MapType():
            return transform_values(
                value, lambda _, entry: _to_json_safe(entry, dtype.valueType)
            )
        case StructType():
            fields = [
                _to_json_safe(value[child.name], child.dataType).alias(child.name)
                for child in dtype
            ]
            return when(value.isNotNull(), struct(*fields))
    return value
