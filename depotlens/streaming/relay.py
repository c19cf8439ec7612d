"""Two-step streaming jobs: one query replans each micro-batch, and a second, stateful query consumes its output.

A streaming plan is fixed at startup, so it cannot adapt to keys that become hot later. ``foreachBatch`` code can, but
cannot be followed by stateful operators. A relay stages its output as a new stream, which makes them available again.
"""

import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depotlens.operators.frames import create_zstd_writer
from depotlens.sources import files

_POLL_SECONDS = 0.2


class Relay:
    """A Parquet staging area for micro-batches. Each is committed by an atomic rename, only once even if retried."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark, self._schema = spark, schema
        self._drafts = files.child_path(folder, "drafts")
        self._batches = files.child_path(folder, "batches")
        files.make_folder(spark, self._batches)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self._spark, self._path(batch_id))

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch. It must not have been committed already."""
        temp_path = files.child_path(self._drafts, uuid.uuid4().hex)
        create_zstd_writer(df).parquet(temp_path)
        files.rename(self._spark, temp_path, self._path(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [self._batches] if batch_ids is None else map(self._path, batch_ids)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read committed batches as a stream."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._batches, recursiveFileLookup=True
        )

    def _path(self, batch_id: int) -> str:
        return files.child_path(self._batches, str(batch_id))


@dataclass(frozen=True)
class QueryPair:
    """A job's two streaming queries, awaited and stopped as a unit."""

    first: StreamingQuery
    second: StreamingQuery

    @property
    def isActive(self) -> bool:
        """Whether both queries are running."""
        return self.first.isActive and self.second.isActive

    def processAllAvailable(self) -> None:
        """Block until both queries have processed all available input."""
        self.first.processAllAvailable()
        self.second.processAllAvailable()

    def stop(self) -> None:
        """Stop both queries."""
        self.first.stop()
        self.second.stop()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for either query to terminate, then stop the other and raise any failure.

        Returns False if ``timeout`` seconds elapse first.
        """
        start_time = time.monotonic()
        while self.isActive:
            if timeout is not None and time.monotonic() - start_time >= timeout:
                return False
            time.sleep(_POLL_SECONDS)
        self.stop()
        self.first.awaitTermination()
        self.second.awaitTermination()
        return True


Job = StreamingQuery | QueryPair
