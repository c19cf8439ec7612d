"""Streaming file sources, and sinks that can be interrupted at any point without losing or duplicating data."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from depotlens.operators.frames import create_zstd_writer, literal_frame
from depotlens.session import temporary_settings
from depotlens.sources import files
from depotlens.sources.layers import LayeredTable
from depotlens.sources.schemas import SCHEMAS
from depotlens.sources.scratch import new_scratch_path, scratch_scope
from depotlens.sources.tables import PartitionedTable
from depotlens.streaming.relay import Job, QueryPair, Relay

# RocksDB spills state that outgrows the heap to disk, changelog checkpointing uploads only each batch's changes,
# and join state format 3 uses one store per partition instead of four.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_query_start_lock = threading.Lock()


def read_table_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a shop table's Parquet files recursively from ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


@dataclass(frozen=True)
class Destination:
    """The output table, checkpoint location and trigger settings of a streaming job."""

    table: str
    """The path of the output table, either plain Parquet or a ``LayeredTable``."""
    checkpoint: str
    """The checkpoint directory for the job's progress and state. Must be accessible to every executor."""
    interval: str | None = None
    """The trigger interval, such as '5 minutes'. If unset, the job processes the available data and stops."""
    state_partitions: int | None = None
    """The number of state partitions, fixed on the first run. Defaults to the session's shuffle partitions."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the output table."""
        layered = LayeredTable(spark, self.table)
        return layered.read() if layered.exists() else spark.read.parquet(self.table)

    def relay(self, spark: SparkSession, name: str, schema: StructType | str) -> Relay:
        """Create a ``Relay`` under the checkpoint directory."""
        return Relay(spark, files.child_path(self.checkpoint, name), schema)

    def in_two_steps(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame],
        relay: Relay,
        start_query: Callable[[DataFrame], StreamingQuery],
    ) -> Job:
        """Stage each ``transform(batch, batch_id)`` result in the relay, and call ``start_query`` on its stream.

        Without a trigger interval, the first query has processed all available data by the time this returns.
        """

        def stage_batch(batch: DataFrame, batch_id: int) -> None:
            if not relay.has(batch_id):
                relay.put(batch_id, transform(batch, batch_id))

        first_step = replace(
            self, checkpoint=files.child_path(self.checkpoint, "first-step")
        )
        first_query = first_step._each_batch(stream, "append", stage_batch)
        try:
            if self.interval:
                return QueryPair(first_query, start_query(relay.stream()))
            first_query.awaitTermination()
            return start_query(relay.stream())
        except BaseException:
            first_query.stop()
            raise

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Append each row of a stream to the table exactly once."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", self.table),
        )

    def upsert(
        self, aggregates: DataFrame, key: str, partition_col: str
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregate into the table after each batch.

        The rows hold totals rather than deltas, so batch retries are idempotent.
        """

        def upsert_batch(updates: DataFrame, _: int) -> None:
            table = PartitionedTable(
                updates.sparkSession, self.table, updates.schema, partition_col
            )
            table.merge(updates, key, keys_move=False)
            if not files.exists(table.spark, self.table):
                # Readers need a file to infer the schema from, even when the table is empty.
                table.replace_partition(None, updates)

        return self._each_batch(aggregates, "update", upsert_batch)

    def upsert_in_layers(self, aggregates: DataFrame, key: str) -> StreamingQuery:
        """Like ``upsert``, but write only the updated rows. Suited to large tables with scattered updates."""
        table = LayeredTable(aggregates.sparkSession, self.table)
        return self._each_batch(
            aggregates, "update", lambda updates, _: table.upsert(updates, key)
        )

    def refresh(
        self, aggregates: DataFrame, finalize: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Overwrite the table after each batch from the complete output of a small streaming aggregate."""
        return self._each_batch(
            aggregates,
            "complete",
            lambda batch, _: _overwrite(finalize(batch), self.table),
        )

    def fold(
        self,
        stream: DataFrame,
        mode: str,
        state_schema: StructType,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        finalize: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Update a state table with ``combine(state, batch)`` on each batch, and write ``finalize(state)`` as output.

        State alternates between two directories, so a retried batch can still read the previous batch's state.
        """

        def state_path(batch_id: int) -> str:
            return files.child_path(self.checkpoint, f"carried-{batch_id % 2}")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            read_state = spark.read.schema(state_schema).parquet
            state = (
                read_state(state_path(batch_id - 1))
                if batch_id
                else literal_frame(spark, [], state_schema)
            )
            _overwrite(combine(state, batch), state_path(batch_id))
            _overwrite(finalize(read_state(state_path(batch_id))), self.table)

        return self._each_batch(stream, mode, process_batch)

    def _each_batch(
        self, stream: DataFrame, mode: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        spark = stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Materialize the batch first, since every action would rerun its stateful operators. Read it back in
            # the caller's session, because adaptive query execution is disabled in the query's own session.
            with scratch_scope(spark):
                batch_path = new_scratch_path(spark, "batch")
                create_zstd_writer(batch).parquet(batch_path)
                handler(spark.read.schema(batch.schema).parquet(batch_path), batch_id)

        return self._start(
            spark, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if files.qualify_path(spark, self.checkpoint).startswith("file:"):
            settings |= _MOUNTED_FOLDER_SETTINGS
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts, so they can be restored immediately.
        with _query_start_lock, temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
