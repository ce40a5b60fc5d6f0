"""Storage for a streaming job's tables and checkpoints."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.session import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    setting,
    small_tasks,
)
from quotemill.sinks.stored_table import WriteId, StoredTable

_POLL_SECONDS = 1
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamStore:
    """Stores tables and checkpoints in one folder so they can be retained, moved and restored together."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return posixpath.join(self._folder, name)

    def table(self, name: str, schema: str) -> StoredTable:
        """Return the stored table ``name``, which is empty until the first micro-batch is written."""
        return StoredTable(self._spark, self.path(name), schema)

    def run(self, every: str | None, **writers: DataStreamWriter) -> None:
        """Run a streaming query for each writer, resuming from the checkpoint with the same name.

        Without ``every``, the queries stop after processing all available input. With a trigger interval such as
        ``"1 minute"``, they run until any query stops or fails. The state store defaults to RocksDB
        unless the session configures another provider.
        """
        queries = []
        try:
            for name, writer in writers.items():
                queries.append(self._start(name, writer, every))
            should_stop = any if every else all
            while not should_stop(
                [query.awaitTermination(_POLL_SECONDS) for query in queries]
            ):
                continue
        finally:
            for query in queries:
                query.stop()

    def _start(
        self, name: str, writer: DataStreamWriter, every: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_path = posixpath.join(self._folder, "_checkpoints", name)
        # A stream has one state store per shuffle partition and writes files for each in every micro-batch.
        with (
            small_tasks(self._spark),
            setting(
                self._spark,
                SHUFFLE_PARTITIONS,
                str(get_fixed_partition_count(self._spark)),
            ),
            setting(
                self._spark,
                _STATE_STORE_SETTING,
                self._spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE),
            ),
        ):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def create_batch_writer(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, WriteId], None],
    *tables: StoredTable
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` with the rows inserted or updated in each micro-batch.

    Spark replays the in-flight batch after a crash. To stay idempotent, ``write_batch`` must pass the write ID
    to every write to ``tables`` so that already committed writes are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_id = WriteId("stream", batch_id)
        committed = [table.holds(write_id) for table in tables]
        if any(committed):
            # Force evaluation: skipped writes don't consume the batch, and Spark only commits state when it is consumed.
            batch_df.write.format("noop").mode("append").save()
        if not all(committed):
            write_batch(batch_df, write_id)

    return updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
