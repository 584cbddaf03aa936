"""Base class for streaming consumers, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.sampling import split_by_range
from txnrisk.operators.skew import exclude_existing_keys
from txnrisk.sources.scratch import short_lived_staging, stage
from txnrisk.sources.workspace import Workspace

# Late rows must not be dropped, so state never expires. RocksDB stores it off-heap and checkpoints only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


class Consumer(ABC):
    """A streaming query that stores its checkpoint and tables in one workspace.

    ``process`` appends to tables using the batch ID as the version, and reads only earlier versions.
    This makes retries idempotent: a batch rerun after a restart sees the same state and writes no duplicates.
    """

    output_mode = "append"

    def __init__(self, workspace: Workspace):
        self.folder = workspace

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply native streaming transformations before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, forwarding ``trigger`` to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df, batch_id):
            # Spark only commits state for a fully evaluated batch, so stage it even if a retry has nothing to write.
            with short_lived_staging():
                self.process(stage(batch_df), batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        with _temporary_state_settings(stream_df.sparkSession):
            return (
                writer.option("checkpointLocation", self.folder.path("checkpoint"))
                .trigger(**trigger)
                .start()
            )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def replay(self, df: DataFrame, key_col: str, num_chunks: int) -> int:
        """Replay a table as a stream in ascending ``key_col`` order and return the number of new rows.

        A table's files are unordered, so rows are appended to an inbox table in chunks of consecutive key
        ranges, and the query resumes from its checkpoint after each chunk. Only committed chunks are read.
        Rows whose key is already in the inbox are skipped; all others are processed, even if out of order.
        """
        inbox = self.folder.table("inbox")
        reader = self.folder.spark.readStream.schema(df.schema)

        def consume_latest_chunk():
            # A glob pattern allows the source path to differ from the one last used with this checkpoint.
            self.drain(reader.parquet(f"{inbox.folder_of(inbox.next_number() - 1)}*"))

        if inbox.exists():
            consume_latest_chunk()
            df = stage(exclude_existing_keys(df, inbox.read(), [key_col]))
            if df.isEmpty():
                return 0
        for chunk_df in split_by_range(df, key_col, num_chunks):
            inbox.append(chunk_df)
            consume_latest_chunk()
        return df.count()


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set on the session. Queries started in this context keep a copy."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
