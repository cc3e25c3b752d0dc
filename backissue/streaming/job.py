"""Base class for streaming jobs that handles the output table, checkpoint and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from backissue.session import set_defaults
from backissue.sources.dataset import Dataset
from backissue.sources.table import Table

STATE_PARTITIONS = 200

# State grows unbounded without a watermark, so store it on disk in RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams the ``inputs`` tables from ``source`` into an output table under ``location``.

    All state is stored under ``location``, so a new instance resumes where the last one stopped.
    """

    inputs: tuple[str, ...]
    schema: StructType
    key: tuple[str, ...]

    def __init__(self, source: Dataset, location: str):
        self.inbox = source
        self.location = location
        self.table = Table(source.spark, f"{location}/table", self.schema, self.key)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame, which runs in update output mode."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch from :meth:`stream` to the table. This must be idempotent."""
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def frozen(self, name: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of ``df`` from the job's first run, so restarts don't alter results."""
        table = Table(self.inbox.spark, f"{self.location}/{name}", df.schema)
        if not table.version().number:
            table.overwrite(df)
        return table.read()

    def start(
        self,
        interval_seconds: float | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start the query with the given trigger interval, or with ``availableNow`` if it is None.

        ``state_partitions`` applies unless the session sets its shuffle partitions. The checkpoint
        fixes the partition count on the first run, so size it for the expected data volume.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id)
            self.table.release()

        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(process_batch)
        )
        if interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_seconds} seconds")

        # The query copies the session config at startup, so these settings can be unset right away.
        spark = self.inbox.spark
        partition_conf = {"spark.sql.shuffle.partitions": state_partitions}
        applied_keys = set_defaults(spark, _STATE_SETTINGS | partition_conf)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    def catch_up(self, state_partitions: int = STATE_PARTITIONS) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(None, state_partitions).awaitTermination()
