"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallycart.sources.outputs import Outputs

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one output directory and resumes from it on restart.

    No job uses a watermark, because late data must never be dropped.
    """

    def __init__(self, outputs: Outputs) -> None:
        self.outputs = outputs
        self._held: list[DataFrame] = []

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations run in update mode and emit only changed rows."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its tables, as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as ``processingTime="1 minute"``."""
        _use_rocksdb_state_store(stream_df.sparkSession)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                self.outputs.child("progress").path(type(self).__name__),
            )
            .foreachBatch(self._run_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def hold(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df`` until the current micro-batch ends, leaving no files in the shared directory."""
        self._held.append(df.persist())
        df.count()
        return df

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            self.write_batch(self.hold(batch_df), batch_id)
        finally:
            while self._held:
                self._held.pop().unpersist()


def _use_rocksdb_state_store(spark: SparkSession) -> None:
    """Replace the default state store with RocksDB: state per customer, order or line outgrows the executor heap."""
    if spark.conf.get(_PROVIDER).endswith("HDFSBackedStateStoreProvider"):
        for name, value in _ROCKSDB.items():
            spark.conf.set(name, value)
