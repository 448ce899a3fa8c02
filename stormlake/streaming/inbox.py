"""Landing directories for streaming input, and helpers for running streams over the available data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stormlake.sources.storage import parquet_writer

# RocksDB keeps state on executor disks instead of the heap. With changelog checkpointing, each batch
# uploads only its state changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """An append-only landing directory of Parquet files."""

    spark: SparkSession
    folder: str
    schema: str

    def deliver(self, df: DataFrame) -> None:
        """Append rows as new files."""
        parquet_writer(df).save(self.folder, mode="append")

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the directory as a stream with the declared schema, oldest files first."""
        reader = self.spark.readStream.schema(self.schema)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.folder)


def create_catch_up_session(
    spark: SparkSession, large_state: bool = False
) -> SparkSession:
    """Create a session with the caller's configuration, tuned for streams that process their backlog and stop.

    No-data micro-batches are disabled: they would only evict state, which the next run does anyway. Streams
    whose state grows with their history must set ``large_state`` from their first run onward.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in LARGE_STATE_CONF.items() if large_state else ():
        session.conf.set(key, value)
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    return session


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
