"""Streaming sink that appends to a stored table using the same commit protocol as batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stormlake.sources.stored import MAX_FILE_ROWS, Batch, Table

# Spark persists the query ID in the checkpoint, so it has the same lifetime as the batch IDs.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MaintenancePolicy:
    """Compaction and retention settings for the small files that a stream writes.

    The table is compacted once per ``every`` micro-batches. If ``keep_versions`` is set, superseded versions
    are then expired, retaining that many of the latest. Retain at least one if there may be concurrent readers.
    """

    every: int = 64
    max_file_rows: int = MAX_FILE_ROWS
    keep_versions: int | None = None

    def apply(self, table: Table) -> None:
        """Compact the table and, if ``keep_versions`` is set, expire old versions."""
        table.compact(self.max_file_rows)
        if self.keep_versions is not None:
            table.expire(self.keep_versions)


def append_to_table(
    stream_df: DataFrame, table: Table, maintenance: MaintenancePolicy | None = None
) -> DataStreamWriter:
    """Append each micro-batch exactly once, even if it is replayed after a restart.

    Unlike Spark's file sink, this keeps no metadata log of output files. Multiple streams and batch jobs can
    therefore share a table, and any of them may merge into it or compact it between micro-batches.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        if query_id is None:
            raise RuntimeError(
                "a batch cannot tell its stream; leave PYSPARK_PIN_THREAD on"
            )
        if not table.append(batch_df, Batch(query_id, batch_id)):
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        if maintenance and (batch_id + 1) % maintenance.every == 0:
            maintenance.apply(table)

    return stream_df.writeStream.foreachBatch(commit_batch)
