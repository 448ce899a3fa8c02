"""An append-only table written in numbered batches, with automatic compaction."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormlake.sources import storage

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table of numbered batches, stored in directories named ``<first>-<last>``.

    Readers see only committed batches, and rewriting the latest batch ID overwrites that batch. A
    job that restarts and replays its last batch therefore neither loses nor duplicates rows.

    Compaction is tiered: every ``fan_in`` batches are merged into one directory, every ``fan_in`` of
    those are merged again, and so on, with ``fold`` dropping superseded rows. The source directories
    are retained for in-flight readers and removed from the log at the next compaction. After n batches,
    each row has been written O(log n) times, and a reader lists and opens O(log n) directories.
    """

    spark: SparkSession
    path: str
    schema: str
    fan_in: int = 16
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def unused(self) -> str:
        """The quarantine path for obsolete directories written by an earlier run."""
        return f"{self.path}/{storage.UNUSED}"

    def spans(self) -> list[tuple[int, int]]:
        """Return the fewest stored ``(first, last)`` ranges that cover all committed batches, in ascending order."""
        spans = []
        for first, last in sorted(self._stored(), key=lambda span: (span[0], -span[1])):
            if not spans or first > spans[-1][1]:
                spans.append((first, last))
        return spans

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Stage and commit a batch."""
        self.stage(batch_id, df)
        self.publish(batch_id)

    def stage(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch without making it visible to readers."""
        self._write(batch_id, batch_id, df.selectExpr("*", f"{batch_id}L AS batch"))

    def publish(self, batch_id: int) -> None:
        """Commit a staged batch and compact any batch ranges that it completes."""
        self._mark(batch_id, batch_id)
        if (batch_id + 1) % self.fan_in == 0:
            self._drop_compacted(before=batch_id)
        span_size = 1
        while (batch_id + 1) % (span_size * self.fan_in) == 0:
            first = batch_id + 1 - span_size * self.fan_in
            source_spans = [
                (start, start + span_size - 1)
                for start in range(first, batch_id + 1, span_size)
            ]
            if not self._stored().issuperset(source_spans):
                return
            df = self._read(source_spans)
            self._write(
                first, batch_id, (self.fold(df) if self.fold else df).hint("rebalance")
            )
            self._mark(first, batch_id)
            span_size *= self.fan_in

    def read(self, before: int | None = None) -> DataFrame:
        """Read committed batches with a ``batch`` column, optionally only those with an ID below ``before``."""
        df = self._read(self.spans())
        return df if before is None else df.filter(f"batch < {before}")

    def _stored(self) -> set[tuple[int, int]]:
        commit_markers = storage.glob_relative_paths(
            self.spark, self.path, f"*-*/{_COMPLETE}"
        )
        return {
            tuple(map(int, marker.partition("/")[0].split("-")))
            for marker in commit_markers
        }

    def _drop_compacted(self, before: int) -> None:
        """Remove or quarantine directories covered by a compacted range that ends before the given batch ID."""
        active_spans = self.spans()
        for first, last in self._stored().difference(active_spans):
            if any(
                start <= first and last <= end < before for start, end in active_spans
            ):
                storage.remove_or_quarantine_dir(
                    self.spark, self._folder(first, last), self.unused
                )

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not spans:
            return storage.empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self._folder(*span) for span in spans)
        )

    def _write(self, first: int, last: int, df: DataFrame) -> None:
        storage.write_parquet_dir(df, self._folder(first, last), self.unused)

    def _mark(self, first: int, last: int) -> None:
        storage.write_text_atomically(
            self.spark, f"{self._folder(first, last)}/{_COMPLETE}"
        )

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/{first}-{last}"
