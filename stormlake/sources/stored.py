"""Crash-safe Parquet tables with overwrite, merge, upsert and append for batch and streaming jobs."""

import json
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from stormlake.functions import named_columns
from stormlake.sources import storage

MAX_FILE_ROWS = 1_000_000

_PLAN = "_SWITCH"
_RETIRED = "_RETIRED"
_FINISHED = "_FINISHED"
_FILE_SINK_LOG = "_spark_metadata"

_write_locks: dict[str, threading.RLock] = {}


class Batch(NamedTuple):
    """A batch ID for idempotent writes. Each writer, such as a stream, uses increasing numbers and may replay them."""

    writer: str
    number: int


@dataclass(frozen=True)
class Table:
    """A Snappy-compressed Parquet table with a declared schema and no transaction log.

    Batch and streaming writes share one commit protocol. Data is written once, to the staging directory
    ``<path>.next``, so a failed write leaves the table unchanged. A manifest then commits the write, and
    files are renamed into place. If the job fails during those renames, ``read`` already returns the
    committed data, and the next write completes the renames first. The manifest also records each writer's
    last ``Batch``, so a replayed batch is skipped even if its rows have since been changed or deleted.

    Replaced data is archived under ``<path>.replaced`` until ``expire`` removes it. Writes from threads of
    one application are serialized, but only one application may write at a time. Rows are shuffled into
    evenly sized files; disable ``rebalance`` if the input is already balanced.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return (
            storage.exists(self.spark, self.path)
            or self._note_in(self.staging) is not None
        )

    def read(self) -> DataFrame:
        """Read the table with its declared types, partition columns last. A missing table reads as empty."""
        if (manifest := self._note_in(self.staging)) is None:
            return self._scan()
        staged_df = self._reader().parquet(self.staging)
        if manifest["partitions"] is None:
            return staged_df
        if not manifest["partitions"] or self._has_retired():
            return self._scan().unionByName(staged_df)
        if not (
            retained_dirs := set(self._partition_folders(self.path)).difference(
                manifest["partitions"]
            )
        ):
            return staged_df
        retained_df = (
            self._reader()
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{d}" for d in retained_dirs))
        )
        return retained_df.unionByName(staged_df)

    def file_rows(self) -> DataFrame:
        """Return the partition columns, ``file`` and ``rows`` count of each data file.

        Only the table's single writer should call this.
        """
        return self._rows_per_file(*self.partition_by)

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        """Append rows atomically and return True, or return False if ``batch`` was already committed.

        New files accumulate alongside each partition's existing files until ``compact`` merges them.
        """
        with self._turn():
            if batch and batch.number <= self._last_batches().get(batch.writer, -1):
                return False
            self._write(self.to_stored(df))
            self._switch((), batch)
            return True

    def compact(self, max_file_rows: int = MAX_FILE_ROWS) -> int:
        """Rewrite partitions with too many or oversized files, and return the number of partitions rewritten.

        A partition that needs n files of ``max_file_rows`` rows is skipped if it has fewer than 2n files
        and none exceeds the limit. Otherwise its rows are distributed evenly across n writers. Each writer
        leaves at most one partially filled file, so compacting again is a no-op.
        """
        if max_file_rows < 1:
            raise ValueError("a file must be allowed a row")
        with self._turn():
            if not (target_file_counts := self._files_needed(max_file_rows)):
                return 0
            map_entries = ", ".join(
                f"{partition_id}L, {count}"
                for partition_id, count in target_file_counts.items()
            )
            num_writers_expr = f"element_at(map({map_entries}), {self._partition_id})"
            # Hashing the file path and row index spreads duplicate rows evenly and is deterministic on task retry.
            writer_id_expr = f"pmod(xxhash64(_metadata.file_path, _metadata.row_index), {num_writers_expr})"
            repartitioned_df = (
                self._scan()
                .filter(self._is_partition(target_file_counts))
                .selectExpr("*", f"{writer_id_expr} AS _writer")
                .repartition(*self.partition_by, "_writer")
            )
            self._save(
                repartitioned_df.drop("_writer"), maxRecordsPerFile=max_file_rows
            )
            self._switch(self._staged_partitions())
            return len(target_file_counts)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table, including partitions that have no rows in ``df``."""
        with self._turn(whole=True):
            self.stage(df)
            self._switch(None)

    def stage(self, df: DataFrame) -> None:
        """Write rows to the staging directory, overwriting any earlier attempt. Readers see no change."""
        with self._turn(whole=True):
            self._write(self.to_stored(df))

    def merge(self, delete_keys_df: DataFrame, inserts_df: DataFrame) -> None:
        """Delete the rows that match ``delete_keys_df`` on all its columns, and insert ``inserts_df``.

        Only partitions with deleted rows are rewritten, and any that become empty are dropped. Other
        partitions are only appended to, so ``inserts_df`` is evaluated once.
        """
        with self._turn():
            delete_keys_df, retained_df, affected_partitions = (
                delete_keys_df.distinct(),
                self._scan(),
                None,
            )
            if self.partition_by and self.exists():
                affected_partitions = self._partitions_holding(delete_keys_df)
                retained_df = retained_df.filter(
                    self._is_partition(affected_partitions)
                )
            retained_df = retained_df.join(
                delete_keys_df, delete_keys_df.columns, "left_anti"
            )
            self._write(retained_df.unionByName(self.to_stored(inserts_df)))
            self._switch(
                None if affected_partitions is None else affected_partitions.values()
            )

    def upsert(self, df: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Union ``df`` with the existing rows of its partitions, apply ``resolve`` and overwrite those partitions.

        Other partitions are not read.
        """
        with self._turn():
            df = self.to_stored(df)
            if self.exists():
                df = (
                    self._scan()
                    .filter(self._is_partition(self._partitions_of(df)))
                    .unionByName(df)
                )
            self._write(resolve(df))
            self._switch(self._staged_partitions())

    def replaced(self) -> list[str]:
        """Return the archive directories holding the data each commit replaced, newest first.

        Each is readable with this schema. It holds the full table after ``replace``, and otherwise only
        the rewritten partitions.
        """
        names = storage.glob_relative_paths(self.spark, self._archive, "[0-9]*")
        return [f"{self._archive}/{name}" for name in reversed(names)]

    def expire(
        self, keep: int = 0, min_age: timedelta = timedelta()
    ) -> storage.ExpiryResult:
        """Expire archived versions, except the newest ``keep`` and those replaced less than ``min_age`` ago.

        Files orphaned by interrupted jobs are also cleaned up. Current table data is never touched.
        """
        if keep < 0:
            raise ValueError("the number of versions to keep cannot be negative")
        with self._turn(whole=True):
            cutoff_path = f"{self._archive}/{storage.format_sortable_timestamp(datetime.now(UTC) - min_age)}"
            expired_dirs = [
                directory
                for directory in self.replaced()[keep:]
                if directory < cutoff_path
            ]
            return storage.expire(self.spark, expired_dirs, self._unused)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the table's storage schema."""
        return df.select(*StructType.fromDDL(self.schema).names)

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance storage rows for writing, if enabled: coalesce small partitions and split large ones evenly."""
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    @property
    def staging(self) -> str:
        """The staging directory for the next write."""
        return f"{self.path}.next"

    @property
    def _archive(self) -> str:
        return f"{self.path}.replaced"

    @property
    def _unused(self) -> str:
        return f"{self._archive}/{storage.UNUSED}"

    def _scan(self) -> DataFrame:
        if not self.exists():
            return storage.empty_dataframe(self.spark, self.schema)
        return self._reader().parquet(self.path)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema)

    def _rows_per_file(self, *group_cols: str) -> DataFrame:
        with self._turn(whole=True):
            file_path_expr = "_metadata.file_path" if self.exists() else "string(NULL)"
            df = self._scan().selectExpr(*group_cols, f"{file_path_expr} AS file")
        return df.groupBy(*df.columns).agg(*named_columns(rows="count(*)"))

    def _files_needed(self, max_file_rows: int) -> dict[int, int]:
        """Return the target file count of each partition that needs compaction, keyed by partition ID."""
        by_partition = self._rows_per_file(*self.partition_by).groupBy(
            *named_columns(partition=self._partition_id)
        )
        agg_exprs = named_columns(
            needed=f"ceil(sum(rows) / {max_file_rows})",
            files="count(*)",
            fullest="max(rows)",
        )
        to_compact_df = by_partition.agg(*agg_exprs).filter(
            f"files >= 2 * needed OR fullest > {max_file_rows}"
        )
        return dict(to_compact_df.select("partition", "needed").collect())

    def _write(self, df: DataFrame) -> None:
        self._save(self.balanced(df))

    def _save(self, df: DataFrame, **options) -> None:
        storage.write_parquet_dir(
            df, self.staging, self._unused, partitionBy=self.partition_by, **options
        )

    @property
    def _partition_id(self) -> str:
        return (
            f"xxhash64(to_json(struct({', '.join(self.partition_by)})))"
            if self.partition_by
            else "0L"
        )

    def _is_partition(self, partition_ids) -> str:
        return (
            f"{self._partition_id} IN ({', '.join(map(str, partition_ids))})"
            if partition_ids
            else "false"
        )

    def _partitions_of(self, df: DataFrame) -> list[int]:
        partitions_df = df.select(*self.partition_by).distinct()
        return [
            row[0] for row in partitions_df.selectExpr(self._partition_id).collect()
        ]

    def _partitions_holding(self, keys_df: DataFrame) -> dict[int, str]:
        """Return the directory of each partition that contains any of these keys, keyed by partition ID."""
        relative_path_expr = f"substring_index(_metadata.file_path, '/', {-len(self.partition_by) - 1}) AS file"
        existing_df = (
            self._scan()
            .selectExpr(*{*keys_df.columns, *self.partition_by}, relative_path_expr)
            .distinct()
        )
        matched_df = (
            existing_df.join(keys_df, keys_df.columns, "left_semi")
            .groupBy(*self.partition_by)
            .agg({"file": "min"})
        )
        partition_files = matched_df.selectExpr(
            self._partition_id, "`min(file)`"
        ).collect()
        return {
            partition_id: unquote(file.rpartition("/")[0])
            for partition_id, file in partition_files
        }

    def _partition_folders(self, base_path: str, *suffix_patterns: str) -> list[str]:
        partition_patterns = (f"{name}=*" for name in self.partition_by)
        return storage.glob_relative_paths(
            self.spark, base_path, "/".join((*partition_patterns, *suffix_patterns))
        )

    def _staged_partitions(self) -> list[str] | None:
        return self._partition_folders(self.staging) if self.partition_by else None

    @contextmanager
    def _turn(self, whole: bool = False) -> Iterator[None]:
        """Hold the table's write lock, completing any pending commit first."""
        with _write_locks.setdefault(self.path, threading.RLock()):
            self._finish_switch()
            # Spark would keep listing files from the sink's metadata log, missing new files and expecting replaced ones.
            if not whole and storage.exists(
                self.spark, f"{self.path}/{_FILE_SINK_LOG}"
            ):
                raise ValueError(
                    f"Spark's file sink owns {self.path}; take it over by replace(read())"
                )
            yield

    def _note_in(self, directory: str) -> dict | None:
        """Read the manifest, if any: the last commit's in the table directory, or a pending one's in staging."""
        path = f"{directory}/{_PLAN}"
        return (
            json.loads(storage.read_text_file(self.spark, path))
            if storage.exists(self.spark, path)
            else None
        )

    def _last_batches(self) -> dict[str, int]:
        return (self._note_in(self.path) or {}).get("batches", {})

    def _has_retired(self) -> bool:
        """Return whether all partitions replaced by the pending commit have been archived."""
        return storage.exists(self.spark, f"{self.staging}/{_RETIRED}")

    def _switch(
        self, replaced_dirs: Iterable[str] | None, batch: Batch | None = None
    ) -> None:
        """Commit the staged data, replacing the given partition directories, or the entire table if ``None``."""
        manifest = {
            "archive": storage.unique_timestamped_name(),
            "partitions": (
                sorted(replaced_dirs)
                if replaced_dirs is not None and self.exists()
                else None
            ),
            "batches": self._last_batches() | dict([batch] if batch else []),
        }
        storage.write_text_atomically(
            self.spark, f"{self.staging}/{_PLAN}", json.dumps(manifest)
        )
        self._finish_switch()

    def _finish_switch(self) -> None:
        """Apply the pending commit, if any. Every step is idempotent."""
        spark, staging = self.spark, self.staging
        if (manifest := self._note_in(staging)) is None:
            return
        archive_dir = f"{self._archive}/{manifest['archive']}"
        if manifest["partitions"] is None:
            if storage.exists(spark, self.path):
                storage.move(spark, self.path, archive_dir)
            storage.move(spark, staging, self.path)
            return
        if manifest["partitions"] and not self._has_retired():
            for partition_dir in set(self._partition_folders(self.path)).intersection(
                manifest["partitions"]
            ):
                storage.move(
                    spark,
                    f"{self.path}/{partition_dir}",
                    f"{archive_dir}/{partition_dir}",
                )
            storage.write_text_atomically(spark, f"{staging}/{_RETIRED}")
        if self.partition_by:
            for partition_dir in set(self._staged_partitions()).difference(
                self._partition_folders(self.path)
            ):
                storage.move(
                    spark, f"{staging}/{partition_dir}", f"{self.path}/{partition_dir}"
                )
        for file in self._partition_folders(staging, "*.parquet"):
            storage.move(spark, f"{staging}/{file}", f"{self.path}/{file}")
        storage.write_text(spark, f"{self.path}/{_PLAN}", json.dumps(manifest))
        storage.move(spark, f"{staging}/{_PLAN}", f"{staging}/{_FINISHED}")
        storage.remove_or_quarantine_dir(spark, staging, self._unused)
