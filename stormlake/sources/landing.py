"""Landing zone for downloaded files, with one current version per path."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.sources import storage
from stormlake.sources.batch_log import BatchLog
from stormlake.sources.file_rows import with_checksums
from stormlake.sources.in_place import map_side_join
from stormlake.sources.inputs import FILE_SCHEMA

_CONTENT_SCHEMA = f"{FILE_SCHEMA}, source string, own_file string, attempts int, error string, batch bigint"
_INDEX_SCHEMA = (
    "path string, source string, modified_at timestamp, length bigint, attempts int, "
    "sha256 string, data_file string"
)


@dataclass(frozen=True)
class LandingStore:
    """Stores files in numbered batches, with an index from each path to the latest batch that contains it.

    Content is written once, and only ``repack`` copies it. The index holds no content, and is compacted
    to one row per path every ``fan_in`` batches. A read opens only the data files the index references, so
    its cost scales with the current files, however often they were replaced. Concurrent writers are not
    supported.

    A file too large to store inline is kept in a ``new_file_folder``, and its row only references it.
    """

    spark: SparkSession
    path: str
    fan_in: int = 8

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._log.spans())

    def index(self) -> DataFrame:
        """Return the latest ``source, modified_at, length, attempts, sha256, data_file, batch`` per ``path``."""
        entries = self._log.read()
        return _newest(entries) if len(self._log.spans()) > 1 else entries

    def files(self) -> DataFrame:
        """Return the current files as ``path, modified_at, length, content, source, location``."""
        if (num_batches := self._batches()) > 1:
            stored_df = self._named_by(self.index())
        else:
            stored_df = self._read([self._folder(0)] * num_batches)
        return stored_df.drop("attempts", "error", "batch")

    def new_file_folder(self) -> str:
        """Return the URI of a new, not yet created folder for a batch's files that have a ``location``."""
        return f"{self._own_files_uri}/{storage.unique_timestamped_name()}"

    @contextmanager
    def adding(self, files: DataFrame) -> Iterator[DataFrame]:
        """Write rows of ``path, modified_at, content, source, attempts, error`` as the next batch.

        Yields the rows as stored. If the ``with`` block succeeds, the rows without an error are committed
        atomically, with checksums of the stored bytes. Their paths must be unique. After the first batch,
        a batch with no such rows leaves the index unchanged and is overwritten by the next one.

        Rows may also have ``location`` and ``length``, for files stored in a ``new_file_folder``.
        """
        batch_id = self._batches()
        length = F.octet_length("content").cast("bigint")
        if "location" in files.columns:
            # Store a relative path so the file is still found if the landing zone is moved.
            files = files.withColumn("own_file", F.substring_index("location", "/", -2))
            length = F.coalesce(length, "length")
        batch_df = files.withColumns(
            {"length": length, "batch": F.lit(batch_id).cast("bigint")}
        )
        storage.write_parquet_dir(batch_df, self._folder(batch_id), self._log.unused)
        yield (
            stored_df := self.spark.read.schema(batch_df.schema).parquet(
                self._folder(batch_id)
            )
        )
        successful_df = stored_df.filter("error IS NULL")
        if batch_id == 0 or not successful_df.isEmpty():
            entries = with_checksums(
                successful_df.selectExpr("*", "_metadata.file_name AS data_file")
            ).select(
                "path",
                "source",
                "modified_at",
                "length",
                "attempts",
                "sha256",
                "data_file",
            )
            self._log.write(batch_id, entries.hint("rebalance"))

    def repack(self, min_live_share: float = 0.5) -> int:
        """Compact the current files of sparse batches into a new batch, and return how many ``expire`` can free.

        A batch is sparse if current files make up less than ``min_live_share`` of its bytes. At 0.5, a
        repack copies fewer bytes than it frees, and leaves at most as many superseded bytes as current ones.
        File content is never shuffled, and readers see the same files throughout.
        """
        if not 0 <= min_live_share <= 1:
            raise ValueError("a share lies between 0 and 1")
        index_df = storage.materialize(
            self.index().select("path", "batch", "data_file"), "index"
        )
        stored_df = self._read(
            [
                self._folder(batch_id)
                for batch_id in _collect_distinct(index_df, "batch")
            ]
        )
        inline_df = stored_df.filter("location IS NULL").select(
            "path", "batch", "length"
        )
        size_aggs = named_columns(
            live="sum(if(data_file IS NULL, 0, length))", total="sum(length)"
        )
        batch_sizes_df = (
            inline_df.join(index_df, ["path", "batch"], "left")
            .groupBy("batch")
            .agg(*size_aggs)
        )
        if sparse_batches := _collect_distinct(
            batch_sizes_df.filter(F.col("live") < min_live_share * F.col("total")),
            "batch",
        ):
            with self.adding(
                self._named_by(index_df.filter(F.col("batch").isin(sparse_batches)))
            ):
                pass
        return len(sparse_batches)

    def expire(self) -> storage.ExpiryResult:
        """Expire fully superseded earlier batches and files orphaned by interrupted jobs."""
        retained_batches = set(
            map(str, _collect_distinct(self.index(), "batch") | {self._batches() - 1})
        )
        batch_dirs = storage.glob_relative_paths(
            self.spark, f"{self.path}/content", "*"
        )
        obsolete_paths = [
            self._folder(name)
            for name in batch_dirs
            if name.isdigit() and name not in retained_batches
        ]
        if file_dirs := storage.glob_relative_paths(
            self.spark, self._own_files, "[0-9]*"
        ):
            referenced_dirs = _collect_distinct(
                self.files(), "element_at(split(location, '/'), -2)"
            )
            obsolete_paths += [
                f"{self._own_files}/{name}"
                for name in file_dirs
                if name not in referenced_dirs
            ]
        return storage.expire(self.spark, obsolete_paths, self._log.unused)

    def _named_by(self, entries: DataFrame) -> DataFrame:
        """Read the stored rows for the given index entries, opening only the data files they reference."""
        entries = storage.materialize(
            entries.select("path", "batch", "data_file"), "index"
        )
        data_files = _collect_distinct(entries, "concat(batch, '/', data_file)")
        stored_df = self._read([self._folder(data_file) for data_file in data_files])
        return map_side_join(
            stored_df, entries.drop("data_file"), ["path", "batch"], "left_semi"
        )

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_CONTENT_SCHEMA)
        stored_df = (
            reader.parquet(*paths)
            if paths
            else storage.empty_dataframe(self.spark, _CONTENT_SCHEMA)
        )
        location = F.concat(F.lit(f"{self._own_files_uri}/"), "own_file")
        return (
            stored_df.filter("error IS NULL")
            .withColumn("location", location)
            .drop("own_file")
        )

    def _batches(self) -> int:
        return (
            max((last_batch_id for _, last_batch_id in self._log.spans()), default=-1)
            + 1
        )

    def _folder(self, batch: int | str) -> str:
        return f"{self.path}/content/{batch}"

    @property
    def _own_files(self) -> str:
        return f"{self.path}/files"

    @property
    def _own_files_uri(self) -> str:
        return storage.to_qualified_uri(self.spark, self._own_files)

    @property
    def _log(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.path}/index", _INDEX_SCHEMA, self.fan_in, fold=_newest
        )


def _collect_distinct(df: DataFrame, expr: str) -> set:
    """Collect the distinct values of a SQL expression to the driver.

    Used for batches, folders and data files, so the result is no larger than Spark's own file listing.
    """
    return {value for (value,) in df.selectExpr(expr).distinct().collect()}


def _newest(entries: DataFrame) -> DataFrame:
    value_columns = ", ".join(name for name in entries.columns if name != "path")
    latest_agg = named_columns(newest=f"max_by(struct({value_columns}), batch)")
    return entries.groupBy("path").agg(*latest_agg).select("path", "newest.*")
