"""File, directory and scratch space utilities for the cluster's shared file system.

Only data written by the current run is ever deleted. Other obsolete data is kept and reported so that its
owner can delete it.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType

from stormlake.sources.ledger import PathTree, Tree, covers

UNUSED = "_unused"

# By default, Parquet checks row group size only every 100 rows or more. A row containing a whole file
# can be hundreds of megabytes, and both writers and readers buffer a full row group in memory.
_PER_ROW_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
# Min/max statistics would also keep two blobs per row group in memory until the writer closes.
_OPTIONS_DISABLED_FOR_BLOBS = (
    "parquet.column.statistics.enabled",
    "parquet.enable.dictionary",
)

_written = PathTree()


class ExpiryResult(NamedTuple):
    """Expired directories, split into those ``removed`` and those ``left`` for their owner to delete."""

    removed: list[str]
    left: list[str]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small text file. Not atomic: an interrupted job may leave it truncated."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    stream.write(text.encode())
    stream.close()
    _written.record(path, {})


def write_text_atomically(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.draft", text)
    move(spark, f"{path}.draft", path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")
    if (recorded_tree := _written.withdraw(source)) is not None:
        _written.record(target, recorded_tree)


def write_parquet_dir(rows: DataFrame, path: str, unused: str, **options) -> None:
    """Write rows to a new Parquet directory, first removing or quarantining any earlier output at ``path``."""
    spark = rows.sparkSession
    remove_or_quarantine_dir(spark, path, unused)
    parquet_writer(rows).save(path, **options)
    _written.record(path, _list_tree(*_get_fs_and_path(spark, path)))


def remove_or_quarantine_dir(spark: SparkSession, folder: str, unused: str) -> None:
    """Delete an existing directory if this run wrote all of it; otherwise move it under ``unused``."""
    if exists(spark, folder) and not _remove_if_written_by_run(spark, folder):
        move(spark, folder, f"{unused}/{unique_timestamped_name()}")


def expire(spark: SparkSession, folders: list[str], unused: str) -> ExpiryResult:
    """Delete the directories written entirely by this run. Report the rest, and those under ``unused``."""
    result = ExpiryResult(
        [], [f"{unused}/{name}" for name in glob_relative_paths(spark, unused, "*")]
    )
    for folder in folders:
        (
            result.removed if _remove_if_written_by_run(spark, folder) else result.left
        ).append(folder)
    return result


def format_sortable_timestamp(time: datetime) -> str:
    """Format a datetime as a string that sorts chronologically and is safe to use in paths."""
    return f"{time:%Y%m%dT%H%M%S%f}"


def unique_timestamped_name() -> str:
    """Return a unique name prefixed with the current UTC time (see ``format_sortable_timestamp``)."""
    return f"{format_sortable_timestamp(datetime.now(UTC))}-{uuid.uuid4().hex[:8]}"


def glob_relative_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern under ``parent``, relative to ``parent``."""
    escaped_parent = re.sub(r"([\\{}\[\]*?])", r"\\\1", parent)
    file_system, hadoop_path = _get_fs_and_path(spark, f"{escaped_parent}/{pattern}")
    matches = (
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or ()
    )
    return sorted(
        "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in matches
    )


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def read_top_level_files(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    folder: str,
    pattern: str,
) -> DataFrame:
    """Read the matching files at the top level of a directory, which Spark lists only once.

    Partition discovery would treat some subdirectories as partitions and skip the top-level files. Recursive
    lookup disables it, and nested files are pruned by path before any file is opened.
    """
    depth = urlparse(to_qualified_uri(spark, folder)).path.rstrip("/").count("/")
    is_top_level = (
        rf"_metadata.file_path RLIKE r'^[^/]*(//[^/]*)?+(/[^/]+){{{depth + 1}}}$'"
    )
    return reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True).filter(
        is_top_level
    )


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Snappy Parquet writer that bounds memory use and row group size even if rows contain whole files."""
    writer = rows.write.format("parquet").option("compression", "snappy")
    binary_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, BinaryType)
    ]
    disabled_options = {
        f"{setting}#{column}": "false"
        for setting in _OPTIONS_DISABLED_FOR_BLOBS
        for column in binary_columns
    }
    return (
        writer.options(**_PER_ROW_SIZE_CHECK_OPTIONS, **disabled_options)
        if binary_columns
        else writer
    )


@contextmanager
def staging_dir(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a staging directory under ``parent``. Delete it if the ``with`` block succeeds; keep it on failure."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    file_system.delete(hadoop_path, True)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that is shared by all executors and deleted when the application exits.

    It is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    path = f"{(checkpoint_dir or tempfile.gettempdir()).rstrip('/')}/stormlake-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    The copy survives executor loss. It also gives Spark accurate size statistics, so joins broadcast the
    rows only if they are small, and shuffle them otherwise.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    parquet_writer(rows).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _remove_if_written_by_run(spark: SparkSession, folder: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    recorded_tree = _written.withdraw(folder)
    is_written_by_run = recorded_tree is not None and covers(
        recorded_tree, _list_tree(file_system, hadoop_path)
    )
    return is_written_by_run and file_system.delete(hadoop_path, True)


def _list_tree(file_system, folder) -> Tree:
    entries = (
        (entry.getPath(), entry.isDirectory())
        for entry in file_system.listStatus(folder)
    )
    return {
        path.getName(): _list_tree(file_system, path) if is_dir else {}
        for path, is_dir in entries
    }


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_path_class_and_conf(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@cache
def _get_hadoop_path_class_and_conf(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
