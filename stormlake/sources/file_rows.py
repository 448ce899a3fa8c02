"""Helpers for rows that represent files, either inline in ``content`` or by reference in ``location``.

A referenced file is opened as a seekable stream by the task that needs it, so it has no size limit and
only its path is shuffled. A location is a folder URI, a slash, and the unescaped file name.
"""

import functools
import hashlib
import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.sources import file_systems

BYTE_COLUMNS = ("content", "location")

_BUFFER_BYTES = 1 << 20
_BYTES_PER_TASK = 256 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 1 << 16


def get_byte_columns(files_df: DataFrame) -> list[str]:
    """Return the columns of ``files_df`` that hold or reference file content."""
    return [name for name in BYTE_COLUMNS if name in files_df.columns]


def distribute_listing(listing_df: DataFrame, folder_uri: str) -> DataFrame:
    """Add locations to a materialized folder listing, repartitioned according to its estimated read cost."""
    cost_bytes = listing_df.selectExpr(
        f"coalesce(sum(length), 0) + count(*) * {_FILE_OPEN_COST_BYTES}"
    ).first()[0]
    num_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _BYTES_PER_TASK,
    )
    return with_locations(listing_df.repartition(num_partitions), folder_uri)


def with_locations(listing_df: DataFrame, folder_uri: str) -> DataFrame:
    """Add a null ``content`` and a ``location`` built from ``object_key`` to a batch or streaming listing."""
    return listing_df.withColumns(
        {
            "content": F.lit(None).cast("binary"),
            "location": F.concat(F.lit(f"{folder_uri}/"), "object_key"),
        }
    )


def with_checksums(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` and ``location`` with a ``sha256`` column, which is null for unreadable files."""
    digest = F.sha2("content", 256)
    if "location" in files_df.columns:
        digest = F.coalesce(
            digest, F.arrow_udf(_compute_checksums, "string")("location")
        )
    return files_df.withColumn("sha256", digest).drop(*BYTE_COLUMNS)


class FileOpener:
    """Opens file rows inside a task, caching one connection per folder.

    An unreachable file system raises immediately and fails the job, since otherwise all its files would
    be treated as corrupt. An error in a single file is raised only when that file is opened or read.
    """

    def __init__(self):
        self._connect = functools.cache(file_systems.connect)

    def of_rows(self, batch: pa.RecordBatch) -> Iterator[Callable[[], BinaryIO]]:
        """Yield a callable that opens each row's file. Inline content is read zero-copy from the batch."""
        has_locations = "location" in batch.column_names
        locations = (
            batch["location"].to_pylist() if has_locations else [None] * batch.num_rows
        )
        for content, location in zip(batch["content"], locations):
            if location is None:
                yield functools.partial(
                    pa.BufferReader, content.as_buffer() if content.is_valid else b""
                )
            else:
                yield self.at(location)

    def at(self, location: str) -> Callable[[], BinaryIO]:
        """Return a callable that opens the file at ``location``."""
        folder, _, name = location.rpartition("/")
        if not file_systems.is_supported_uri(folder):
            return _raise_file_too_large
        file_system, root = self._connect(folder)
        if file_system.type_name == "local":
            return functools.partial(open, f"{root}/{name}".encode(), "rb")
        return lambda: io.BufferedReader(
            file_system.open_input_file(f"{root}/{name}"), _BUFFER_BYTES
        )


def _raise_file_too_large() -> BinaryIO:
    raise OSError(
        "only Spark's reader reaches this file system, and the file is too large for it"
    )


def _compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    opener = FileOpener()

    def compute_checksum(location: str) -> str | None:
        open_file = opener.at(location)
        try:
            with open_file() as stream:
                return hashlib.file_digest(stream, "sha256").hexdigest()
        except OSError:
            return None

    for locations in batches:
        yield pa.array(
            [
                location and compute_checksum(location)
                for location in locations.to_pylist()
            ],
            pa.string(),
        )
