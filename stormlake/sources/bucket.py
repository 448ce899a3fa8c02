"""Object store sources: list keys without reading content, and download selected objects.

A transfer returns the listing columns plus those of ``transfer.TRANSFER_RESULT_SCHEMA``. An object that
fails on every attempt has an ``error`` instead of content and does not affect the other objects.
"""

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.operators.batches import split_by_hash
from stormlake.sources.in_place import map_side_join
from stormlake.sources.storage import materialize
from stormlake.sources.stores import ObjectStore, store_from_uri
from stormlake.sources.transfer import (
    OK,
    FetchAttempt,
    RetryPolicy,
    ResponseStream,
    simulate_chunk_stream,
    open_byte_range,
    fetch_files,
)

_LISTING_COLUMNS = ("object_key", "modified_at", "length")
_ENTRY_SCHEMA = "object_key string, modified_at timestamp, length bigint, is_folder boolean, error string"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "is_folder": pa.bool_(),
        "error": pa.string(),
    }
)

Connection = Callable[[str, int, bytes, int], Iterator[bytes | float]]


class ListingError(OSError):
    """Raised when a bucket folder cannot be listed, which would leave the listing incomplete."""


class Bucket(Protocol):
    """Object source interface used by the download jobs.

    Jobs commit after each *wave*, a download batch of about ``wave_bytes``, so an interrupted job loses at
    most one wave.
    """

    wave_bytes: int | None

    def listing(self, prefix: str = "") -> DataFrame:
        """Return ``object_key, modified_at, length`` for the keys that start with a literal prefix."""

    def transfer(self, selected_df: DataFrame) -> DataFrame:
        """Download the objects in a listing."""


@dataclass(frozen=True)
class TableBucket:
    """A bucket backed by a table of ``object_key, modified_at, length, content``.

    To simulate an unreliable store, pass ``connection(key, attempt, content, offset)``, which intercepts
    each transfer. It yields byte chunks starting at ``offset``, or a number to stall for that many seconds,
    and raises ``OSError`` to drop the connection. A part of an object is passed to it as a file with the
    key ``<key>@<start>``. Each wave scans the table, so the default is a single wave.
    """

    objects: DataFrame
    connection: Connection | None = None
    retry: RetryPolicy = RetryPolicy()
    wave_bytes: int | None = None

    def listing(self, prefix: str = "") -> DataFrame:
        """List key, modification time and length under a literal prefix, without reading content."""
        return self.objects.filter(F.col("object_key").startswith(prefix)).drop(
            "content"
        )

    def transfer(self, selected_df: DataFrame) -> DataFrame:
        """Download the objects in a listing without shuffling their content."""
        keys_df = selected_df.select("object_key")
        # The key range filter is pushed down to the scan, which skips the row groups outside it.
        min_key, max_key = keys_df.selectExpr(
            "min(object_key)", "max(object_key)"
        ).first()
        in_range_df = self.objects.filter(F.col("object_key").between(min_key, max_key))
        objects_df = map_side_join(
            in_range_df, keys_df, ["object_key"], "left_semi"
        ).select(*_LISTING_COLUMNS, "content")
        if self.connection:
            return fetch_files(
                objects_df,
                functools.partial(_open_simulated_stream, self.connection),
                self.retry,
                _LISTING_COLUMNS,
            )
        return objects_df.selectExpr(
            *("*", "1 AS attempts", f"'{OK}' AS outcome", "string(NULL) AS error"),
            *(
                "bigint(octet_length(content)) AS bytes_received",
                "string(NULL) AS version",
            ),
        )

    def transfer_parts(self, parts_df: DataFrame) -> DataFrame:
        """Download ``length`` bytes from ``start`` of each ``object_key`` whose size matches ``file_length``."""
        objects_df = map_side_join(
            self.objects.select("object_key", "content"),
            parts_df,
            ["object_key"],
            "inner",
        )
        slice_exprs = (
            "substring(content, int(start) + 1, int(length)) AS content",
            "octet_length(content) AS size",
        )
        open_part = functools.partial(
            open_byte_range,
            functools.partial(
                _open_simulated_part_stream, self.connection or _reliable_connection
            ),
        )
        return fetch_files(
            objects_df.selectExpr(*parts_df.columns, *slice_exprs),
            open_part,
            self.retry,
            tuple(parts_df.columns),
        )


@dataclass(frozen=True)
class RemoteBucket:
    """A bucket that executors read from a URI, such as ``s3://name`` or ``file:///folder``.

    S3 access is anonymous, which suits public buckets, unless ``anonymous`` is false. Pass ``store`` to
    override the object store inferred from the URI.
    """

    spark: SparkSession
    uri: str
    anonymous: bool = True
    retry: RetryPolicy = RetryPolicy()
    page_size: int = 1_000
    store: ObjectStore | None = None
    wave_bytes: int | None = 1 << 40

    def listing(self, prefix: str = "") -> DataFrame:
        """List key, modification time and length under a literal prefix, without reading content.

        The prefix is pushed down to the store. Folders are listed breadth-first, in parallel within each
        level, and a task emits each page before requesting the next. Raises ``ListingError`` if a page
        cannot be fetched.
        """
        prefixes_df = self._one_prefix(prefix)
        level_dfs = []
        while True:
            entries_df = materialize(self._entries(prefixes_df), "listing")
            error, has_subfolders = entries_df.selectExpr(
                "min(error)", "any(is_folder)"
            ).first()
            if error:
                raise ListingError(error)
            level_dfs.append(
                entries_df.filter("NOT is_folder").select(*_LISTING_COLUMNS)
            )
            if not has_subfolders:
                return functools.reduce(DataFrame.union, level_dfs)
            prefixes_df = self._spread(
                entries_df.filter("is_folder").selectExpr(
                    "object_key || '/' AS object_key"
                )
            )

    def direct_entries(self) -> DataFrame:
        """List the top-level entries, with ``is_folder`` set for anything that is not a file.

        Every Spark action repeats the listing, and fails if the listing fails.
        """
        error_check = "if(error IS NULL, true, raise_error(error))"
        return (
            self._entries(self._one_prefix(""))
            .filter(error_check)
            .select(*_LISTING_COLUMNS, "is_folder")
        )

    def has_direct_file(self, suffix: str) -> bool:
        """Return whether any top-level file ends with ``suffix``. Pagination stops at the first match."""
        entries = (
            entry for page in self._store().pages("", self.page_size) for entry in page
        )
        return any(
            entry.object_key.endswith(suffix) and not entry.is_folder
            for entry in entries
        )

    def transfer(self, selected_df: DataFrame) -> DataFrame:
        """Download the objects in a listing, without opening any others."""
        return fetch_files(
            self._spread(selected_df.select(*_LISTING_COLUMNS)),
            self._store().open,
            self.retry,
            _LISTING_COLUMNS,
        )

    def transfer_parts(self, parts_df: DataFrame) -> DataFrame:
        """Download ``length`` bytes from ``start`` of each ``object_key`` whose size matches ``file_length``."""
        open_part = functools.partial(open_byte_range, self._store().open)
        return fetch_files(
            self._spread(parts_df, "start"),
            open_part,
            self.retry,
            tuple(parts_df.columns),
        )

    def _store(self) -> ObjectStore:
        return self.store or store_from_uri(self.uri, self.anonymous, self.retry)

    def _one_prefix(self, prefix: str) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(
            F.lit(prefix).alias("object_key")
        )

    def _entries(self, prefixes_df: DataFrame) -> DataFrame:
        list_partition = functools.partial(list_pages, self._store(), self.page_size)
        return prefixes_df.mapInArrow(list_partition, _ENTRY_SCHEMA)

    def _spread(self, entries_df: DataFrame, *extra_columns: str) -> DataFrame:
        return entries_df.repartition(
            self.spark.sparkContext.defaultParallelism, "object_key", *extra_columns
        )


def split_into_waves(
    bucket: Bucket, pending_df: DataFrame, group_key: str
) -> list[DataFrame]:
    """Split materialized rows into waves by total ``length``. Rows with the same ``group_key`` share a wave."""
    if not bucket.wave_bytes:
        return [pending_df]
    total_bytes = pending_df.selectExpr("coalesce(sum(length), 0)").first()[0]
    return split_by_hash(pending_df, group_key, total_bytes // bucket.wave_bytes + 1)


def list_pages(
    store: ObjectStore, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pages of entries under each prefix. A failed listing ends with an error row."""
    for prefix in (key for batch in batches for key in batch["object_key"].to_pylist()):
        try:
            for page in store.pages(prefix, page_size):
                yield pa.RecordBatch.from_pylist(
                    [entry._asdict() for entry in page], _ENTRY_ARROW_SCHEMA
                )
        except (OSError, pa.ArrowException) as exc:
            yield pa.RecordBatch.from_pylist(
                [{"object_key": prefix, "error": ascii(exc)}], _ENTRY_ARROW_SCHEMA
            )


@contextmanager
def _open_simulated_stream(
    connection: Connection, request: dict, attempt: FetchAttempt
) -> Iterator[ResponseStream]:
    content = request["content"]
    events = connection(request["object_key"], attempt.number, content, attempt.offset)
    yield ResponseStream(
        simulate_chunk_stream(events, attempt.timeout_seconds),
        attempt.offset,
        len(content),
    )


@contextmanager
def _open_simulated_part_stream(
    connection: Connection, request: dict, attempt: FetchAttempt
) -> Iterator[ResponseStream]:
    key = f"{request['object_key']}@{request['start']}"
    offset = attempt.offset - request["start"]
    events = connection(key, attempt.number, request["content"], offset)
    yield ResponseStream(
        simulate_chunk_stream(events, attempt.timeout_seconds),
        attempt.offset,
        request["size"],
    )


def _reliable_connection(
    key: str, attempt: int, content: bytes, offset: int
) -> Iterator[bytes]:
    yield content[offset:]
