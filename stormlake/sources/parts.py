"""Resumable multipart downloads of large objects, distributed across Spark tasks."""

import hashlib
import logging
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import lru_cache, partial
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.sources import storage
from stormlake.sources.bucket import RemoteBucket, TableBucket, split_into_waves
from stormlake.sources.file_systems import connect, is_supported_uri, write_atomically
from stormlake.sources.landing import LandingStore
from stormlake.sources.transfer import BROKEN, OK, TRANSFER_RESULT_SCHEMA

logger = logging.getLogger(__name__)

PART_BYTES = 64 << 20

# Parts are keyed by object version, so they are not reused if the listed modification time or length changes.
_OBJECT_VERSION_EXPR = "concat_ws(':', unix_micros(modified_at), length) AS listed_as"
_OBJECT_KEY_COLUMNS = ["object_key", "listed_as"]
_PART_KEY_COLUMNS = [*_OBJECT_KEY_COLUMNS, "start", "length"]
_STORED_PART_SCHEMA = f"object_key string, listed_as string, start bigint, length bigint, {TRANSFER_RESULT_SCHEMA}, wave string"
_PART_LOCATION_FIELD = (
    "place struct<wave: string, file_name: string, row_index: bigint>"
)
# Parts are read back individually, so write one row group per part unless the parts are very small.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 1 << 20}


@dataclass(frozen=True)
class PartStore:
    """A Parquet table of a landing store's downloaded parts, partitioned by *wave* (a batch of transfers)."""

    landing: LandingStore

    def add(self, transfers_df: DataFrame) -> str:
        """Write part transfer results, including failures, as a new wave and return its name."""
        wave = storage.unique_timestamped_name()
        storage.write_parquet_dir(
            transfers_df,
            f"{self._path}/wave={wave}",
            self._unused,
            **_ROW_GROUP_OPTIONS,
        )
        return wave

    def read(self) -> DataFrame:
        """Return ``object_key, listed_as, start, length``, the transfer result columns, ``wave`` and ``place``."""
        if not self._waves():
            return storage.empty_dataframe(
                self.landing.spark, f"{_STORED_PART_SCHEMA}, {_PART_LOCATION_FIELD}"
            )
        stored_df = self.landing.spark.read.schema(_STORED_PART_SCHEMA).parquet(
            self._path
        )
        return stored_df.selectExpr(
            "*", "struct(wave, _metadata.file_name, _metadata.row_index) AS place"
        )

    def at_hand(self) -> DataFrame:
        """Return the parts already downloaded and their locations (``place``), without reading content.

        If an object changed but its listing did not, only the most recently downloaded version is returned.
        """
        successful_df = (
            self.read()
            .filter("error IS NULL")
            .select(*_PART_KEY_COLUMNS, "version", "place")
        )
        latest_df = successful_df.groupBy(*_OBJECT_KEY_COLUMNS).agg(
            *named_columns(latest="max(struct(place.wave, version)).version")
        )
        current_df = successful_df.join(latest_df, _OBJECT_KEY_COLUMNS).filter(
            "version <=> latest"
        )
        return current_df.groupBy(*_PART_KEY_COLUMNS).agg(
            *named_columns(place="max(place)")
        )

    def assemble(self, parts_df: DataFrame, folder_uri: str) -> DataFrame:
        """Concatenate each object's parts into one file and return ``object_key, location``.

        Only part locations are shuffled and sorted. Each writer task holds one part in memory at a time.
        """
        spark = self.landing.spark
        locations_df = parts_df.select("object_key", "start", "place.*")
        partitioned_df = locations_df.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
        assemble_partition = partial(
            _assemble_objects, storage.to_qualified_uri(spark, self._path), folder_uri
        )
        sorted_df = partitioned_df.sortWithinPartitions("object_key", "start")
        return storage.materialize(
            sorted_df.mapInArrow(
                assemble_partition, "object_key string, location string"
            ),
            "files",
        )

    def expire(
        self, resume_within: timedelta = timedelta(days=7)
    ) -> storage.ExpiryResult:
        """Expire all waves except recent ones that contain a part of an object that has not landed yet."""
        retained_waves = set()
        if waves := self._waves():
            cutoff = storage.format_sortable_timestamp(
                datetime.now(UTC) - resume_within
            )
            landed_df = self.landing.index().selectExpr(
                "source AS object_key", _OBJECT_VERSION_EXPR
            )
            pending_df = (
                self.read()
                .filter(f"error IS NULL AND wave > '{cutoff}'")
                .join(landed_df, _OBJECT_KEY_COLUMNS, "anti")
            )
            retained_waves = {
                f"wave={wave}"
                for (wave,) in pending_df.select("wave").distinct().collect()
            }
        expired_paths = [
            f"{self._path}/{wave}" for wave in waves if wave not in retained_waves
        ]
        return storage.expire(self.landing.spark, expired_paths, self._unused)

    def _waves(self) -> list[str]:
        return storage.glob_relative_paths(self.landing.spark, self._path, "wave=*")

    @property
    def _path(self) -> str:
        return f"{self.landing.path}/parts"

    @property
    def _unused(self) -> str:
        return f"{self._path}/{storage.UNUSED}"


@dataclass(frozen=True)
class MultipartBucket:
    """A bucket wrapper that downloads objects larger than ``part_bytes`` in parts.

    Parts are fetched by separate tasks, retried independently and persisted after each wave. Any later job
    that writes to ``landing`` requests only the missing parts, so a failed part is the only one downloaded
    again, and an interrupted job loses at most one wave.

    Once all parts of the same version are available, a task streams them into a single file, and the object
    has a ``location`` instead of inline content. No row is larger than a part, so object size is unlimited.
    If tasks cannot access the landing directory, objects are downloaded whole instead.
    """

    bucket: TableBucket | RemoteBucket
    landing: LandingStore
    part_bytes: int = PART_BYTES

    def __post_init__(self):
        if not 1 <= self.part_bytes <= self.bucket.retry.max_bytes:
            raise ValueError(
                "a part needs a byte, and must be within the policy's max_bytes"
            )

    @property
    def wave_bytes(self) -> int | None:
        """The underlying bucket's wave size in bytes."""
        return self.bucket.wave_bytes

    def listing(self, prefix: str = "") -> DataFrame:
        """List the objects in the underlying bucket."""
        return self.bucket.listing(prefix)

    def transfer(self, listing_df: DataFrame) -> DataFrame:
        """Transfer the objects in a listing. Large objects are downloaded eagerly.

        For a large object, ``attempts`` is the maximum across its parts, and ``bytes_received`` covers only
        this transfer. An incomplete object reports the ``outcome`` and ``error`` of its first missing part.
        """
        is_large = f"coalesce(length, 0) > {self.part_bytes}"
        if (large_df := listing_df.filter(is_large)).isEmpty():
            return self.bucket.transfer(listing_df)
        if not is_supported_uri(folder_uri := self.landing.new_file_folder()):
            logger.warning(
                "tasks cannot write to %s, so large objects are transferred whole",
                folder_uri,
            )
            return self.bucket.transfer(listing_df)
        parts_df = self._receive(storage.materialize(self._cut(large_df), "planned"))
        objects_df = storage.materialize(_aggregate_part_transfers(parts_df), "objects")
        files_df = self._store.assemble(
            parts_df.join(objects_df.filter("error IS NULL"), "object_key", "semi"),
            folder_uri,
        )
        small_df = self.bucket.transfer(listing_df.filter(f"NOT {is_large}"))
        return small_df.unionByName(
            objects_df.join(files_df, "object_key", "left"), allowMissingColumns=True
        )

    @property
    def _store(self) -> PartStore:
        return PartStore(self.landing)

    def _cut(self, objects_df: DataFrame) -> DataFrame:
        start_expr = f"explode(sequence(0L, length - 1, {self.part_bytes}L)) AS start"
        parts_df = objects_df.selectExpr(
            "object_key",
            _OBJECT_VERSION_EXPR,
            "modified_at",
            "length AS file_length",
            start_expr,
        )
        return parts_df.selectExpr(
            "*", f"least(file_length - start, {self.part_bytes}L) AS length"
        )

    def _receive(self, planned_df: DataFrame) -> DataFrame:
        """Download missing parts and return all planned parts with their ``place`` and transfer result, if any."""
        missing_df = storage.materialize(
            planned_df.join(self._store.at_hand(), _PART_KEY_COLUMNS, "anti"), "due"
        )
        wave_dfs = split_into_waves(self.bucket, missing_df, "object_key, start")
        waves = [
            self._store.add(self.bucket.transfer_parts(wave_df)) for wave_df in wave_dfs
        ]
        attempted_df = (
            self._store.read()
            .filter(F.col("wave").isin(waves))
            .drop("content", "place")
        )
        parts_df = planned_df.join(
            self._store.at_hand(), _PART_KEY_COLUMNS, "left"
        ).join(attempted_df, _PART_KEY_COLUMNS, "left")
        return storage.materialize(parts_df, "parts")


def _aggregate_part_transfers(parts_df: DataFrame) -> DataFrame:
    """Aggregate part results per object. A missing part with no error belongs to an older object version."""
    failure_expr = f"""named_struct(
        'outcome', if(error IS NULL, '{BROKEN}', outcome),
        'error', coalesce(error, 'the object changed between two of its parts'))"""
    aggregations = named_columns(
        attempts="coalesce(max(attempts), 0)",
        bytes_received="coalesce(sum(bytes_received), 0)",
        failure=f"min_by({failure_expr}, start) FILTER (WHERE place IS NULL)",
    )
    return (
        parts_df.groupBy("object_key", "modified_at", "file_length")
        .agg(*aggregations)
        .selectExpr(
            *(
                "object_key",
                "modified_at",
                "file_length AS length",
                "attempts",
                "bytes_received",
            ),
            *(f"coalesce(failure.outcome, '{OK}') AS outcome", "failure.error"),
        )
    )


def _assemble_objects(
    parts_uri: str, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (file_system, output_dir), (_, parts_dir) = connect(uri), connect(parts_uri)

    @lru_cache(256)
    def read_row_group_layout(path: str) -> tuple[pq.FileMetaData, list[int]]:
        footer = pq.read_metadata(path, filesystem=file_system)
        return footer, [
            0,
            *accumulate(
                footer.row_group(n).num_rows for n in range(footer.num_row_groups)
            ),
        ]

    def read_part_content(part: dict) -> pa.Buffer:
        footer, row_offsets = read_row_group_layout(
            path := f"{parts_dir}/wave={part['wave']}/{part['file_name']}"
        )
        row_group = bisect_right(row_offsets, part["row_index"]) - 1
        with pq.ParquetFile(path, metadata=footer, filesystem=file_system) as file:
            return file.read_row_group(row_group, ["content"])[0][
                part["row_index"] - row_offsets[row_group]
            ].as_buffer()

    parts = (part for batch in batches for part in batch.to_pylist())
    for key, object_parts in groupby(parts, itemgetter("object_key")):
        # Object keys can contain arbitrary characters, so use the key's hash as the file name.
        file_name = hashlib.sha256(key.encode()).hexdigest()
        file_system.create_dir(output_dir)
        write_atomically(
            file_system, output_dir, file_name, map(read_part_content, object_parts)
        )
        yield pa.record_batch({"object_key": [key], "location": [f"{uri}/{file_name}"]})
