"""The raw zone: track text and satellite files, exactly as they were delivered."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stormlake.functions.text import base_name
from stormlake.operators.scene_names import SCENE_FOLDER, SCENE_SUFFIX
from stormlake.sources import file_rows, storage, text_files
from stormlake.sources.bucket import RemoteBucket
from stormlake.sources.file_systems import is_supported_uri
from stormlake.sources.in_place import map_side_join
from stormlake.sources.inputs import input_path, read_input
from stormlake.sources.landing import LandingStore

logger = logging.getLogger(__name__)

# SQL expressions for an object's destination path in the raw zone.
PATH_FROM_BASE_NAME = f"concat('{SCENE_FOLDER}', {base_name('object_key')})"
PATH_FROM_FULL_KEY = f"concat('{SCENE_FOLDER}', object_key)"

_LINE_SCHEMA = "filename string, value string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LOOSE_FILE_COLUMNS = (
    f"{PATH_FROM_FULL_KEY} AS path",
    "modified_at",
    "length",
    "content",
    "location",
)
_BINARY_FILE_MAX_LENGTH_CONF = "spark.sql.sources.binaryFile.maxLength"


@dataclass(frozen=True)
class RawZone:
    """A combined view of delivered files, which are read in place, and downloaded files.

    Files in ``root`` may be standalone (``*.txt`` track text, ``*.nc`` scenes) or packed into the
    ``track_lines`` and ``scene_files`` tables, which avoids the small files problem. Downloads go to
    a ``LandingStore`` under ``landing``, by default ``<root>/_landed``, so the cost of landing a file
    depends only on its size, not on the size of the zone. The latest download of a file supersedes
    all other versions with the same name and does not affect other files. Versions are resolved by
    name only, which avoids shuffling file content.
    """

    spark: SparkSession
    root: str
    landing: str | None = None

    @property
    def tracks(self) -> LandingStore:
        """The landing store for downloaded track files."""
        return LandingStore(
            self.spark, f"{self.landing or f'{self.root}/_landed'}/tracks"
        )

    @property
    def scenes(self) -> LandingStore:
        """The landing store for objects copied from a bucket."""
        return LandingStore(
            self.spark, f"{self.landing or f'{self.root}/_landed'}/scenes"
        )

    def track_lines(self) -> DataFrame:
        """Return one ``filename, value`` row per line of every track file."""
        line_dfs = []
        if standalone_df := self._loose("text", "value string", "*.txt"):
            line_dfs.append(
                standalone_df.selectExpr(text_files.FILE_NAME_EXPR, "value")
            )
        if self._is_packed("track_lines"):
            line_dfs.append(
                read_input(self.spark, self.root, "track_lines").select(
                    "filename", "value"
                )
            )
        line_dfs = _exclude_superseded(line_dfs, self.tracks, "filename")
        if self.tracks.exists():
            line_dfs.append(text_files.split_lines_in_chunks(self.landed_tracks()))
        return reduce(
            DataFrame.unionByName,
            line_dfs or [storage.empty_dataframe(self.spark, _LINE_SCHEMA)],
        )

    def landed_tracks(self) -> DataFrame:
        """Return the downloaded track files as ``filename, length, content, source``."""
        return self.tracks.files().selectExpr(
            "path AS filename", "length", "content", "source"
        )

    def files(self) -> DataFrame:
        """Return the satellite files as ``path, modified_at, length, content, source, location``.

        Paths start with ``raw/``. ``source`` is the object a file was downloaded from. Standalone files are
        listed but not read; like multipart downloads, they have a ``location`` instead of inline content (see
        ``file_rows``). They are included regardless of size, even if their names start with ``_`` or ``.``.
        """
        landed_df = self.scenes.files()
        delivered_dfs = _exclude_superseded(
            self._delivered_scenes(), self.scenes, "path"
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            delivered_dfs,
            landed_df,
        )

    def arriving_files(self, **options) -> DataFrame:
        """Stream new standalone scene files as ``path, modified_at, length, content, location``.

        ``options`` are passed to Spark's file source, which only lists the files, so there is no size limit.
        It skips empty files and names that start with ``_`` or ``.``, so upload a file under such a name
        and rename it once it is complete.
        """
        if not is_supported_uri(uri := storage.to_qualified_uri(self.spark, self.root)):
            raise ValueError(f"tasks cannot open the files under {uri}")
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(**options)
        )
        files_df = storage.read_top_level_files(
            reader, self.spark, self.root, f"*{SCENE_SUFFIX}"
        )
        listing_exprs = (
            f"{base_name('path')} AS object_key",
            "modificationTime AS modified_at",
            "length",
        )
        return file_rows.with_locations(
            files_df.selectExpr(*listing_exprs), uri
        ).selectExpr(*_LOOSE_FILE_COLUMNS)

    def checksums(self, paths_df: DataFrame) -> DataFrame:
        """Return ``path, source, sha256`` for the given paths. Downloads reuse the checksum computed on landing."""
        landed_df = self.scenes.index().select("path", "source", "sha256")
        paths_df = paths_df.select("path")
        checksums_df = landed_df.join(paths_df, "path", "left_semi")
        if delivered_dfs := self._delivered_scenes():
            paths_df = storage.materialize(
                paths_df.distinct().join(landed_df, "path", "left_anti"), "paths"
            )
        for files_df in delivered_dfs:
            hashed_df = file_rows.with_checksums(
                map_side_join(files_df, paths_df, ["path"], "left_semi")
            )
            checksums_df = checksums_df.union(
                hashed_df.selectExpr("path", "string(NULL) AS source", "sha256")
            )
        return checksums_df

    def land_tracks(self, filenames_df: DataFrame, contents_df: DataFrame) -> None:
        """Store each ``filename`` in ``filenames_df`` with its ``content`` from ``contents_df``, joined on ``url``.

        Files already landed with the same URL and checksum are skipped, so reruns are idempotent.
        """
        pending_df = filenames_df.selectExpr("filename AS path", "url")
        if self.tracks.exists():
            landed_df = self.tracks.index().selectExpr(
                "path", "source AS url", "sha256"
            )
            checksums_df = contents_df.selectExpr("url", "sha2(content, 256) AS sha256")
            pending_df = (
                pending_df.join(checksums_df, "url")
                .join(landed_df, landed_df.columns, "left_anti")
                .drop("sha256")
            )
        files_df = map_side_join(
            contents_df, storage.materialize(pending_df, "wanted"), ["url"], "inner"
        ).selectExpr(
            *("path", "timestamp(NULL) AS modified_at", "content"),
            *("url AS source", "int(NULL) AS attempts", "string(NULL) AS error"),
        )
        with self.tracks.adding(files_df):
            pass

    def with_landed(
        self, listing_df: DataFrame, path_expr: str = PATH_FROM_BASE_NAME
    ) -> DataFrame:
        """Add ``is_landed``: whether the file at an object's path matches its key, modification time and length.

        For landed objects, ``attempts`` is the attempt count of the original transfer. Only the index is read.
        """
        join_keys = ["path", "object_key", "modified_at", "length"]
        landed_df = (
            self.scenes.index()
            .withColumnRenamed("source", "object_key")
            .select(*join_keys, "attempts")
        )
        joined_df = listing_df.selectExpr("*", f"{path_expr} AS path").join(
            landed_df, join_keys, "left"
        )
        return joined_df.selectExpr(
            *listing_df.columns, "attempts", "attempts IS NOT NULL AS is_landed"
        )

    @contextmanager
    def landing_scenes(
        self, objects_df: DataFrame, path_expr: str = PATH_FROM_BASE_NAME
    ) -> Iterator[DataFrame]:
        """Store transferred objects unchanged. Their destination paths must be unique.

        Yields the stored rows with ``object_key, path, filename`` and the transfer result columns. Rows
        without an error are committed to the zone when the ``with`` block succeeds.
        """
        content_columns = ("length", *file_rows.get_byte_columns(objects_df))
        transfer_columns = (
            *content_columns,
            "attempts",
            "outcome",
            "error",
            "bytes_received",
        )
        files_df = objects_df.selectExpr(
            f"{path_expr} AS path",
            "modified_at",
            "object_key AS source",
            *transfer_columns,
        )
        with self.scenes.adding(files_df) as stored_df:
            name_exprs = (
                "source AS object_key",
                "path",
                f"{base_name('path')} AS filename",
            )
            yield stored_df.selectExpr(*name_exprs, *transfer_columns)

    def _delivered_scenes(self) -> list[DataFrame]:
        packed_dfs = (
            [read_input(self.spark, self.root, "scene_files")]
            if self._is_packed("scene_files")
            else []
        )
        return self._loose_scenes() + packed_dfs

    def _loose_scenes(self) -> list[DataFrame]:
        if not storage.exists(self.spark, self.root):
            return []
        if not is_supported_uri(uri := storage.to_qualified_uri(self.spark, self.root)):
            logger.warning("empty and hidden scene files cannot be found under %s", uri)
            return self._scenes_read_by_spark()
        root_bucket = RemoteBucket(self.spark, uri, anonymous=False)
        if not root_bucket.has_direct_file(SCENE_SUFFIX):
            return []
        scenes_df = root_bucket.direct_entries().filter(
            f"NOT is_folder AND endswith(object_key, '{SCENE_SUFFIX}')"
        )
        return [
            file_rows.distribute_listing(
                storage.materialize(scenes_df, "loose"), uri
            ).selectExpr(*_LOOSE_FILE_COLUMNS)
        ]

    def _scenes_read_by_spark(self) -> list[DataFrame]:
        """Read scenes with ``binaryFile``. Files over its size limit would fail the job, so they are only listed."""
        files_df = self._loose("binaryFile", _BINARY_FILE_SCHEMA, f"*{SCENE_SUFFIX}")
        files_df = files_df.withColumnRenamed("path", "object_key")
        max_length = int(self.spark.conf.get(_BINARY_FILE_MAX_LENGTH_CONF))
        listing_exprs = (
            f"{PATH_FROM_BASE_NAME} AS path",
            "modificationTime AS modified_at",
            "length",
        )
        location_only_exprs = ("binary(NULL) AS content", "object_key AS location")
        return [
            files_df.filter(f"length <= {max_length}").selectExpr(
                *listing_exprs, "content"
            ),
            files_df.filter(f"length > {max_length}").selectExpr(
                *listing_exprs, *location_only_exprs
            ),
        ]

    def _loose(self, file_format: str, schema: str, pattern: str) -> DataFrame | None:
        if not storage.exists(self.spark, self.root):
            return None
        return storage.read_top_level_files(
            self.spark.read.format(file_format).schema(schema),
            self.spark,
            self.root,
            pattern,
        )

    def _is_packed(self, table: str) -> bool:
        return storage.exists(self.spark, input_path(self.root, table))


def _exclude_superseded(
    delivered_dfs: list[DataFrame], landing_store: LandingStore, join_key: str
) -> list[DataFrame]:
    """Drop the rows of each DataFrame whose ``join_key`` matches the path of a downloaded file."""
    if not landing_store.exists():
        return delivered_dfs
    landed_paths_df = landing_store.index().selectExpr(f"path AS {join_key}")
    return [
        map_side_join(df, landed_paths_df, [join_key], "left_anti")
        for df in delivered_dfs
    ]
