"""Map-side joins that avoid shuffling large rows, such as whole files or raster tiles."""

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stormlake.sources import storage
from stormlake.sources.file_systems import connect, is_supported_uri

MAX_BROADCAST_ROWS = 200_000

# A task holds one segment's join keys in memory, and decodes the row groups that contain them.
_ROWS_PER_SEGMENT = 10_000
_ROW_GROUP_OPTIONS = {"parquet.block.size": 1 << 18}


def map_side_join(
    large_df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Perform an ``inner``, ``left_semi`` or ``left_anti`` join without shuffling the rows of ``large_df``.

    ``lookup_df`` is counted, and broadcast only if it has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise it
    is joined to just the key columns of ``large_df`` to map each lookup row to its file *segments* (row
    ranges), and the matches are written bucketed by segment. Each task then loads only the join keys of
    the segment it is reading.

    Above the broadcast limit, this falls back to a regular Spark join if ``large_df`` is not read directly
    from files, or if Python tasks cannot access the shared scratch directory.
    """
    if (num_lookup_rows := lookup_df.count()) <= MAX_BROADCAST_ROWS:
        return large_df.join(F.broadcast(lookup_df), on, how)
    matches_dir = f"{storage.create_scratch_dir(large_df.sparkSession, 'keys')}/matches"
    uri = storage.to_qualified_uri(large_df.sparkSession, matches_dir)
    segment_id = _segment_id(large_df)
    if segment_id is None or not is_supported_uri(uri):
        return large_df.join(lookup_df, on, how)

    num_buckets = num_lookup_rows // MAX_BROADCAST_ROWS + 1
    join_key = F.to_json(F.struct(*on))
    right_columns = [
        name for name in lookup_df.columns if name not in on and how == "inner"
    ]
    right_df = lookup_df if how == "inner" else lookup_df.select(*on).distinct()
    matches_df = (
        large_df.select(*on, segment_id.alias("_stretch"))
        .distinct()
        .join(right_df.hint("merge"), on)
        .groupBy("_stretch", join_key.alias("key"))
        .agg(F.collect_list(F.struct(F.lit(True), *right_columns)).alias("partners"))
    )
    bucketed_df = matches_df.withColumn(
        "shelf", F.pmod("_stretch", F.lit(num_buckets))
    ).repartition("shelf")
    writer = bucketed_df.sortWithinPartitions("shelf", "_stretch").write.options(
        **_ROW_GROUP_OPTIONS
    )
    writer.partitionBy("shelf").parquet(matches_dir)

    matches_type = matches_df.schema["partners"].dataType.toNullable()
    lookup_udf = F.arrow_udf(
        _make_match_lookup(uri, num_buckets, to_arrow_type(matches_type)), matches_type
    )
    with_matches_df = large_df.withColumn("_partners", lookup_udf(segment_id, join_key))
    left_columns = [*on, *(name for name in large_df.columns if name not in on)]
    if how != "inner":
        return with_matches_df.where(
            F.isnull("_partners") == (how == "left_anti")
        ).select(*left_columns)
    joined_df = with_matches_df.select(
        *left_columns, F.explode_outer("_partners").alias("_partner")
    ).where("_partner IS NOT NULL")
    return joined_df.select(
        *left_columns, *(F.col("_partner")[name].alias(name) for name in right_columns)
    )


def _segment_id(df: DataFrame) -> Column | None:
    """Hash each row's source file and, if the format exposes ``row_index``, its bounded row range."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    has_row_index = "row_index" in df.select(metadata).schema[0].dataType.names
    segment_index = (
        F.floor(metadata["row_index"] / min(_ROWS_PER_SEGMENT, MAX_BROADCAST_ROWS))
        if has_row_index
        else F.lit(0)
    )
    return F.xxhash64(metadata["file_path"], segment_index)


def _make_match_lookup(uri: str, num_buckets: int, kind: pa.DataType) -> Callable:
    def lookup_matches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        file_system, root = connect(uri)
        if file_system.get_file_info(root).type == pyarrow.fs.FileType.NotFound:
            raise FileNotFoundError(f"{uri} is not shared with this executor")
        empty_batch = pa.record_batch(
            {"key": pa.nulls(0, pa.string()), "partners": pa.nulls(0, kind)}
        )

        @functools.lru_cache(1)
        def load_matches(segment_id: int) -> tuple[pa.Array, pa.Array]:
            segment_batches = _read_segment(
                file_system, f"{root}/shelf={segment_id % num_buckets}", segment_id
            )
            matches = pa.concat_batches(
                [
                    empty_batch,
                    *(batch.cast(empty_batch.schema) for batch in segment_batches),
                ]
            )
            return matches["key"], matches["partners"]

        for segment_ids, join_keys in batches:
            runs, start = pc.run_end_encode(segment_ids), 0
            for segment_id, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist()
            ):
                matched_keys, matched_rows = load_matches(segment_id)
                yield matched_rows.take(pc.index_in(join_keys[start:end], matched_keys))
                start = end

    return lookup_matches


def _read_segment(
    file_system: pyarrow.fs.FileSystem, bucket_dir: str, segment_id: int
) -> Iterator[pa.RecordBatch]:
    """Read ``key, partners`` for one segment. Buckets are sorted by segment, so most row groups are skipped."""
    entries = file_system.get_file_info(
        pyarrow.fs.FileSelector(bucket_dir, allow_not_found=True)
    )
    for path in (entry.path for entry in entries if entry.extension == "parquet"):
        with pq.ParquetFile(
            path, filesystem=file_system, coerce_int96_timestamp_unit="us"
        ) as file:
            for row_group in range(file.num_row_groups):
                stats = file.metadata.row_group(row_group).column(0).statistics
                if (
                    not (stats and stats.has_min_max)
                    or stats.min <= segment_id <= stats.max
                ):
                    for batch in file.iter_batches(
                        _ROWS_PER_SEGMENT, [row_group], use_threads=False
                    ):
                        yield batch.select(["key", "partners"]).filter(
                            pc.equal(batch["_stretch"], segment_id)
                        )
