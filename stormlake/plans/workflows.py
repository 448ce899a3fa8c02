"""Workflows that ingest data into the raw zone and build, update and report on the lake."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stormlake.concurrency import run_concurrently
from stormlake.functions import named_columns
from stormlake.operators import acquisition
from stormlake.operators.scene_names import SCENE_SUFFIX, scene_files
from stormlake.operators.scene_statistics import (
    compute_file_stats,
    extract_scene_features,
)
from stormlake.operators.track_summaries import aggregate_count_and_peak
from stormlake.operators.track_text import clean_tracks, filenames
from stormlake.settings import Settings
from stormlake.sources.bucket import (
    Bucket,
    ListingError,
    RemoteBucket,
    TableBucket,
    split_into_waves,
)
from stormlake.sources.file_rows import get_byte_columns
from stormlake.sources.inputs import SCHEMAS
from stormlake.sources.lake import TRACK_VIEW, Lake, TrackTable
from stormlake.sources.network import LiveNetwork, Network, RecordedNetwork, fetch
from stormlake.sources.parts import MultipartBucket, PartStore
from stormlake.sources.rasters import NETCDF, SceneFormat
from stormlake.sources.raw_zone import PATH_FROM_BASE_NAME, PATH_FROM_FULL_KEY, RawZone
from stormlake.sources.storage import ExpiryResult, to_qualified_uri, materialize
from stormlake.sources.stored import MAX_FILE_ROWS, Table
from stormlake.sources.transfer import RetryPolicy

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_PACKED_FOLDER_SCHEMA = "filename string, outcome string, error string, modified_at timestamp, content binary"

_STATUS_SUMMARY_SQL = f"""
    SELECT status, count(*) AS record_count, max(max_wind_knots) AS max_wind
    FROM {TRACK_VIEW}
    GROUP BY status
    ORDER BY max_wind DESC, status
"""


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Download tracks and scenes, rebuild the lake from the entire raw zone, and return its report.

    If a download fails, the files from earlier runs are used. Every stage is idempotent, so an
    interrupted run can simply be restarted.
    """
    raw_zone = RawZone(spark, settings.raw, settings.landing)
    run_concurrently(
        spark,
        lambda: _acquire_tracks(raw_zone, settings),
        lambda: _acquire_scenes(raw_zone, settings),
    )
    return build_lake(raw_zone, Lake(spark, settings.lake), settings.scene_format)


def download_tracks(
    manifest_df: DataFrame,
    raw_zone: RawZone,
    network: Network = LiveNetwork(),
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Download the files in a manifest to the raw zone and return the outcome of each request."""
    # Materialize the responses before use, since recomputing the fetch could give different results.
    responses_df = materialize(
        fetch(acquisition.filter_valid_requests(manifest_df), network, retry_policy),
        "fetched",
    )
    raw_zone.land_tracks(
        acquisition.get_latest_successful_requests(manifest_df, responses_df),
        responses_df.select("url", "content"),
    )
    return acquisition.summarize_requests(manifest_df, responses_df)


def download_scenes(
    bucket: Bucket, raw_zone: RawZone, prefix: str, max_files: int
) -> DataFrame:
    """Download the first ``max_files`` objects under a prefix by base name, skipping those already landed.

    No other objects are transferred. Returns ``object_key, error`` for each transfer. A failed
    transfer does not prevent the others from landing.
    """
    candidates_df = raw_zone.with_landed(
        acquisition.take_first_objects(bucket.listing(prefix), max_files)
    )
    pending_df = materialize(candidates_df.filter("NOT is_landed"), "chosen")
    with raw_zone.landing_scenes(bucket.transfer(pending_df)) as transfers_df:
        return transfers_df.select("object_key", "error")


def download_objects(bucket: Bucket, raw_zone: RawZone, prefix: str = "") -> DataFrame:
    """Download every object under a prefix by its full key, tolerating slow or unreliable connections.

    A transfer fails only on a broken connection or an idle timeout, and the next attempt resumes where
    it stopped. Each object lands atomically. Landed objects that have not changed are skipped, so a
    rerun fetches only what is still missing.

    Returns ``object_key, attempts, outcome, bytes_received, sha256``. The outcome is either ``landed``, with
    the checksum read back from the raw zone, or that of the last attempt, such as ``timeout`` or ``broken``.
    """
    objects_df = raw_zone.with_landed(
        acquisition.drop_folder_markers(bucket.listing(prefix)), PATH_FROM_FULL_KEY
    )
    listing_df = materialize(objects_df.drop("attempts"), "listing")
    transfers_df = _ingest_pending_objects(
        bucket, bucket.transfer, listing_df, raw_zone, PATH_FROM_FULL_KEY
    )
    return acquisition.summarize_transfers(
        transfers_df, raw_zone.scenes.index().select("path", "sha256")
    )


def mirror_bucket(bucket: Bucket, raw_zone: RawZone, prefix: str = "") -> DataFrame:
    """Copy every object under a prefix to the raw zone by base name, and report each outcome.

    Each object is retried independently and lands atomically, so a failed transfer leaves the previous
    file in place. When base names collide, the greatest successfully transferred key is ``landed`` and
    the other successful ones are ``superseded``. Only colliding objects are staged in scratch space until
    resolved; all others are written once, directly to their destination. The job fails if the raw zone
    is not writable.

    A landed object with an unchanged modification time and size is neither transferred nor rewritten,
    and is reported with its original result. A rerun therefore only lists the bucket and transfers the
    changed objects or, after an interruption, the batches that had not yet landed.

    Returns ``object_key, attempts, outcome, sha256``, with the checksum read back from the raw zone.
    """
    listing_df = materialize(
        raw_zone.with_landed(acquisition.flag_name_collisions(bucket.listing(prefix))),
        "listing",
    )

    def transfer_and_resolve_collisions(pending_df: DataFrame) -> DataFrame:
        collisions_df = materialize(
            bucket.transfer(pending_df.filter("contested")), "contested"
        )
        resolved_df = acquisition.resolve_name_collisions(
            collisions_df, listing_df.filter("is_landed AND contested")
        )
        return bucket.transfer(pending_df.filter("NOT contested")).unionByName(
            resolved_df, allowMissingColumns=True
        )

    transfers_df = _ingest_pending_objects(
        bucket,
        transfer_and_resolve_collisions,
        listing_df,
        raw_zone,
        PATH_FROM_BASE_NAME,
    )
    return acquisition.summarize_resolved_transfers(
        transfers_df, raw_zone.checksums(transfers_df)
    )


def pack_folder(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    scene_format: SceneFormat = NETCDF,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> Table:
    """Overwrite a table with one row per top-level ``.nc`` entry in a directory, including its raw bytes.

    Tasks list and open the entries directly, because Spark's readers skip hidden and empty files.
    ``outcome`` is ``readable``, ``unreadable`` (with an ``error``), or ``not_a_file`` (without content).
    A file that cannot be opened or is too large for a row is marked unreadable and has empty content.
    The directory listing is paginated, and only names are shuffled.
    """
    source = RemoteBucket(
        spark, to_qualified_uri(spark, source_dir), anonymous=False, retry=retry_policy
    )
    entries_df = materialize(
        source.direct_entries().filter(f"endswith(object_key, '{SCENE_SUFFIX}')"),
        "entries",
    )
    contents_df = source.transfer(entries_df.filter("NOT is_folder")).selectExpr(
        "object_key AS filename",
        "modified_at",
        "error AS open_error",
        "coalesce(content, X'') AS content",
    )
    files_df = compute_file_stats(
        contents_df, scene_format, keep_content=True
    ).selectExpr(
        "filename",
        "if(error IS NULL, 'readable', 'unreadable') AS outcome",
        "coalesce(open_error, error) AS error",
        "modified_at",
        "content",
    )
    subdirs_df = entries_df.filter("is_folder").selectExpr(
        "object_key AS filename", "'not_a_file' AS outcome"
    )
    table = Table(spark, table_path, _PACKED_FOLDER_SCHEMA, rebalance=False)
    table.replace(files_df.unionByName(subdirs_df, allowMissingColumns=True))
    return table


def build_lake(
    raw_zone: RawZone, lake: Lake, scene_format: SceneFormat = NETCDF
) -> DataFrame:
    """Rebuild both lake tables from a raw zone and return the report from ``build_lake_report``."""
    build_tables(raw_zone, lake, scene_format)
    return build_lake_report(lake)


def build_tables(
    raw_zone: RawZone, lake: Lake, scene_format: SceneFormat = NETCDF
) -> None:
    """Rebuild both lake tables from a raw zone. The imagery table is left as is if there are no scene files."""
    run_concurrently(
        lake.spark,
        lambda: build_track_table(raw_zone.track_lines(), lake.tracks),
        lambda: build_imagery_table(raw_zone.files(), lake.imagery, scene_format),
    )


def build_track_table(lines_df: DataFrame, table: TrackTable) -> None:
    """Overwrite a track table with the cleaned, classified observations parsed from track text."""
    table.replace(clean_tracks(lines_df))


def build_imagery_table(
    files_df: DataFrame, table: Table, scene_format: SceneFormat = NETCDF
) -> bool:
    """Overwrite an imagery table with the features of the readable scenes, and return whether it was written.

    The table is left unchanged if there are no scene files, but is emptied if all of them are unreadable.
    """
    scenes_df = scene_files(files_df)
    if scenes_df.isEmpty():
        logger.warning("there is no scene file; the imagery table stays as it is")
        return False
    table.replace(extract_scene_features(scenes_df, scene_format))
    return True


def summarise_by_status(lake: Lake) -> DataFrame:
    """Return the track table's observation count and peak wind per storm status, by descending peak wind."""
    return lake.sql(_STATUS_SUMMARY_SQL)


def preview_imagery(lake: Lake, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of the imagery table by filename, or no rows if the table does not exist."""
    return lake.imagery.read().orderBy("filename").limit(num_rows)


def build_lake_report(lake: Lake) -> DataFrame:
    """Union ``summarise_by_status`` (section ``tracks``) with the stored scenes (section ``imagery``)."""
    tracks_df = summarise_by_status(lake).selectExpr(
        "'tracks' AS section", "status AS name", "record_count", "max_wind"
    )
    imagery_df = lake.imagery.read().selectExpr(
        "'imagery' AS section", "filename AS name", "mean_radiance", "max_radiance"
    )
    return tracks_df.unionByName(imagery_df, allowMissingColumns=True)


def merge_release(release_df: DataFrame, table: TrackTable) -> None:
    """Merge a release into a track table that has a ``filename`` column, replacing rows file by file.

    A file's existing rows are deleted even if the release has no valid lines for it. Other files are unaffected.
    """
    table.merge(filenames(release_df), clean_tracks(release_df))


def compact_tracks(
    table: TrackTable,
    max_file_rows: int = MAX_FILE_ROWS,
    keep_versions: int | None = None,
) -> DataFrame:
    """Compact a track table and return row counts and before/after file counts per status and category.

    If ``keep_versions`` is set, all but that many of the most recent superseded versions are then expired.
    """
    partition_cols = ["status", "category"]
    before_df = materialize(
        table.file_rows()
        .groupBy(*partition_cols)
        .agg(*named_columns(files_before="count(*)")),
        "files",
    )
    table.compact(max_file_rows)
    if keep_versions is not None:
        table.expire(keep_versions)
    after_df = (
        table.file_rows()
        .groupBy(*partition_cols)
        .agg(*named_columns(files_after="count(*)", largest_file_rows="max(rows)"))
    )
    return (
        aggregate_count_and_peak(table.read(), *partition_cols)
        .join(before_df, partition_cols)
        .join(after_df, partition_cols)
    )


def expire(
    raw_zone: RawZone, lake: Lake, keep_versions: int, min_age: timedelta = timedelta()
) -> ExpiryResult:
    """Expire old versions of both lake tables and superseded downloads in the raw zone.

    Each table retains its latest ``keep_versions`` versions and any superseded less than ``min_age`` ago.
    Multipart download parts expire once their object has landed, or after a week if it has not.
    """
    table_results = [
        table.expire(keep_versions, min_age) for table in (lake.tracks, lake.imagery)
    ]
    results = [
        *table_results,
        raw_zone.tracks.expire(),
        raw_zone.scenes.expire(),
        PartStore(raw_zone.scenes).expire(),
    ]
    return ExpiryResult(
        *(
            [path for paths in field_values for path in paths]
            for field_values in zip(*results)
        )
    )


def sync_imagery(
    bucket: Bucket,
    raw_zone: RawZone,
    table: Table,
    scene_format: SceneFormat = NETCDF,
    prefix: str = "",
) -> None:
    """Incrementally sync the raw zone and an imagery table that has an ``origin`` column from a bucket.

    Only new and changed objects are transferred, written once and decoded. Each is upserted by filename,
    or its row is deleted if it is unreadable. Objects are committed to the raw zone last, so they remain
    pending after an interrupted sync, as do objects whose transfer failed.
    """
    sync_plan_df = acquisition.build_sync_plan(bucket.listing(prefix), raw_zone.files())
    pending_df = materialize(sync_plan_df.filter("is_due"), "due")
    if pending_df.isEmpty():
        return
    with raw_zone.landing_scenes(bucket.transfer(pending_df)) as transfers_df:
        downloaded_df = transfers_df.filter("error IS NULL").select(
            "filename", *get_byte_columns(transfers_df)
        )
        features_df = extract_scene_features(downloaded_df, scene_format).selectExpr(
            "*", "'bucket' AS origin"
        )
        table.merge(downloaded_df.select("filename"), features_df)


def _ingest_pending_objects(
    bucket: Bucket,
    transfer_fn: Callable[[DataFrame], DataFrame],
    listing_df: DataFrame,
    raw_zone: RawZone,
    path_expr: str,
) -> DataFrame:
    """Ingest pending objects in batches. Return the transfers without content, plus previously landed objects."""
    transfers_df = listing_df.filter("is_landed").selectExpr(
        "*", f"{path_expr} AS path"
    )
    for pending_df in split_into_waves(
        bucket, listing_df.filter("NOT is_landed"), path_expr
    ):
        with raw_zone.landing_scenes(transfer_fn(pending_df), path_expr) as stored_df:
            batch_df = materialize(stored_df.drop("content"), "transfers")
        transfers_df = batch_df.unionByName(transfers_df, allowMissingColumns=True)
    return transfers_df


def _acquire_tracks(raw_zone: RawZone, settings: Settings) -> None:
    if (manifest_df := _load_manifest(raw_zone.spark, settings)) is not None:
        outcomes_df = download_tracks(
            manifest_df,
            raw_zone,
            _create_network(raw_zone.spark, settings),
            settings.retry,
        )
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "track requests: %s",
                dict(outcomes_df.groupBy("outcome").count().collect()),
            )


def _acquire_scenes(raw_zone: RawZone, settings: Settings) -> None:
    if (bucket := _create_bucket(raw_zone.spark, settings)) is not None:
        multipart_bucket = MultipartBucket(bucket, raw_zone.scenes, settings.part_bytes)
        try:
            transfers_df = download_scenes(
                multipart_bucket, raw_zone, settings.prefix, settings.max_files
            )
        except ListingError as exc:
            logger.warning(
                "the bucket cannot be listed (%s); using the scenes at hand", exc
            )
            return
        PartStore(raw_zone.scenes).expire()
        failure_count, sample_error = transfers_df.selectExpr(
            "count(error)", "min(concat(object_key, ': ', error))"
        ).first()
        if failure_count:
            logger.warning(
                "%d scenes could not be copied, such as %s", failure_count, sample_error
            )


def _load_manifest(spark: SparkSession, settings: Settings) -> DataFrame | None:
    schema = SCHEMAS["url_manifest"]
    if settings.track_manifest:
        return spark.read.schema(schema).parquet(settings.track_manifest)
    requests = [
        (request_id, url, filename)
        for request_id, (filename, url) in enumerate(settings.track_urls.items())
    ]
    return spark.createDataFrame(requests, schema) if requests else None


def _create_network(spark: SparkSession, settings: Settings) -> Network:
    if not settings.recorded_responses:
        return LiveNetwork()
    responses_df = spark.read.schema(SCHEMAS["url_responses"]).parquet(
        settings.recorded_responses
    )
    return RecordedNetwork(responses_df)


def _create_bucket(
    spark: SparkSession, settings: Settings
) -> TableBucket | RemoteBucket | None:
    if settings.bucket_table:
        return TableBucket(
            spark.read.schema(SCHEMAS["bucket_objects"]).parquet(settings.bucket_table)
        )
    return (
        RemoteBucket(spark, settings.bucket, retry=settings.retry)
        if settings.bucket
        else None
    )
