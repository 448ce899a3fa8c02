"""Queries that download into the raw zone, inspect the bucket, or build the whole lake."""

from pyspark.sql import DataFrame, SparkSession

from stormlake.functions.text import base_name
from stormlake.operators import acquisition, scene_names
from stormlake.plans import workflows
from stormlake.settings import Settings
from stormlake.sources.bucket import TableBucket
from stormlake.sources.inputs import input_path, read_input
from stormlake.sources.lake import Lake
from stormlake.sources.network import RecordedNetwork, fetch
from stormlake.sources.rasters import NPZ
from stormlake.sources.raw_zone import RawZone
from stormlake.sources.storage import create_scratch_dir
from stormlake.sources.transfer import RetryPolicy

# Object keys are laid out as product/year/day-of-year/hour. Downloads cover one hour, listings ten days.
DOWNLOAD_PREFIX = "IMG-L2-CMIPF/2023/240/12/"
LISTING_PREFIX = "IMG-L2-CMIPF/2023/24"
DOWNLOAD_COUNT = 10

_NO_DELAY_RETRY_POLICY = RetryPolicy(pause_seconds=0)


def url_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attempt count and outcome of each download request, to identify failing sources."""
    manifest = read_input(spark, data_dir, "url_manifest")
    fetched = fetch(
        acquisition.filter_valid_requests(manifest),
        _load_recorded_network(spark, data_dir),
        _NO_DELAY_RETRY_POLICY,
    )
    return acquisition.summarize_requests(manifest, fetched)


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes and attempt counts per host, to identify unreliable hosts."""
    manifest = acquisition.filter_valid_requests(
        read_input(spark, data_dir, "url_manifest")
    )
    return acquisition.summarize_hosts(
        fetch(manifest, _load_recorded_network(spark, data_dir), _NO_DELAY_RETRY_POLICY)
    )


def track_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the manifest's URLs into an empty raw zone and list each landed file with its checksum."""
    zone = RawZone(spark, create_scratch_dir(spark, "raw"))
    manifest = read_input(spark, data_dir, "url_manifest")
    workflows.download_tracks(
        manifest, zone, _load_recorded_network(spark, data_dir), _NO_DELAY_RETRY_POLICY
    )
    return zone.landed_tracks().selectExpr(
        "filename", "length", "sha2(content, 256) AS sha256"
    )


def scene_download(
    spark: SparkSession,
    data_dir: str,
    prefix: str = DOWNLOAD_PREFIX,
    count: int = DOWNLOAD_COUNT,
) -> DataFrame:
    """Copy the first ``count`` objects under a prefix into the raw zone, then list all files in the zone."""
    zone = RawZone(spark, data_dir, landing=create_scratch_dir(spark, "landing"))
    workflows.download_scenes(_load_bucket(spark, data_dir), zone, prefix, count)
    return zone.files().selectExpr(
        "path",
        "bigint(octet_length(content)) AS length",
        "sha2(content, 256) AS sha256",
        "source AS object_key",
    )


def raw_zone_repack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a raw zone, mirror the bucket over them, and compact away superseded data.

    Returns the zone's remaining files, each with the ``source`` it was copied from.
    """
    zone = RawZone(spark, create_scratch_dir(spark, "raw"))
    delivered_files = read_input(spark, data_dir, "scene_files").withColumnRenamed(
        "path", "object_key"
    )
    for bucket in (TableBucket(delivered_files), _load_bucket(spark, data_dir)):
        workflows.mirror_bucket(bucket, zone)
    zone.scenes.repack(min_live_share=1)
    zone.scenes.expire()
    return zone.files().selectExpr(
        "path", "source", "length", "sha2(content, 256) AS sha256"
    )


def object_prefix_scan(
    spark: SparkSession, data_dir: str, prefix: str = LISTING_PREFIX
) -> DataFrame:
    """Recursively list the objects under a key prefix without reading their content."""
    return (
        _load_bucket(spark, data_dir)
        .listing(prefix)
        .selectExpr(
            "object_key",
            f"{base_name('object_key')} AS base_name",
            f"endswith(object_key, '{scene_names.SCENE_SUFFIX}') AS is_netcdf",
            "modified_at",
            "length",
        )
    )


def bucket_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the bucket's scenes are missing or stale in the raw zone, and the bytes to fetch."""
    files = read_input(spark, data_dir, "scene_files")
    return acquisition.build_sync_plan(
        _load_bucket(spark, data_dir).listing(), files
    ).selectExpr(
        "filename", "action", "object_key", "if(is_due, length, 0) AS fetch_bytes"
    )


def scene_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the bucket by sector, band and scan time, flagging the latest version of each scan."""
    return scene_names.build_scan_catalog(_load_bucket(spark, data_dir).listing())


def scan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ten-minute scan cadence of each sector and band."""
    return scene_names.find_scan_gaps(_load_bucket(spark, data_dir).listing())


def raw_to_lake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both lake tables using ``data_dir`` as the raw zone, and report on what was written."""
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    return workflows.build_lake(RawZone(spark, data_dir), lake, NPZ)


def acquire_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from one ``Settings`` object: download, build both tables, and report."""
    work_dir = create_scratch_dir(spark, "run")
    settings = Settings(
        raw=data_dir,
        landing=f"{work_dir}/landing",
        lake=f"{work_dir}/lake",
        track_manifest=input_path(data_dir, "url_manifest"),
        recorded_responses=input_path(data_dir, "url_responses"),
        bucket_table=input_path(data_dir, "bucket_objects"),
        prefix=DOWNLOAD_PREFIX,
        max_files=DOWNLOAD_COUNT,
        retry=_NO_DELAY_RETRY_POLICY,
        scene_format=NPZ,
    )
    return workflows.run(spark, settings)


def _load_recorded_network(spark: SparkSession, data_dir: str) -> RecordedNetwork:
    return RecordedNetwork(read_input(spark, data_dir, "url_responses"))


def _load_bucket(spark: SparkSession, data_dir: str) -> TableBucket:
    return TableBucket(read_input(spark, data_dir, "bucket_objects"))
