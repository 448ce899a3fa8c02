"""Download planning for track files (from a manifest) and scenes (from a bucket listing)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.operators.scene_names import SCENE_SUFFIX, scene_files, with_filename
from stormlake.sources.file_rows import with_checksums
from stormlake.sources.in_place import map_side_join
from stormlake.sources.network import HOST_EXPR
from stormlake.sources.storage import materialize
from stormlake.sources.transfer import HTTP_ERROR, NO_CONNECTION, OK, TIMEOUT

_IS_COMPLETE = "url IS NOT NULL AND filename IS NOT NULL AND filename != ''"
_LANDED, _SUPERSEDED = "landed", "superseded"


def filter_valid_requests(manifest: DataFrame) -> DataFrame:
    """Return the requests that have both a URL and a non-empty target filename."""
    return manifest.filter(_IS_COMPLETE)


def summarize_requests(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's attempt count, final outcome (or ``invalid``) and successful response size."""
    results = responses.selectExpr(
        "url", "attempts", "outcome", "bigint(octet_length(content)) AS length"
    )
    attempted = (
        filter_valid_requests(manifest).join(results, "url").drop("url", "filename")
    )
    invalid = manifest.filter(f"NOT ({_IS_COMPLETE})").selectExpr(
        "request_id", "0 AS attempts", "'invalid' AS outcome"
    )
    return attempted.unionByName(invalid, allowMissingColumns=True)


def summarize_hosts(responses: DataFrame) -> DataFrame:
    """Aggregate outcome counts, mean attempts and total bytes per host. A missing host is ``''``."""
    outcomes = (OK, HTTP_ERROR, TIMEOUT, NO_CONNECTION)
    return responses.groupBy(*named_columns(host=HOST_EXPR)).agg(
        *named_columns(
            url_count="count(*)",
            **{
                f"{outcome}_count": f"count_if(outcome = '{outcome}')"
                for outcome in outcomes
            },
            mean_attempts="avg(attempts)",
            fetched_bytes="coalesce(sum(octet_length(content)), 0)",
        )
    )


def get_latest_successful_requests(
    manifest: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the ``url`` of the latest successful request per ``filename``, without reading response bodies."""
    succeeded = filter_valid_requests(manifest).join(
        responses.filter(f"outcome = '{OK}'").select("url"), "url"
    )
    return succeeded.groupBy("filename").agg(
        *named_columns(url="max_by(url, request_id)")
    )


def drop_folder_markers(listing: DataFrame) -> DataFrame:
    """Remove folder markers (keys ending in ``/``) from a bucket listing."""
    return listing.filter("NOT endswith(object_key, '/')")


def take_first_objects(listing: DataFrame, count: int) -> DataFrame:
    """Take the first ``count`` non-folder objects by key, then keep the greatest key per filename."""
    first_objects = (
        drop_folder_markers(listing).orderBy("object_key").limit(max(count, 0))
    )
    return _deduplicate_by_filename(first_objects, "object_key")


def flag_name_collisions(listing: DataFrame) -> DataFrame:
    """Return the non-folder objects, flagged as ``contested`` if another object has the same filename."""
    objects = with_filename(drop_folder_markers(listing))
    # Rebalance so the join reads the counts directly from a shuffle, which lets Spark split a skewed filename.
    collision_flags = (
        objects.groupBy("filename")
        .agg(*named_columns(contested="count(*) > 1"))
        .hint("rebalance")
    )
    return objects.join(collision_flags, "filename").drop("filename")


def resolve_name_collisions(
    transfers: DataFrame, landed_objects: DataFrame
) -> DataFrame:
    """Keep the content of stored transfers only for the greatest successful key of each filename.

    ``landed_objects`` were downloaded earlier. They count as candidates even though they have no transfer.
    """
    candidates = (
        transfers.filter("error IS NULL")
        .select("object_key")
        .union(landed_objects.select("object_key"))
    )
    selected_keys = (
        with_filename(candidates)
        .groupBy("filename")
        .agg(*named_columns(object_key="max(object_key)"))
    )
    selected_keys = materialize(selected_keys.drop("filename"), "winners")
    rejected = transfers.drop("content").join(selected_keys, "object_key", "left_anti")
    return map_side_join(
        transfers, selected_keys, ["object_key"], "left_semi"
    ).unionByName(
        rejected.withColumn("error", F.coalesce("error", F.lit(_SUPERSEDED))),
        allowMissingColumns=True,
    )


def summarize_resolved_transfers(
    transfers: DataFrame, checksums: DataFrame
) -> DataFrame:
    """Return each resolved transfer's ``attempts``, ``outcome`` and the ``sha256`` of the file at its ``path``."""
    outcome_expr = f"""CASE
        WHEN error != '{_SUPERSEDED}' THEN 'failed'
        WHEN source = object_key THEN '{_LANDED}'
        ELSE '{_SUPERSEDED}'
    END AS outcome"""
    return transfers.join(checksums, "path", "left").selectExpr(
        "object_key", "attempts", outcome_expr, "sha256"
    )


def summarize_transfers(transfers: DataFrame, checksums: DataFrame) -> DataFrame:
    """Return each transfer's ``attempts``, ``outcome``, ``bytes_received`` and, if it succeeded, ``sha256``."""
    return transfers.join(checksums, "path", "left").selectExpr(
        "object_key",
        "coalesce(attempts, 0) AS attempts",
        f"if(error IS NULL, '{_LANDED}', outcome) AS outcome",
        "coalesce(bytes_received, 0) AS bytes_received",
        "if(error IS NULL, sha256, NULL) AS sha256",
    )


def build_sync_plan(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each scene in the bucket or raw zone as ``new``, ``changed``, ``current`` or ``local_only``.

    The most recently modified object is used for each filename. It is ``changed`` if its length
    differs from the local file's or if it is newer than that file. No content is read.
    """
    scenes = listing.filter(f"endswith(object_key, '{SCENE_SUFFIX}')")
    remote = _deduplicate_by_filename(scenes, "struct(modified_at, object_key)")
    local = scene_files(files).selectExpr(
        "filename", "modified_at AS landed_at", "length AS landed_length"
    )
    action_expr = """CASE
        WHEN object_key IS NULL THEN 'local_only'
        WHEN landed_at IS NULL THEN 'new'
        WHEN length != landed_length OR modified_at > landed_at THEN 'changed'
        ELSE 'current'
    END"""
    return (
        remote.join(local, "filename", "full")
        .selectExpr(
            "filename",
            f"{action_expr} AS action",
            "object_key",
            "modified_at",
            "length",
        )
        .selectExpr("*", "action IN ('new', 'changed') AS is_due")
    )


def find_duplicate_files(scenes: DataFrame) -> DataFrame:
    """Return the scene files that duplicate an earlier file's content, with that filename as ``original``.

    Content is read once, to compute its checksum, and is never shuffled.
    """
    checksums = with_checksums(scenes).select(
        "filename", "modified_at", "length", "sha256"
    )
    checksums = materialize(checksums, "checksums")
    originals = checksums.groupBy("sha256").agg(
        *named_columns(
            original="min_by(filename, struct(modified_at, filename))",
            copies="count(*)",
        )
    )
    duplicates = checksums.join(originals.filter("copies > 1"), "sha256").filter(
        "filename != original"
    )
    return duplicates.select("filename", "original", "length")


def _deduplicate_by_filename(listing: DataFrame, order_expr: str) -> DataFrame:
    best_expr = f"max_by(struct(object_key, modified_at, length), {order_expr})"
    return (
        with_filename(listing)
        .groupBy("filename")
        .agg(*named_columns(best=best_expr))
        .select("filename", "best.*")
    )
