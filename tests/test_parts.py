"""Tests for multipart downloads of large objects, using synthetic data and simulated connection failures."""

import hashlib
import random
import shutil
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stormlake import RawZone, Settings, run
from stormlake.plans import workflows
from stormlake.sources.bucket import RemoteBucket, TableBucket
from stormlake.sources.file_rows import with_checksums
from stormlake.sources.lake import IMAGERY_SCHEMA
from stormlake.sources.parts import MultipartBucket, PartStore
from stormlake.sources.rasters import NPZ
from stormlake.sources.stored import Table
from stormlake.sources.stores import StoreEntry
from stormlake.sources.transfer import RetryPolicy, ResponseStream
from tests.builders import HOUR, START, archive, make_dataframe, make_file_row
from tests.comparison import assert_same_rows, collect_rows

NO_BACKOFF = RetryPolicy(pause_seconds=0)
BODY = random.Random(1).randbytes(95)


def checksum(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def checksums_by_path(zone: RawZone) -> dict[str, str]:
    return dict(collect_rows(with_checksums(zone.files()).select("path", "sha256")))


def make_multipart_bucket(
    zone: RawZone, objects: list, connection=None, part_bytes=10, wave_bytes=None
) -> MultipartBucket:
    objects_df = make_dataframe(zone.spark, "bucket_objects", objects).coalesce(1)
    return MultipartBucket(
        TableBucket(objects_df, connection, NO_BACKOFF, wave_bytes),
        zone.scenes,
        part_bytes,
    )


def test_objects_of_any_size_download_intact_and_survive_zone_move(spark, tmp_path):
    bodies = {f"{size} é+%.nc": BODY[:size] for size in (0, 10, 11, 20, 95)}
    (bucket_dir := tmp_path / "bucket").mkdir()
    for name, body in bodies.items():
        (bucket_dir / name).write_bytes(body)
    zone = RawZone(spark, str(tmp_path / "a zone%"))
    source = RemoteBucket(spark, bucket_dir.as_uri(), retry=RetryPolicy(max_bytes=10))
    result_df = workflows.download_objects(
        MultipartBucket(source, zone.scenes, part_bytes=10), zone
    )
    assert_same_rows(
        result_df,
        [
            (name, 1, "landed", len(body), checksum(body))
            for name, body in bodies.items()
        ],
    )

    parts_df = PartStore(zone.scenes).read().filter("startswith(object_key, '95')")
    assert (
        parts_df.count() == 10
        and parts_df.select("place.file_name").distinct().count() > 1
    )
    moved_zone = RawZone(spark, shutil.move(zone.root, str(tmp_path / "moved")))
    assert checksums_by_path(moved_zone) == {
        f"raw/{name}": checksum(body) for name, body in bodies.items()
    }


def test_each_part_has_own_row_group_without_content_statistics(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    body = random.Random(2).randbytes(5_000_000)
    result_df = workflows.download_objects(
        make_multipart_bucket(zone, [make_file_row("a", body)], part_bytes=1 << 20),
        zone,
    )
    assert collect_rows(result_df.select("sha256")) == [(checksum(body),)]
    (footer,) = map(pq.read_metadata, tmp_path.rglob("wave=*/*.parquet"))
    column_chunks = [
        footer.row_group(n).column(footer.schema.names.index("content"))
        for n in range(5)
    ]
    assert [(chunk.num_values, chunk.is_stats_set) for chunk in column_chunks] == [
        (1, False)
    ] * 5


def test_failed_part_blocks_commit_and_rerun_fetches_only_that_part(spark, tmp_path):
    def simulate_timeout(key, attempt, content, offset):
        yield from (
            content[offset : offset + 2],
            11 if key == "a@30" else 1,
            content[offset + 2 :],
        )

    zone = RawZone(spark, str(tmp_path))
    objects = [make_file_row("a", BODY), make_file_row("b", BODY)]
    first_run_df = workflows.download_objects(
        make_multipart_bucket(zone, objects, simulate_timeout), zone
    )
    assert_same_rows(
        first_run_df,
        [("a", 3, "timeout", 91, None), ("b", 1, "landed", 95, checksum(BODY))],
    )
    assert list(checksums_by_path(zone)) == ["raw/b"] and PartStore(
        zone.scenes
    ).expire() == ([], [])

    rerun_df = workflows.download_objects(make_multipart_bucket(zone, objects), zone)
    assert_same_rows(
        rerun_df,
        [("a", 1, "landed", 10, checksum(BODY)), ("b", 0, "landed", 0, checksum(BODY))],
    )
    assert len(PartStore(zone.scenes).expire().removed) == 2
    assert checksums_by_path(zone) == dict.fromkeys(("raw/a", "raw/b"), checksum(BODY))


def test_interrupted_job_loses_only_in_flight_batch(spark, tmp_path, monkeypatch):
    zone = RawZone(spark, str(tmp_path))
    original_add = PartStore.add
    batches = []

    def fail_on_second_batch(store, transferred_df):
        batches.append(
            original_add(
                store, transferred_df.filter(f"assert_true({not batches}) IS NULL")
            )
        )
        return batches[-1]

    bucket = make_multipart_bucket(zone, [make_file_row("a", BODY)], wave_bytes=50)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(PartStore, "add", fail_on_second_batch)
        workflows.download_objects(bucket, zone)
    ((stored_bytes,),) = collect_rows(
        PartStore(zone.scenes).at_hand().selectExpr("sum(length)")
    )
    assert 0 < stored_bytes < 95 and not checksums_by_path(zone)
    result_df = workflows.download_objects(bucket, zone)
    assert collect_rows(result_df) == [
        ("a", 1, "landed", 95 - stored_bytes, checksum(BODY))
    ]


def test_stale_parts_of_replaced_object_are_ignored_and_expire(spark, tmp_path):
    def simulate_reset(key, attempt, content, offset):
        if key == "a@0":
            raise ConnectionResetError
        yield content

    zone = RawZone(spark, str(tmp_path))
    workflows.download_objects(
        make_multipart_bucket(zone, [make_file_row("a", BODY)], simulate_reset), zone
    )
    result_df = workflows.download_objects(
        make_multipart_bucket(zone, [make_file_row("a", BODY[::-1], START + HOUR)]),
        zone,
    )
    assert collect_rows(result_df) == [("a", 1, "landed", 95, checksum(BODY[::-1]))]
    removed_counts = [
        len(PartStore(zone.scenes).expire(age).removed) for age in (HOUR, timedelta())
    ]
    assert removed_counts == [1, 1] and not list(tmp_path.rglob("wave=*"))


def test_parts_from_different_versions_are_not_combined_when_listing_is_unchanged(
    spark, tmp_path
):
    def download(get_version) -> list[tuple]:
        @contextmanager
        def open_stream(request, attempt):
            version = get_version(request["start"])
            yield ResponseStream(
                [(version.encode() * 30)[attempt.offset :]], attempt.offset, 30, version
            )

        entry = StoreEntry("a", datetime(2023, 8, 28, tzinfo=UTC), 30, False)
        store = SimpleNamespace(pages=lambda prefix, size: [[entry]], open=open_stream)
        bucket = MultipartBucket(
            RemoteBucket(spark, "made-up://", store=store), zone.scenes, part_bytes=10
        )
        return collect_rows(workflows.download_objects(bucket, zone))

    zone = RawZone(spark, str(tmp_path))
    assert download(lambda start: "2" if start else "1") == [
        ("a", 1, "broken", 30, None)
    ]
    assert download(lambda start: "2") == [("a", 1, "landed", 10, checksum(b"2" * 30))]


def test_mirror_resolves_filename_collisions_between_multipart_objects(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    bodies = {"1/a": BODY, "2/a": BODY[:40], "1/b": BODY, "2/b": b"b"}
    result_df = workflows.mirror_bucket(
        make_multipart_bucket(zone, [make_file_row(*pair) for pair in bodies.items()]),
        zone,
    )
    expected_checksums = {"raw/a": checksum(BODY[:40]), "raw/b": checksum(b"b")}
    outcomes = {"1": "superseded", "2": "landed"}
    assert_same_rows(
        result_df,
        [
            (key, 1, outcomes[key[0]], expected_checksums[f"raw/{key[-1]}"])
            for key in bodies
        ],
    )
    assert checksums_by_path(zone) == expected_checksums


def test_multipart_scenes_sync_to_imagery_table_and_replaced_versions_expire(
    spark, tmp_path
):
    zone = RawZone(spark, f"{tmp_path}/raw")
    table = Table(spark, f"{tmp_path}/imagery", f"{IMAGERY_SCHEMA}, origin string")
    for hours in (0, 1):
        scene = make_file_row("a.nc", archive(CMI=[hours, 5]), START + hours * HOUR)
        workflows.sync_imagery(
            make_multipart_bucket(zone, [scene], part_bytes=100), zone, table, NPZ
        )
    assert collect_rows(table.read()) == [("a.nc", 3.0, 5.0, "bucket")]
    older_dir, _ = sorted(Path(zone.scenes.path, "files").iterdir())
    assert zone.scenes.expire().left == [str(older_dir)]


def test_full_run_downloads_large_scenes_in_parts_and_cleans_up_parts(spark, tmp_path):
    (bucket_dir := tmp_path / "bucket").mkdir()
    (bucket_dir / "a.nc").write_bytes(archive(CMI=range(101)))
    paths = {
        "raw": f"{tmp_path}/raw",
        "lake": f"{tmp_path}/lake",
        "bucket": bucket_dir.as_uri(),
    }
    settings = Settings(
        **paths, part_bytes=200, retry=RetryPolicy(max_bytes=200), scene_format=NPZ
    )
    assert collect_rows(run(spark, settings)) == [
        ("imagery", "a.nc", None, None, 50.0, 100.0)
    ]
    assert not list(tmp_path.rglob("wave=*"))
