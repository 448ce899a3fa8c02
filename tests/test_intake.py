"""Tests for bucket mirroring, folder packing and point-in-time forecast inputs."""

import hashlib
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from stormlake.models.forecast_inputs import build_point_in_time_inputs
from stormlake.plans import workflows
from stormlake.sources.bucket import RemoteBucket, TableBucket
from stormlake.sources.rasters import NPZ
from stormlake.sources.raw_zone import RawZone
from stormlake.sources.transfer import RetryPolicy
from tests.builders import (
    HOUR,
    START,
    archive,
    make_dataframe,
    make_report,
    make_file_row,
    make_tiles,
)
from tests.comparison import assert_same_rows, collect_rows

NO_BACKOFF = RetryPolicy(pause_seconds=0)
MICROSECOND = timedelta(microseconds=1)


def checksum(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_mirror_stores_only_complete_objects_and_is_idempotent(spark, tmp_path):
    failure_counts = {
        "1/a.nc": 0,
        "2/a.nc": 2,
        "3/a.nc": 3,
        "b.nc": 3,
        "c.nc": 1,
        "d.nc": 3,
        "1/": 0,
    }

    def flaky_connection(key, attempt, content, offset):
        yield content[offset : offset + 1]
        if attempt <= failure_counts[key]:
            raise ConnectionResetError
        yield content[offset + 1 :]

    objects_df = make_dataframe(
        spark,
        "bucket_objects",
        [make_file_row(key, key.encode()) for key in failure_counts],
    )
    zone = RawZone(
        spark, write_files(tmp_path, {"b.nc": b"earlier", "c.nc": b"earlier"})
    )
    expected = [
        ("1/a.nc", 1, "superseded", checksum(b"2/a.nc")),
        ("2/a.nc", 3, "landed", checksum(b"2/a.nc")),
        ("3/a.nc", 3, "failed", checksum(b"2/a.nc")),
        ("b.nc", 3, "failed", checksum(b"earlier")),
        ("c.nc", 2, "landed", checksum(b"c.nc")),
        ("d.nc", 3, "failed", None),
    ]
    for _ in range(2):
        assert_same_rows(
            workflows.mirror_bucket(
                TableBucket(objects_df, flaky_connection, NO_BACKOFF), zone
            ),
            expected,
        )
        assert len(list(tmp_path.rglob("_COMPLETE"))) == 1


def test_mirror_syncs_remote_updates_and_fails_when_landing_path_is_unwritable(
    spark, tmp_path
):
    bucket_dir = tmp_path / "store"
    zone = RawZone(spark, str(tmp_path / "raw"))
    bucket = RemoteBucket(spark, bucket_dir.as_uri(), retry=NO_BACKOFF)
    for content in (b"first", b"second"):
        write_files(bucket_dir, {"deep/down/a.nc": content})
        expected_row = ("deep/down/a.nc", 1, "landed", checksum(content))
        assert collect_rows(workflows.mirror_bucket(bucket, zone)) == [expected_row]
    with pytest.raises(Exception, match="a.nc"):
        workflows.mirror_bucket(
            bucket,
            RawZone(spark, zone.root, landing=str(bucket_dir / "deep/down/a.nc")),
        )


def test_pack_folder_records_outcome_for_each_matching_entry(spark, tmp_path):
    # The corrupt content is synthetic test data.
    scene_bytes = archive(CMI=np.ones(3))
    corrupt_files = {"empty.nc": b"", "bad.nc": b"<html>"}
    readable_files = dict.fromkeys(
        ("a.nc", "_b.nc", ".c.nc", "d e%20:é*.nc"), scene_bytes
    )
    ignored_files = {
        "sub.nc/deep.nc": scene_bytes,
        "upper.NC": scene_bytes,
        "notes.txt": b"x",
    }
    folder = write_files(
        tmp_path / "loose files", readable_files | corrupt_files | ignored_files
    )
    expected = [(name, "readable", scene_bytes) for name in readable_files] + [
        ("sub.nc", "not_a_file", None)
    ]
    expected += [
        (name, "unreadable", content) for name, content in corrupt_files.items()
    ]
    for _ in range(2):
        table = workflows.pack_folder(
            spark, folder, str(tmp_path / "packed"), NPZ, NO_BACKOFF
        )
        assert_same_rows(
            table.read().select("filename", "outcome", "content"), expected
        )


def test_point_in_time_features_exclude_data_received_after_cutoff(spark):
    valid_time = START + 12 * HOUR
    cutoff = START + 15 * HOUR
    reports = [
        make_report(1, 1, START, max_wind_knots=30),
        make_report(2, 1, START, max_wind_knots=35, received_at=cutoff),
        make_report(3, 1, START, max_wind_knots=40, received_at=cutoff + MICROSECOND),
        make_report(4, 1, valid_time, max_wind_knots=50),
        make_report(5, 1, valid_time, max_wind_knots=-99, received_at=cutoff),
        make_report(
            6, 1, valid_time, max_wind_knots=60, received_at=cutoff + MICROSECOND
        ),
        make_report(
            7,
            1,
            valid_time + 24 * HOUR,
            max_wind_knots=90,
            received_at=valid_time + 900 * HOUR,
        ),
        make_report(8, 1, valid_time + HOUR),
    ]
    scenes = [
        (1, 1, 13, START - 6 * HOUR, START),
        (2, 1, 13, cutoff - HOUR, cutoff),
        (3, 1, 13, cutoff - HOUR, cutoff),
        (4, 1, 13, cutoff, cutoff + MICROSECOND),
        (5, 1, 8, cutoff, cutoff),
        (6, 1, 13, cutoff, cutoff),
    ]
    radiances = enumerate((1, 2, 3, 4, 5, np.nan), start=1)
    tiles = [
        tile
        for n, radiance in radiances
        for tile in make_tiles(n, np.full((16, 16), radiance), 0, 0)
    ]
    tables = zip(
        ("storm_reports", "sector_scenes", "scene_tiles"), (reports, scenes, tiles)
    )
    result_df = build_point_in_time_inputs(
        *(make_dataframe(spark, *table) for table in tables)
    )
    assert_same_rows(
        result_df.select(
            "report_id",
            "wind_now",
            "wind_12h_ago",
            "scene_id",
            "mean_radiance",
            "actual_wind",
        ),
        [(1, 30, None, 1, 1.0, None), (5, None, 35, 3, 3.0, 90)],
    )
