"""Tests for raw zone downloads: the current-version index, reruns and expiry. All content is synthetic."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stormlake import Lake, RawZone
from stormlake.plans import workflows
from stormlake.sources import storage
from stormlake.sources.bucket import TableBucket
from stormlake.sources.landing import LandingStore
from stormlake.sources.ledger import PathTree
from stormlake.sources.transfer import RetryPolicy
from tests.builders import HOUR, START, make_dataframe, make_file_row
from tests.comparison import assert_same_rows, collect_rows

ADDED_FILES_SCHEMA = "path string, modified_at timestamp, content binary, source string, attempts int, error string"


def adding(landing: LandingStore, **contents: bytes | None):
    rows = [
        (name, START, data, name, 1, None if data else "lost")
        for name, data in contents.items()
    ]
    return landing.adding(
        make_dataframe(landing.spark, ADDED_FILES_SCHEMA, rows).coalesce(1)
    )


def add(landing: LandingStore, **contents: bytes | None) -> None:
    with adding(landing, **contents):
        pass


def read_current_files(landing: LandingStore) -> dict[str, bytes]:
    rows = collect_rows(landing.files().select("path", "content"))
    assert len(rows) == len(dict(rows))
    return dict(rows)


def read_stored_contents(folder: Path) -> list[bytes]:
    tables = map(pq.read_table, folder.rglob("content/*/*.parquet"))
    return sorted(
        content
        for table in tables
        for content in table["content"].drop_null().to_pylist()
    )


def test_read_scans_only_data_files_with_current_versions(spark, tmp_path):
    landing = LandingStore(spark, str(tmp_path / "a b+%"), fan_in=3)
    assert read_current_files(landing) == {}
    add(landing, kept=b"once", daily=b"first")
    for day in range(8):
        add(landing, daily=b"day %d" % day, kept=None)
    assert read_current_files(landing) == {"kept": b"once", "daily": b"day 7"}
    assert sorted(Path(file).parent.name for file in landing.files().inputFiles()) == [
        "0",
        "8",
        "rows",
    ]
    (index_file,) = landing.index().inputFiles()
    assert Path(index_file).parent.name == "0-8" and landing.index().count() == 2

    assert len(landing.expire().removed) == 7
    assert (
        read_stored_contents(tmp_path) == [b"day 7", b"first", b"once"]
        and len(read_current_files(landing)) == 2
    )


def test_writer_omits_parquet_statistics_for_content_column(spark, tmp_path):
    add(LandingStore(spark, str(tmp_path)), a=b"least", b=b"most")
    (footer,) = map(pq.read_metadata, tmp_path.glob("content/0/*.parquet"))
    columns = {
        name: footer.row_group(0).column(n)
        for n, name in enumerate(footer.schema.names)
    }
    assert columns["path"].is_stats_set and not columns["content"].is_stats_set


def test_interrupted_batch_is_not_committed_and_next_batch_replaces_it(
    spark, tmp_path, monkeypatch
):
    landing = LandingStore(spark, str(tmp_path))
    add(landing, a=b"first")
    with pytest.raises(KeyboardInterrupt), adding(landing, a=b"stopped", b=b"stopped"):
        raise KeyboardInterrupt
    assert read_current_files(landing) == {"a": b"first"}
    monkeypatch.setattr(storage, "_written", PathTree())
    add(landing, a=b"second")
    assert read_current_files(landing) == {"a": b"second"}
    expiry = landing.expire()
    assert not expiry.removed
    assert [Path(folder).parent.name for folder in expiry.left] == [
        "_unused",
        "content",
    ]


def test_store_with_only_failed_transfers_is_readable_after_expiry(spark, tmp_path):
    landing = LandingStore(spark, str(tmp_path))
    add(landing, lost=None)
    assert landing.expire() == ([], []) and read_current_files(landing) == {}


def test_repack_compacts_batches_with_mostly_superseded_bytes(spark, tmp_path):
    landing = LandingStore(spark, str(tmp_path))
    assert landing.repack() == 0
    add(landing, a=b"a long first version", b=b"b", lost=None)
    add(landing, c=b"c", d=b"a long and lasting one")
    add(landing, a=b"A", c=b"C")
    files_before = read_current_files(landing)
    index_before = collect_rows(landing.index().drop("batch", "data_file"))
    assert not landing.expire().removed

    assert (landing.repack(), len(landing.expire().removed), landing.repack()) == (
        1,
        1,
        0,
    )
    assert read_stored_contents(tmp_path) == sorted([*files_before.values(), b"c"])
    assert (landing.repack(min_live_share=1), len(landing.expire().removed)) == (1, 1)
    assert (
        read_stored_contents(tmp_path) == sorted(files_before.values())
        and read_current_files(landing) == files_before
    )
    assert_same_rows(landing.index().drop("batch", "data_file"), index_before)


def test_mirror_rerun_transfers_and_stores_only_new_or_changed_objects(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))

    def run_mirror(allowed_keys: set[str], *objects) -> list[tuple]:
        def connection(key, attempt, content, offset):
            if key not in allowed_keys:
                raise RuntimeError(f"{key} was transferred again")
            yield content

        bucket = TableBucket(
            make_dataframe(spark, "bucket_objects", objects).coalesce(1), connection
        )
        return sorted(
            collect_rows(
                workflows.mirror_bucket(bucket, zone).select("object_key", "outcome")
            )
        )

    unchanged = [
        make_file_row("a.nc", b"a"),
        make_file_row("2/b.nc", b"b2"),
        make_file_row("1/c.nc", b"c1"),
    ]
    run_mirror(
        {"a.nc", "2/b.nc", "1/c.nc", "d.nc"}, *unchanged, make_file_row("d.nc", b"d1")
    )
    changed = [make_file_row("1/b.nc", b"b1"), make_file_row("2/c.nc", b"c2")]
    changed.append(make_file_row("d.nc", b"d2", START + HOUR))
    outcomes = run_mirror({key for key, *_ in changed}, *unchanged, *changed)
    assert [key for key, outcome in outcomes if outcome == "superseded"] == [
        "1/b.nc",
        "1/c.nc",
    ]
    assert (
        sorted(read_current_files(zone.scenes).values()) == [b"a", b"b2", b"c2", b"d2"]
        and len(outcomes) == 6
    )
    assert read_stored_contents(tmp_path) == [b"a", b"b2", b"c1", b"c2", b"d1", b"d2"]


def test_interrupted_mirror_preserves_committed_batches(spark, tmp_path, monkeypatch):
    objects = [make_file_row(f"{n % 2}/{n // 2}.nc", b"%2d" % n) for n in range(16)]
    bucket = TableBucket(
        make_dataframe(spark, "bucket_objects", objects).coalesce(1), wave_bytes=12
    )
    zone = RawZone(spark, str(tmp_path))

    def interrupt_second_batch(landing, files_df, add_batch=LandingStore.adding):
        if landing.exists():
            raise KeyboardInterrupt
        return add_batch(landing, files_df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LandingStore, "adding", interrupt_second_batch)
        workflows.mirror_bucket(bucket, zone)
    assert 0 < len(read_current_files(zone.scenes)) < 8
    outcomes_df = workflows.mirror_bucket(bucket, zone).select("object_key", "outcome")
    assert_same_rows(
        outcomes_df,
        [(key, "landed" if key > "1" else "superseded") for key, *_ in objects],
    )
    assert read_stored_contents(tmp_path) == [content for *_, content in objects[1::2]]


def test_download_stores_objects_by_full_key_and_rerun_fetches_only_missing(
    spark, tmp_path
):
    def slow_connection(key, attempt, content, offset):
        yield from (
            9,
            content[offset : offset + 1],
            11 if key == "2/a.nc" else 9,
            content[offset + 1 :],
        )

    keys = ("1/", "1/a.nc", "2/a.nc")
    objects_df = make_dataframe(
        spark, "bucket_objects", [make_file_row(key, b"abcde") for key in keys]
    )
    zone = RawZone(spark, str(tmp_path))
    checksum = hashlib.sha256(b"abcde").hexdigest()
    first_run_df = workflows.download_objects(
        TableBucket(objects_df, slow_connection, RetryPolicy(pause_seconds=0)), zone
    )
    assert_same_rows(
        first_run_df,
        [("1/a.nc", 1, "landed", 5, checksum), ("2/a.nc", 3, "timeout", 3, None)],
    )
    second_run_df = workflows.download_objects(TableBucket(objects_df), zone)
    assert_same_rows(
        second_run_df,
        [("1/a.nc", 0, "landed", 0, checksum), ("2/a.nc", 1, "landed", 5, checksum)],
    )
    assert read_current_files(zone.scenes) == {
        "raw/1/a.nc": b"abcde",
        "raw/2/a.nc": b"abcde",
    }


def test_expire_removes_old_versions_from_raw_zone_and_lake(spark, tmp_path):
    zone = RawZone(spark, f"{tmp_path}/raw")
    lake = Lake(spark, f"{tmp_path}/lake")
    for version in range(3):
        add(zone.tracks, atlantic=b"release %d" % version)
        lake.imagery.replace(
            make_dataframe(spark, lake.imagery.schema, [("a.nc", version, version)])
        )
    expiry = workflows.expire(zone, lake, keep_versions=1)
    assert (len(expiry.removed), expiry.left, len(lake.imagery.replaced())) == (
        3,
        [],
        1,
    )
    assert read_stored_contents(tmp_path) == [b"release 2"] and collect_rows(
        lake.imagery.read()
    ) == [("a.nc", 2, 2)]
