"""Tests for URL fetching, bucket reads, raw zone ingestion and the full pipeline. No network access is needed."""

import hashlib
import random
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stormlake import Lake, RawZone, Settings, build_lake, run
from stormlake.operators import acquisition
from stormlake.operators.scene_names import scene_files
from stormlake.operators.scene_statistics import classify_read_outcomes
from stormlake.plans import acquire, workflows
from stormlake.plans.equivalent_sql import load_statements
from stormlake.sources import network
from stormlake.sources.bucket import ListingError, RemoteBucket, TableBucket
from stormlake.sources.inputs import OBJECT_SCHEMA, input_path
from stormlake.sources.network import LiveNetwork, RecordedNetwork
from stormlake.sources.rasters import NPZ
from stormlake.sources.transfer import RetryPolicy
from tests.brute_force import (
    features,
    read_raw_files,
    decode_scene_files,
    run_reference_sql,
)
from tests.builders import (
    archive,
    make_dataframe,
    make_line_rows,
    make_observation_line,
    make_file_row,
    write_inputs,
)
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows

URL = "https://tracks.example/atlantic"
NO_BACKOFF = RetryPolicy(pause_seconds=0)
KEYS = (
    "p/2023/240/12/b.nc",
    "p/2023/240/12/deep/a.gz",
    "p/2023/240/13/c.nc",
    "p/2023/25/d.nc",
    "top",
)


def test_fetch_rejects_local_file_urls(spark, tmp_path):
    (tmp_path / "private").write_text("made up")
    url = (tmp_path / "private").as_uri()
    fetched_df = network.fetch(
        make_dataframe(spark, "url string", [(url,)] * 2), LiveNetwork(), NO_BACKOFF
    )
    assert collect_rows(fetched_df) == [(url, 3, "no_connection", None)]


def test_download_upserts_by_filename_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "loose.txt").write_text("loose")
    (tmp_path / "a.txt").write_text("delivered")
    zone = RawZone(spark, str(tmp_path))

    def download(**bodies) -> None:
        manifest_df = make_dataframe(
            spark, "url_manifest", [(0, name, f"{name}.txt") for name in bodies]
        )
        responses = [
            (name, 1, 200 if body else 404, 5, body) for name, body in bodies.items()
        ]
        recorded_network = RecordedNetwork(
            make_dataframe(spark, "url_responses", responses)
        )
        workflows.download_tracks(manifest_df, zone, recorded_network, NO_BACKOFF)

    download(a=b"first", b=b"first")
    download(a=b"second", b=None, loose=None)
    assert_same_rows(
        zone.track_lines(),
        [("a.txt", "second"), ("b.txt", "first"), ("loose.txt", "loose")],
    )


@pytest.mark.parametrize(
    "subfolder", ["_private", "old", "year=2023", "lake/status=HU"]
)
def test_raw_zone_ignores_subfolders(spark, tmp_path, subfolder):
    (tmp_path / subfolder).mkdir(parents=True)
    for name in ("a.txt", "a.nc", f"{subfolder}/b.txt", f"{subfolder}/b.nc"):
        (tmp_path / name).write_text("text")
    zone = RawZone(spark, str(tmp_path))
    assert collect_rows(zone.track_lines()) == [("a.txt", "text")]
    assert collect_rows(zone.files().select("path")) == [("raw/a.nc",)]


def test_read_outcomes_include_empty_and_hidden_scene_files(spark, tmp_path):
    folder = tmp_path / "raw zone+é"
    folder.mkdir()
    for name in ("a.nc", "_b.nc", ".c.nc", "_notes.txt"):
        (folder / name).write_bytes(archive(CMI=[1, 2]))
    (folder / "empty.nc").touch()
    outcomes_df = classify_read_outcomes(
        scene_files(RawZone(spark, str(folder)).files()), NPZ
    )
    validity_df = outcomes_df.select("filename", "valid")
    assert_same_rows(
        validity_df,
        [("a.nc", True), ("_b.nc", True), (".c.nc", True), ("empty.nc", False)],
    )


def test_rebuild_from_empty_track_file_clears_table(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    lake = Lake(spark, str(tmp_path / "lake"))
    (tmp_path / "a.txt").write_text(make_observation_line())
    assert collect_rows(build_lake(zone, lake)) == [("tracks", "HU", 1, 70, None, None)]
    (tmp_path / "a.txt").write_text("")
    assert collect_rows(build_lake(zone, lake)) == []


@pytest.fixture
def remote_bucket(spark, tmp_path):
    for key in KEYS:
        (tmp_path / "bucket" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bucket" / key).write_text(key)
    return RemoteBucket(spark, (tmp_path / "bucket").as_uri(), retry=NO_BACKOFF)


@pytest.mark.parametrize(
    "prefix", ["", "p/2023/24", "p/2023/240/12/", "p/2023/240/12/b", "missing/"]
)
def test_remote_listing_matches_literal_prefix_recursively(remote_bucket, prefix):
    listing_df = remote_bucket.listing(prefix).select("object_key", "length")
    assert_same_rows(
        listing_df, [(key, len(key)) for key in KEYS if key.startswith(prefix)]
    )


def test_scene_download_preserves_content_and_is_idempotent(
    spark, remote_bucket, tmp_path
):
    zone = RawZone(spark, str(tmp_path / "raw"))
    transfer_counts = [
        workflows.download_scenes(remote_bucket, zone, "p/2023/24", 2).count()
        for _ in range(2)
    ]
    assert transfer_counts == [2, 0]
    expected = [
        ("raw/b.nc", KEYS[0].encode(), KEYS[0]),
        ("raw/a.gz", KEYS[1].encode(), KEYS[1]),
    ]
    assert_same_rows(zone.files().select("path", "content", "source"), expected)


def test_download_reports_object_deleted_after_listing_and_continues(
    spark, remote_bucket, tmp_path
):
    for n in range(10):
        (tmp_path / f"bucket/hour-{n}.nc").write_text("made up")
    listing_df = remote_bucket.listing("hour-")
    (tmp_path / "bucket/hour-4.nc").unlink()
    stale_bucket = SimpleNamespace(
        listing=lambda prefix: listing_df, transfer=remote_bucket.transfer
    )
    zone = RawZone(spark, str(tmp_path / "raw"))
    transfers_df = workflows.download_scenes(stale_bucket, zone, "hour-", 10)
    assert collect_rows(
        transfers_df.filter("error LIKE 'FileNotFoundError%'").select("object_key")
    ) == [("hour-4.nc",)]
    assert_same_rows(
        zone.files().select("path"),
        [(f"raw/hour-{n}.nc",) for n in range(10) if n != 4],
    )


def test_invalid_bucket_uri_raises_listing_error(spark):
    with pytest.raises(ListingError):
        RemoteBucket(spark, "nowhere://bucket").listing()


def test_run_fails_when_landing_path_is_unwritable(spark, remote_bucket, tmp_path):
    (tmp_path / "blocked").write_text("a file where a folder is needed")
    folders = {name: str(tmp_path / name) for name in ("raw", "lake")}
    with pytest.raises(Exception, match="blocked"):
        run(
            spark,
            Settings(
                **folders, landing=str(tmp_path / "blocked"), bucket=remote_bucket.uri
            ),
        )


def test_large_files_are_written_in_small_row_groups(spark, configure, tmp_path):
    configure("parquet.block.size", 100_000)
    rng = random.Random(0)
    objects_df = make_dataframe(
        spark,
        OBJECT_SCHEMA,
        [make_file_row(f"{n}.nc", rng.randbytes(60_000)) for n in range(12)],
    )
    workflows.download_scenes(
        TableBucket(objects_df.coalesce(1)), RawZone(spark, str(tmp_path)), "", 12
    )
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("content/*/*.parquet")]
    row_counts = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_counts) == 12 and max(row_counts) <= 2


@pytest.mark.parametrize(
    ("count", "keys"), [(-1, []), (0, []), (2, ["p/B", "p/a"]), (9, ["p/B", "p/z/a"])]
)
def test_take_first_objects_sorts_bytewise_and_keeps_last_key_per_filename(
    spark, count, keys
):
    objects_df = make_dataframe(
        spark,
        OBJECT_SCHEMA,
        [make_file_row(key, b"") for key in ("p/z/a", "p/a", "p/", "p/B", "o")],
    )
    selected_df = acquisition.take_first_objects(
        TableBucket(objects_df).listing("p/"), count
    )
    assert_same_rows(selected_df.select("object_key"), [(key,) for key in keys])


def expected_report_rows(tracks_dir: str, files: dict[str, bytes]) -> list[tuple]:
    summary = (
        connect_duckdb(tracks_dir)
        .sql(load_statements()["lake_status_summary"])
        .fetchall()
    )
    return [("tracks", *row, None, None) for row in summary] + [
        ("imagery", name, None, None, mean, peak)
        for name, mean, peak in features(decode_scene_files(files))
    ]


def test_builds_track_and_imagery_tables_from_raw_zone(spark, data_dir):
    assert_same_rows(
        acquire.raw_to_lake_build(spark, data_dir),
        expected_report_rows(data_dir, read_raw_files(data_dir)),
    )


def test_full_run_builds_lake_from_downloaded_files(spark, data_dir, tmp_path):
    def get_expected_files(query_name: str, content_sql: str) -> dict[str, bytes]:
        payloads = (
            content or b"" for (content,) in run_reference_sql(data_dir, content_sql)
        )
        content_by_checksum = {
            hashlib.sha256(content).hexdigest(): content for content in payloads
        }
        rows = connect_duckdb(data_dir).sql(load_statements()[query_name]).fetchall()
        return {name: content_by_checksum[checksum] for name, _, checksum, *_ in rows}

    track_files = get_expected_files("track_download", "SELECT body FROM url_responses")
    imagery_files = get_expected_files(
        "scene_download",
        "SELECT content FROM (FROM scene_files UNION FROM bucket_objects)",
    )
    lines = [
        row
        for row in run_reference_sql(data_dir, "SELECT * FROM track_lines")
        if row[0] not in track_files
    ]
    for name, content in track_files.items():
        lines += make_line_rows(
            name, re.split(r"\r\n|\r|\n", content.decode(errors="replace"))
        )
    expected = expected_report_rows(
        write_inputs(tmp_path, track_lines=lines), imagery_files
    )
    assert_same_rows(acquire.acquire_build_report(spark, data_dir), expected)


def test_run_from_settings_file_tolerates_source_failures(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        url_responses=[(URL, 2, 200, 5, make_observation_line("TS", 40).encode())],
    )
    (tmp_path / "bucket/hour").mkdir(parents=True)
    (tmp_path / "bucket/hour/a.nc").write_bytes(archive(CMI=[1, 2]))

    def run_pipeline(bucket: str, attempts: int):
        (tmp_path / "settings.toml").write_text(f"""
            raw = "{tmp_path}/raw"
            lake = "{tmp_path}/lake"
            bucket = "{bucket}"
            prefix = "hour/"
            recorded_responses = "{input_path(input_dir, "url_responses")}"
            track_urls = {{ "atlantic.txt" = "{URL}" }}
            retry = {{ attempts = {attempts}, pause_seconds = 0 }}
            scene_format = {{ container = "npz" }}
            """)
        return run(spark, Settings.from_toml(str(tmp_path / "settings.toml")))

    expected = [
        ("tracks", "TS", 1, 40, None, None),
        ("imagery", "a.nc", None, None, 1.5, 2.0),
    ]
    assert_same_rows(run_pipeline((tmp_path / "bucket").as_uri(), attempts=2), expected)
    assert_same_rows(run_pipeline("nowhere://bucket", attempts=1), expected)
