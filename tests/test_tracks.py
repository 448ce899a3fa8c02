"""Tests for the track pipeline: text file ingestion, table storage, and reporting."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake import Lake
from stormlake.operators import track_export, track_summaries, track_text
from stormlake.operators.fixes import get_current_fixes
from stormlake.plans import storms, tracks, workflows
from stormlake.sources import text_files
from stormlake.sources.inputs import LINE_SCHEMA
from stormlake.sources.lake import TrackTable
from stormlake.sources.storage import materialize
from tests.brute_force import run_reference_sql, within_rank_error
from tests.builders import (
    HOUR,
    START,
    make_dataframe,
    make_line_rows,
    make_observation_line,
    make_report,
    write_inputs,
)
from tests.comparison import assert_same_rows, collect_rows

# (line, rejection reason) pairs for a synthetic storm with deliberately malformed lines. None means accepted.
LINE_VALIDATION_CASES = (
    ("AL992023,          TESTSTORM,     25,", "header"),
    (make_observation_line("TS", 63), None),
    (make_observation_line("TS", 63), None),
    (make_observation_line("TS", "63.7"), None),
    (make_observation_line("HU", 137), None),
    (make_observation_line("EX", 70), None),
    (make_observation_line("TD", -98), None),
    (make_observation_line("LO", 20, position="  ,  "), None),
    ("999999999, 9999,  , XX, 21.0N,  61.0W,  10", None),
    (make_observation_line("TD", -99), "missing_wind"),
    (make_observation_line("", -999), "missing_wind"),
    (make_observation_line("TS", ""), "bad_wind"),
    (make_observation_line("TS", "1e2"), "bad_wind"),
    (make_observation_line("TS", 2147483648), "bad_wind"),
    (make_observation_line("  ", 40), "blank_status"),
    ("20230805, 0600,  , TS", "short_line"),
    (f" {make_observation_line()}", "not_observation"),
    ("", "not_observation"),
)
TRACK_LINES = [line for line, _ in LINE_VALIDATION_CASES]
EXPECTED_SUMMARY = [
    ("HU", 1, 137),
    ("EX", 1, 70),
    ("TS", 3, 63),
    ("LO", 1, 20),
    ("XX", 1, 10),
    ("TD", 1, -98),
]


def lines(spark, *files):
    return make_dataframe(
        spark,
        LINE_SCHEMA,
        [row for name, text in files for row in make_line_rows(name, text)],
    )


def partitions(table) -> set[str]:
    return {
        str(file.parent.relative_to(table.path))
        for file in Path(table.path).rglob("*.parquet")
    }


@pytest.mark.parametrize(("ansi", "line_end"), [("true", "\n"), ("false", "\r\n")])
def test_ingested_text_files_are_queryable_with_sql(
    spark, configure, tmp_path, ansi, line_end
):
    configure("spark.sql.ansi.enabled", ansi)
    (tmp_path / "storm.txt").write_bytes(line_end.join(TRACK_LINES).encode())
    (tmp_path / "empty.txt").touch()
    lake = Lake(spark, str(tmp_path / "lake"))
    workflows.build_track_table(
        text_files.read_lines(spark, str(tmp_path), "*.txt"), lake.tracks
    )

    assert collect_rows(workflows.summarise_by_status(lake)) == EXPECTED_SUMMARY
    result_df = lake.sql(
        "SELECT * FROM observations WHERE status = 'LO'", track_view="observations"
    )
    assert collect_rows(result_df) == [
        ("20230801", "0000", "", "", 20, "LO", "Non_Hurricane")
    ]
    assert "status=EX/category=Cat_1" in partitions(lake.tracks)
    metadata = pq.read_metadata(next(Path(lake.tracks.path).rglob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "SNAPPY"


def test_rejected_lines_report_first_failed_check(spark):
    expected = [
        ("a", n, line, reason)
        for n, (line, reason) in enumerate(LINE_VALIDATION_CASES, start=1)
        if reason
    ]
    assert_same_rows(
        track_text.get_rejected_lines(lines(spark, ("a", TRACK_LINES))), expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(("20230801", "HU", "70", "")) | st.text(max_size=4)),
        min_size=40,
    )
)
def test_every_line_is_either_valid_or_rejected(spark, fields):
    lines_df = lines(spark, ("a", map(",".join, fields)))
    valid_df = track_text.clean_tracks(lines_df)
    rejected_df = track_text.get_rejected_lines(lines_df)
    line_numbers_df = valid_df.select("line_no").union(rejected_df.select("line_no"))
    assert sorted(collect_rows(line_numbers_df)) == [
        (n + 1,) for n in range(len(fields))
    ]


def test_status_values_round_trip_through_partition_paths(spark, tmp_path):
    statuses = ["07", "7", "T/S", "hu", "HU", "\tHU", "a=%2F", "é", "\0", "X" * 400]
    statuses += ["__HIVE_DEFAULT_PARTITION__"]
    table = TrackTable(spark, str(tmp_path))
    workflows.build_track_table(
        lines(spark, ("a", map(make_observation_line, statuses))), table
    )
    assert_same_rows(table.read().select("status"), [(status,) for status in statuses])


def test_rebuild_removes_stale_partitions(spark, configure, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    lake = Lake(spark, str(tmp_path))
    workflows.build_track_table(lines(spark, ("a", TRACK_LINES)), lake.tracks)
    workflows.build_track_table(
        lines(spark, ("a", [make_observation_line("SD", 30)])), lake.tracks
    )
    assert partitions(lake.tracks) == {"status=SD/category=Non_Hurricane"}

    workflows.build_track_table(lines(spark, ("a", TRACK_LINES[:1])), lake.tracks)
    assert collect_rows(workflows.summarise_by_status(lake)) == []
    assert (
        collect_rows(track_summaries.compute_partition_totals(lake.tracks.read())) == []
    )
    assert [
        row[1:]
        for row in collect_rows(
            track_summaries.run_integrity_checks(lake.tracks.read())
        )
    ] == [(0, 0)] * 6


def test_merge_release_replaces_rows_by_filename_and_is_idempotent(spark, tmp_path):
    table = TrackTable(spark, str(tmp_path / "tracks"), "filename string")
    initial_df = lines(
        spark,
        ("kept", [make_observation_line("TS", 40)]),
        ("revised", TRACK_LINES),
        ("gone", [make_observation_line()]),
    )
    release_df = lines(
        spark,
        ("revised", [make_observation_line("TS", 45)]),
        ("new", [make_observation_line()]),
        ("gone", ["#"]),
    )
    workflows.build_track_table(initial_df, table)
    for _ in range(2):
        workflows.merge_release(release_df, table)
        stored_df = table.read().select("filename", "max_wind_knots")
        assert_same_rows(stored_df, [("kept", 40), ("revised", 45), ("new", 70)])
    assert partitions(table) == {
        "status=TS/category=Non_Hurricane",
        "status=HU/category=Cat_1",
    }


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    files = {
        name: [f"{name} {n}" for n in range(400)] for name in ("a b+%20.txt", "c.txt")
    }
    for name, text in files.items():
        (tmp_path / name).write_text("\n".join(text))
    expected = [
        row for name, text in files.items() for row in make_line_rows(name, text)
    ]
    assert_same_rows(text_files.read_numbered_lines(spark, str(tmp_path)), expected)


def test_splits_binary_content_into_numbered_lines(spark):
    files_df = make_dataframe(
        spark,
        "filename string, content binary",
        [("a", b"1\r\n2\r\xff\n\n5\n"), ("b", b"")],
    )
    assert collect_rows(text_files.split_numbered_lines(files_df)) == make_line_rows(
        "a", ["1", "2", "�", "", "5"]
    )


def test_exported_fixes_round_trip(spark, data_dir):
    exported_df = materialize(storms.best_track_export(spark, data_dir), "exported")
    parsed_df = track_text.attribute_to_storms(exported_df).selectExpr(
        "bigint(substr(storm_code, 3, length(storm_code) - 6))",
        *(
            "observed_at",
            "record_flag",
            "status",
            "lat",
            "lon",
            "max_wind_knots",
            "min_pressure_mb",
        ),
    )
    fixes_sql = """SELECT storm_id, observed_at, coalesce(record_flag, ''), trim(status), lat, lon, wind, pressure
        FROM fixes WHERE wind IS NOT NULL AND trim(status) <> ''"""
    assert_same_rows(parsed_df, run_reference_sql(data_dir, fixes_sql))
    audit_df = track_text.audit_headers(exported_df).selectExpr(
        "every(complete)", "sum(found)"
    )
    assert collect_rows(audit_df) == run_reference_sql(
        data_dir, "SELECT true, count(*) FROM fixes"
    )


def test_export_writes_one_sorted_file_per_storm_with_gale_radii(spark, tmp_path):
    radii = {"ne": 120, "se": 0, "sw": -5, "nw": None}
    reports = [
        make_report(1, 7, START + 6 * HOUR, gale_radii=radii),
        make_report(2, 7, START, -12.5, 170.0),
        make_report(3, 8, START),
    ]
    storms_df = make_dataframe(spark, "storms", [(7, 1, "AL", 2023, "ANNA")])
    lines_df = track_export.format_track_lines(
        get_current_fixes(make_dataframe(spark, "storm_reports", reports)), storms_df
    )
    text_files.write_text_files(lines_df, str(tmp_path))
    assert sorted(file.name for file in tmp_path.iterdir()) == [
        "AL072023.txt",
        "XX080000.txt",
    ]
    assert (tmp_path / "AL072023.txt").read_text().splitlines() == [
        "AL072023, ANNA, 2,",
        "20230801, 0000, , HU, 12.5S, 170.0E, 70, 980, -999, -999, -999, -999",
        "20230801, 0600, , HU, 20.0N, 60.0W, 70, 980, 120, 0, -999, -999",
    ]


def test_rejects_line_with_byte_order_mark(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        track_lines=make_line_rows(
            "a.txt", [f"\ufeff{make_observation_line()}", make_observation_line()]
        ),
    )
    assert tracks.track_etl(spark, input_dir).count() == 1


def test_approx_wind_quantiles_are_within_rank_error(spark, data_dir):
    winds_by_group = defaultdict(list)
    for status, date, wind in run_reference_sql(
        data_dir, "SELECT status, date, max_wind_knots FROM clean_lines"
    ):
        winds_by_group[status, int(date[:3]) * 10].append(wind)
    rows = collect_rows(tracks.approx_wind_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(winds_by_group[group])) for group in winds_by_group],
    )
    for status, decade, _, *estimates in rows:
        values = np.array(winds_by_group[status, decade])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values and within_rank_error(
                values, estimate, quantile, 0.005
            )
