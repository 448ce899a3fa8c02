"""Small cases with hand-computed expected results, so they cannot share a logic error with the SQL."""

import math
from datetime import timedelta

import numpy as np

from stormlake.plans import acquire, clouds, imagery, storms, tracks
from tests.builders import (
    HOUR,
    START,
    make_line_rows,
    make_observation_line,
    make_report,
    make_file_row,
    make_tiles,
    write_inputs,
)
from tests.comparison import assert_same_rows

MINUTE = timedelta(minutes=1)
KM_PER_DEGREE = 6371 * math.pi / 180
ANNA = (1, 1, "AL", 2023, "ANNA")


def make_single_tile(
    scene_id: int, *first_cells: float, rest: float = np.nan, column: int = 30
) -> list[tuple]:
    cells = np.full(256, rest)
    cells[: len(first_cells)] = first_cells
    return make_tiles(scene_id, cells.reshape(16, 16), 17, column)


def scan(scene_id: int, scan_time=START, band: int = 13) -> tuple:
    return scene_id, 1, band, scan_time, scan_time


def test_source_health(spark, tmp_path):
    urls = [
        "https://A.example/1",
        "https://a.example/1b",
        "https://a.example/2",
        "https://me@b.example/x",
    ]
    responses = [
        (urls[0], 1, 503, 5, b""),
        (urls[0], 2, 200, 5, b"12345"),
        (urls[1], 3, 404, 5, b"no"),
    ]
    responses.append((urls[2], 3, 200, 10_001, b"late"))
    manifest = [(n, url, "name") for n, url in enumerate([*urls, urls[0]])]
    data = write_inputs(tmp_path, url_manifest=manifest, url_responses=responses)
    expected = [
        ("a.example", 3, 1, 1, 1, 0, 8 / 3, 5),
        ("b.example", 1, 0, 0, 0, 1, 3.0, 0),
    ]
    assert_same_rows(acquire.source_health(spark, data), expected)


def test_duplicate_scene_files(spark, tmp_path):
    files = [
        *(make_file_row("raw/b.nc", b"same"), make_file_row("raw/c.nc", b"same")),
        *(
            make_file_row("raw/a.nc", b"same", START + HOUR),
            make_file_row("raw/d.nc", b"diff"),
        ),
        make_file_row("raw/old/e.nc", b"same", START - HOUR),
    ]
    actual = imagery.duplicate_scene_files(
        spark, write_inputs(tmp_path, scene_files=files)
    )
    assert_same_rows(actual, [("a.nc", "b.nc", 4), ("c.nc", "b.nc", 4)])


def test_feed_latency(spark, tmp_path):
    times = [START + 6 * n * HOUR for n in range(4)]
    reports = [
        make_report(n, 1, observed_at, received_at=observed_at + delay_minutes * MINUTE)
        for n, (observed_at, delay_minutes) in enumerate(zip(times, (40, 10, 500, 20)))
    ]
    reports += [reports[1], make_report(9, 1, START, received_at=START + 99 * HOUR)]
    actual = storms.feed_latency(spark, write_inputs(tmp_path, storm_reports=reports))
    assert_same_rows(actual, [(2023, 4, 1, 20, 500, 500)])


def test_track_error_cones(spark, tmp_path):
    """A storm moves east along the equator by 1, 1, 2 and 5 degrees, giving extrapolation errors of 0, 1 and 3."""
    reports = [
        make_report(n, 1, START + 12 * n * HOUR, 0, lon)
        for n, lon in enumerate((10, 11, 12, 14, 19))
    ]
    actual = storms.track_error_cones(
        spark, write_inputs(tmp_path, storm_reports=reports, storms=[ANNA])
    )
    one_degree_km = round(KM_PER_DEGREE)
    five_degrees_km = round(5 * KM_PER_DEGREE)
    assert_same_rows(
        actual,
        [
            ("AL", 12, 3, one_degree_km, one_degree_km),
            ("AL", 24, 2, one_degree_km, five_degrees_km),
        ],
    )


def test_landfall_decay_rates(spark, tmp_path):
    wind_by_hour = {0: 100, 6: 60, 12: 20, 25: 50}
    reports = [
        make_report(
            hours,
            1,
            START + hours * HOUR,
            max_wind_knots=wind,
            record_flag="" if hours else "L",
        )
        for hours, wind in wind_by_hour.items()
    ]
    actual = storms.landfall_decay_rates(
        spark, write_inputs(tmp_path, storm_reports=reports, storms=[ANNA])
    )
    assert_same_rows(actual, [("AL", 1, 1, math.log(73.3 / 33.3) / 6)])


def test_scene_tile_audit(spark, tmp_path):
    tiles = [
        *make_single_tile(1, 200, 210) * 2,
        *make_single_tile(1, rest=250, column=31),
        (1, 17, 32, [1.0]),
        *make_single_tile(3, rest=250),
    ]
    data = write_inputs(tmp_path, sector_scenes=[scan(1), scan(2)], scene_tiles=tiles)
    expected = [(1, True, 2, 1, 1, 254), (2, True, 0, 0, 0, 0), (3, False, 1, 0, 0, 0)]
    assert_same_rows(clouds.scene_tile_audit(spark, data), expected)


def test_diurnal_cloud_cycle(spark, tmp_path):
    """Local solar time at 60 degrees west is UTC-4, so midnight UTC is 20:00."""
    scenes = [
        scan(1),
        scan(2, START + 30 * MINUTE),
        scan(3, START + HOUR),
        scan(4, START + 4 * HOUR),
    ]
    tiles = [
        *make_single_tile(1, 200, 219, 220),
        *make_single_tile(2, 210),
        *make_single_tile(3, 250),
        *make_single_tile(4, 190),
    ]
    data = write_inputs(
        tmp_path,
        sector_scenes=scenes,
        scene_tiles=tiles,
        storm_reports=[make_report(1, 1, START)],
    )
    assert_same_rows(
        clouds.diurnal_cloud_cycle(spark, data),
        [(20, 2, 1.5, 205.0), (21, 1, 0.0, 250.0)],
    )


def test_gale_swaths(spark, tmp_path):
    """A radius of 61 nautical miles (113 km) is just over one degree, 59 is just under, and the diagonal needs 85."""
    radii = {"ne": 61, "se": 59, "sw": None, "nw": 85}
    data = write_inputs(
        tmp_path, storm_reports=[make_report(1, 1, START, 0, -180, gale_radii=radii)]
    )
    points = [(0, -180), (1, -180), (0, -179), (0, 179), (1, 179)]
    assert_same_rows(
        storms.gale_swaths(spark, data),
        [(1, *point, 1, START, START) for point in points],
    )


def test_storm_encounters(spark, tmp_path):
    """Nine degrees at the equator is 1,000.8 km, just over the encounter distance threshold."""
    lons_by_storm = {1: (179, 179, 179), 2: (-179, -172.1, -172), 3: (179, 179, 179)}
    reports = [
        make_report(3 * storm_id + n, storm_id, START + n * HOUR, 0, lon)
        for storm_id, lons in lons_by_storm.items()
        for n, lon in enumerate(lons)
    ]
    storm_rows = [ANNA, (2, 1, "WP", 2023, None), (3, 2, "AL", 2023, None)]
    actual = storms.storm_encounters(
        spark, write_inputs(tmp_path, storm_reports=reports, storms=storm_rows)
    )
    assert_same_rows(actual, [(1, 2, 2, START, START + HOUR, 2 * KM_PER_DEGREE)])


def test_rapid_intensification_episodes(spark, tmp_path):
    wind_by_hour = {0: 30, 24: 60, 48: 95, 54: 70, 72: 124, 78: 100}
    reports = [
        make_report(hours, 1, START + hours * HOUR, max_wind_knots=wind)
        for hours, wind in wind_by_hour.items()
    ]
    actual = storms.rapid_intensification_episodes(
        spark, write_inputs(tmp_path, storm_reports=reports)
    )
    first_episode = (START, START + 48 * HOUR, 30, 95, 2, 35)
    second_episode = (START + 54 * HOUR, START + 78 * HOUR, 70, 100, 1, 30)
    assert_same_rows(actual, [(1, *first_episode), (1, *second_episode)])


def test_track_release_diff(spark, tmp_path):
    header = "AL012023, ANNA, 3,"
    unchanged_line = make_observation_line(time="1800")
    old_rows = make_line_rows(
        "a",
        [
            header,
            make_observation_line(),
            make_observation_line(time="0600"),
            unchanged_line,
        ],
    ) + make_line_rows("b", [make_observation_line()])
    revised_line = make_observation_line("TS", 60, position="21.0N, 60.0W")
    new_rows = make_line_rows(
        "a",
        [
            header,
            unchanged_line.replace(" 70", " +70.9"),
            make_observation_line(wind=5),
            revised_line,
            make_observation_line(time="1200"),
        ],
    )
    actual = tracks.track_release_diff(
        spark, write_inputs(tmp_path, track_lines=old_rows, track_updates=new_rows)
    )
    expected = [
        ("0000", "revised", "HU", "TS", 70, 60, True),
        ("0600", "removed", "HU", None, 70, None, False),
        ("1200", "added", None, "HU", None, 70, False),
    ]
    assert_same_rows(actual, [("a", "AL012023", "20230801", *row) for row in expected])


def test_wind_pressure_fit(spark, tmp_path):
    """Wind speed is 10 * sqrt(pressure deficit), except in one report that is excluded from the fit."""
    reports = [
        make_report(
            n, 1, START + n * HOUR, max_wind_knots=10 * n, min_pressure_mb=1010 - n * n
        )
        for n in range(1, 11)
    ]
    reports.append(make_report(20, 1, START, status="EX"))
    actual = storms.wind_pressure_fit(
        spark, write_inputs(tmp_path, storm_reports=reports, storms=[ANNA])
    )
    assert_same_rows(actual, [("AL", 10, 10.0, 0.5, 0.0)])


def test_overshooting_tops(spark, tmp_path):
    next_hour = START + HOUR
    scenes = [
        scan(1),
        scan(2),
        scan(3, band=8),
        scan(4, next_hour),
        scan(5, next_hour, band=8),
        scan(6, next_hour + HOUR),
    ]
    tiles = [
        *make_single_tile(1, rest=100),
        *make_single_tile(2, 210, 215, 200, 190) * 2,
        *make_single_tile(3, 212, 220, 200),
        *make_single_tile(4, 200),
    ]
    actual = clouds.overshooting_tops(
        spark, write_inputs(tmp_path, sector_scenes=scenes, scene_tiles=tiles)
    )
    assert_same_rows(actual, [(1, START, 3, 1, 5.0), (1, next_hour, 0, 0, None)])


def test_cloud_top_cooling(spark, tmp_path):
    scenes = [
        scan(n + 1, START + minutes * MINUTE)
        for n, minutes in enumerate((0, 60, 70, 131))
    ]
    tiles = [
        *make_single_tile(1, 250, 250, 250, 250),
        *make_single_tile(2, 246, 247, 251),
        *make_single_tile(3, 200, column=31),
        *make_single_tile(4, 200),
    ]
    actual = clouds.cloud_top_cooling(
        spark, write_inputs(tmp_path, sector_scenes=scenes, scene_tiles=tiles)
    )
    assert_same_rows(actual, [(2, 1, 3, 1, -2.0, -4.0), (3, 2, 0, 0, None, None)])
