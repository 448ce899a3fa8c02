"""Tests for cold cloud detection, cloud system tracking, storm centre estimation and cloud motion."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from stormlake.functions.geo import KM_PER_DEGREE
from stormlake.operators import cloud_objects, cloud_patterns, storm_imagery, tiles
from stormlake.operators.fixes import get_current_fixes
from stormlake.plans import clouds
from stormlake.sources import in_place
from tests.brute_force import find_cold_objects, connected_components, run_reference_sql
from tests.builders import (
    HOUR,
    START,
    make_dataframe,
    make_report,
    make_tiles,
    write_inputs,
)
from tests.comparison import assert_same_rows, collect_rows


def make_scenes_and_tiles(spark, rasters, top=18, left=89, step=HOUR):
    """Build scene and tile DataFrames for consecutive infrared scans of one storm.

    By default, the scans cross the antimeridian.
    """
    scene_rows = [(n, 1, 13, START + n * step, START) for n in range(len(rasters))]
    tile_rows = [
        tile
        for n, raster in enumerate(rasters)
        for tile in make_tiles(n, raster, top, left)
    ]
    return make_dataframe(spark, "sector_scenes", scene_rows), make_dataframe(
        spark, "scene_tiles", tile_rows + tile_rows[:1]
    )


@pytest.mark.parametrize(
    "job",
    [
        tiles.compute_band_histograms,
        lambda _, tiles_df: tiles.overviews(tiles_df),
        lambda _, tiles_df: tiles.compute_scene_statistics(tiles_df),
    ],
    ids=["histograms", "overviews", "statistics"],
)
def test_tiles_are_deduplicated_across_partitions(spark, awkward_dir, job):
    scenes_df, tiles_df = clouds.read_scenes(spark, awkward_dir)
    duplicated_df = tiles_df.union(tiles_df.repartition(3)).union(
        tiles_df.where("tile_col = 0")
    )
    assert_same_rows(
        job(scenes_df, duplicated_df), collect_rows(job(scenes_df, tiles_df))
    )


def test_radial_profiles_look_up_fixes_only_for_storms_with_infrared_scenes(
    spark, monkeypatch
):
    searched_storm_ids = []
    nearest_in_time = storm_imagery.nearest_in_time

    def spy_nearest_in_time(scenes_df, scene_time, fixes_df, *args):
        searched_storm_ids.extend(collect_rows(fixes_df.select("storm_id")))
        return nearest_in_time(scenes_df, scene_time, fixes_df, *args)

    monkeypatch.setattr(storm_imagery, "nearest_in_time", spy_nearest_in_time)
    scenes_df = make_dataframe(
        spark, "sector_scenes", [(1, 1, 13, START, START), (2, 2, 8, START, START)]
    )
    fixes_df = get_current_fixes(
        make_dataframe(
            spark, "storm_reports", [make_report(n, n, START) for n in (1, 2, 3)]
        )
    )
    storm_imagery.compute_radial_profiles(
        scenes_df, make_dataframe(spark, "scene_tiles", []), fixes_df
    )
    assert searched_storm_ids == [(1,)]


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_radial_profiles_handle_null_unmatched_and_duplicate_rows(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(in_place, "MAX_BROADCAST_ROWS", broadcast_rows)
    storms_and_times = [
        (1, START),
        (1, START),
        (None, START),
        (1, None),
        (2, START),
        (3, START),
    ]
    scene_rows = [
        (n, storm_id, 13, time, START)
        for n, (storm_id, time) in enumerate(storms_and_times)
    ]
    tile_rows = [
        tile
        for n, *_ in scene_rows
        for tile in make_tiles(n, np.full((16, 16), 200.0), 17, 30)
    ]
    reports = [
        make_report(n, storm_id, START, 20.0, -58.0)
        for n, storm_id in enumerate([1, None, 2, 4])
    ]
    reports.append(make_report(9, 2, START, latitude=None))
    data_dir = write_inputs(
        tmp_path,
        sector_scenes=scene_rows + scene_rows[1:2],
        scene_tiles=tile_rows * 2,
        storm_reports=reports * 2,
    )
    assert_same_rows(
        clouds.storm_radial_profiles(spark, data_dir).where("ring = 0"),
        [(0, 0, 1, START, 12, 200.0, 200.0), (1, 0, 1, START, 24, 200.0, 200.0)],
    )


def test_radial_profiles_without_scenes_are_empty(spark, tmp_path):
    data_dir = write_inputs(tmp_path, storm_reports=[make_report(1, 1, START)])
    assert collect_rows(clouds.storm_radial_profiles(spark, data_dir)) == []


def test_cold_objects_match_flood_fill_reference(spark, data_dir):
    expected = [
        (
            scene_id,
            *next(iter(cells)),
            len(cells),
            min(cells.values()),
            np.mean(list(cells.values())),
        )
        for scene_id, objects in find_cold_objects(data_dir).items()
        for cells in objects
    ]
    assert_same_rows(clouds.cold_cloud_objects(spark, data_dir), expected)


def test_winding_cloud_band_is_detected_as_one_object(spark):
    raster = np.full((64, 64), 290.0)
    raster[::2] = raster[1::4, -1] = raster[3::4, 0] = 200
    objects_df = cloud_objects.detect_cold_objects(
        *make_scenes_and_tiles(spark, [raster], left=88)
    )
    assert collect_rows(objects_df) == [(0, 288, 0, 32 * 64 + 32, 200.0, 200.0)]


def test_cloud_systems_match_connected_components_across_scans(spark, data_dir):
    scans = run_reference_sql(
        data_dir,
        "SELECT storm_id, scanned_at, scene_id FROM scenes WHERE band = 13 AND is_current",
    )
    objects_by_scan = {
        scan: find_cold_objects(data_dir).get(scan[2], []) for scan in scans
    }
    node_lookup = {
        scan: {
            cell: (scan, min(cells))
            for cells in objects_by_scan[scan]
            for cell in cells
        }
        for scan in scans
    }
    adjacency = defaultdict(set)
    for earlier, later in itertools.pairwise(sorted(scans)):
        if earlier[0] == later[0] and later[1] - earlier[1] <= 7 * HOUR:
            for cell in node_lookup[earlier].keys() & node_lookup[later].keys():
                adjacency[node_lookup[earlier][cell]].add(node_lookup[later][cell])
                adjacency[node_lookup[later][cell]].add(node_lookup[earlier][cell])
    object_sizes = {
        (scan, min(cells)): len(cells)
        for scan in scans
        for cells in objects_by_scan[scan]
    }
    expected = []
    for system in connected_components(object_sizes, adjacency.__getitem__):
        (storm_id, first_at, scene_id), anchor = system[0]
        cells_per_scan = sum(
            (Counter({node[0]: object_sizes[node]}) for node in system), Counter()
        )
        last_at = system[-1][0][1]
        expected.append(
            (
                scene_id,
                *anchor,
                storm_id,
                first_at,
                last_at,
                len(system),
                max(cells_per_scan.values()),
            )
        )
    assert_same_rows(clouds.cloud_system_tracks(spark, data_dir), expected)


def test_late_merge_connects_two_cloud_tracks_across_tasks(spark):
    separate = np.full((16, 16), 290.0)
    separate[2, 2] = separate[2, 9] = 200
    merged = separate.copy()
    merged[2, 2:9] = 200
    rasters = [separate] * 9 + [merged, np.full((16, 16), 290.0), separate]
    systems_df = cloud_objects.track_cloud_systems(
        *make_scenes_and_tiles(spark, rasters, left=0), scans_per_task=2
    )
    summary_df = systems_df.select(
        "scene_id", "anchor_col", "object_count", "peak_cells"
    )
    assert_same_rows(summary_df, [(0, 2, 19, 8), (11, 2, 1, 1), (11, 9, 1, 1)])


def make_cloud_field(down: float = 0, across: float = 0) -> np.ndarray:
    """Generate a smooth, irregular cloud field over 3 x 3 tiles, shifted by `down` rows and `across` columns."""
    row, col = np.indices((48, 48))
    blob_centres = np.random.default_rng(1).uniform(-4, 52, (90, 2))
    depth = sum(
        np.exp(-((row - down - r) ** 2 + (col - across - c) ** 2) / 12)
        for r, c in blob_centres
    )
    return 270 - 20 * depth


def test_motion_vectors_recover_known_shift(spark):
    shifted = make_cloud_field(down=-2.5, across=4.25)
    shifted[20, 20:24] = np.nan
    scans = make_scenes_and_tiles(
        spark, [make_cloud_field(), shifted, np.full((48, 48), 295.0)], step=2 * HOUR
    )
    vectors_pdf = cloud_patterns.compute_motion_vectors(*scans).toPandas()
    cell_speed = 0.25 * KM_PER_DEGREE * 1000 / 7200
    assert set(vectors_pdf.scene_id) == {1} and -178 in set(vectors_pdf.lon)
    assert np.allclose(vectors_pdf.v_ms, 2.5 * cell_speed, atol=0.25 * cell_speed)
    eastward = vectors_pdf.u_ms / np.cos(np.radians(vectors_pdf.lat))
    assert np.allclose(eastward, 4.25 * cell_speed, atol=0.25 * cell_speed)
    assert vectors_pdf.direction_deg.between(230, 250).all()


def test_rapid_scan_winds_recover_known_wind_and_confirm_only_consistent_vectors(spark):
    offsets = [(0, 0), (-1.5, 2.25), (-3, 4.5), (0, 4.5)]
    scenes_df, tiles_df = make_scenes_and_tiles(
        spark, [make_cloud_field(*offset) for offset in offsets], 0, 0, step=HOUR / 20
    )
    winds_df = cloud_patterns.compute_rapid_scan_winds(
        scenes_df, tiles_df.union(tiles_df)
    ).where("tile_row = 1 AND tile_col = 1")
    winds_pdf = winds_df.orderBy("scene_id").toPandas()
    cell_speed = 2_000 / 180
    expected = np.array([(2.25, 1.5), (2.25, 1.5), (0, -3)])
    assert np.allclose(
        winds_pdf[["u_ms", "v_ms"]], expected * cell_speed, atol=0.25 * cell_speed
    )
    assert winds_pdf.confirmed.tolist() == [True, True, False]


def test_rapid_scan_grid_does_not_wrap(spark):
    scans = make_scenes_and_tiles(
        spark, [make_cloud_field(), make_cloud_field(0, 8)], left=89, step=HOUR / 12
    )
    winds_df = cloud_patterns.compute_rapid_scan_winds(*scans).where(
        "abs(u_ms - 8 * 2000 / 300) < 2 AND abs(v_ms) < 2"
    )
    assert set(collect_rows(winds_df.select("tile_col", "change_ms", "confirmed"))) == {
        (0, None, False)
    }


def test_most_rapid_scan_winds_are_consistent_between_scans(spark, sample_dir):
    compared_df = clouds.rapid_scan_winds(spark, sample_dir).where(
        "change_ms IS NOT NULL"
    )
    count, confirmed_ratio, median_change = compared_df.selectExpr(
        "count(*)", "avg(int(confirmed))", "median(change_ms)"
    ).first()
    assert count > 200 and confirmed_ratio > 0.9 and median_change < 1.5


def test_centre_fixes_locate_eye_and_skip_clear_sky(spark):
    radius = np.hypot(*(np.indices((48, 48)) - np.array([21.3, 16.6])[:, None, None]))
    storm_raster = 290 - 85 * np.exp(-(radius**2) / 90) + 60 * np.exp(-(radius**2) / 2)
    lat = 90 - (288 + 21.3 + 0.5) / 4
    lon = (16.6 - 16 + 0.5) / 4 - 180
    track = [
        make_report(1, 1, START - HOUR, 12.5, 179.8),
        make_report(2, 1, START + HOUR, 12.7, -179.4),
    ]
    scans = make_scenes_and_tiles(
        spark, [storm_raster, np.full((48, 48), 295.0), np.full((48, 48), np.nan)]
    )
    fixes_df = get_current_fixes(make_dataframe(spark, "storm_reports", track))
    (fix,) = cloud_patterns.estimate_storm_centres(*scans, fixes_df).collect()
    assert (fix.lat, fix.lon) == pytest.approx((lat, lon), abs=0.05)
    assert (fix.track_lat, fix.track_lon) == pytest.approx((12.6, -179.8))
    assert fix.symmetry > 0.9 and fix.offset_km < 15


def test_centre_fixes_agree_with_reported_track(spark, sample_dir):
    offsets = (
        clouds.imagery_centre_fixes(spark, sample_dir).toPandas().offset_km.dropna()
    )
    assert len(offsets) > 50 and offsets.median() < 30


@pytest.mark.parametrize(
    "query", [clouds.cloud_motion_vectors, clouds.imagery_centre_fixes]
)
def test_malformed_tiles_yield_finite_values_and_valid_coordinates(
    spark, awkward_dir, query
):
    result_pdf = (
        query(spark, awkward_dir).drop("track_lat", "track_lon", "offset_km").toPandas()
    )
    assert np.isfinite(result_pdf.select_dtypes("number")).all(axis=None)
    assert (
        result_pdf.lat.between(-90, 90).all()
        and result_pdf.lon.between(-180, 180, "left").all()
    )
