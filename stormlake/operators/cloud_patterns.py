"""Estimation of storm centres and cloud motion vectors from infrared imagery.

Spark groups the tiles by scene and pairs the scenes. Each task then processes its tiles in
vectorised NumPy batches.
"""

import functools
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.geo import KM_PER_DEGREE, distance_km, wrap_longitude
from stormlake.functions.times import hours_between
from stormlake.operators.fixes import FIX_KEY
from stormlake.operators.storm_imagery import (
    MATCH_TOLERANCE,
    SCAN_KEY,
    filter_infrared_scenes,
    pair_consecutive_scans,
)
from stormlake.operators.tiles import (
    CELL_DEGREES,
    INFRARED,
    TILE_SIDE,
    TileStack,
    column_longitude,
    collect_tiles_by_scene,
    iter_chunks,
    filter_tiles_by_scenes,
    row_latitude,
)
from stormlake.operators.timeline import find_bracketing_rows
from stormlake.sources.storage import materialize

CLOUD_THRESHOLD_KELVIN = 275

_CELL_METRES = CELL_DEGREES * KM_PER_DEGREE * 1000
_SEARCH_WINDOW_SIDE = 3 * TILE_SIDE
_TILE_CENTRE_OFFSET = (TILE_SIDE - 1) / 2

# Gaussian sigmas, in cells, for a storm's whole cloud shield and for the core used to locate its centre.
_SHIELD_WIDTH, _CORE_WIDTH = 4, 2
_FEWEST_CLOUD_CELLS, _LEAST_OVERLAP = 32, 0.75

_TILE_POSITION_COLUMNS = ("tile_row", "tile_col")
_SCAN_PAIR_COLUMNS = (
    "scene_id",
    "previous_id",
    *SCAN_KEY,
    "seconds / 60 AS gap_minutes",
)
_WIND_COLUMNS = (
    "u_ms",
    "v_ms",
    "hypot(u_ms, v_ms) AS speed_ms",
    "(degrees(atan2(u_ms, v_ms)) + 180) % 360 AS direction_deg",
    "cloud_top_kelvin",
    "correlation",
)


def estimate_storm_centres(
    scenes: DataFrame, tiles: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Estimate the storm centre in each cloudy infrared scene and compare it with the reported track.

    The estimate uses only the image. It starts at the densest mass of cold cloud and is refined to the
    point where the nearby temperature gradients converge, which is the eye if there is one (Parthasarathy
    2012, radial symmetry). ``symmetry`` is near 1 if they all converge and near 0 for a disorganised pattern.

    ``track_lat`` and ``track_lon`` are the reported track position at scan time, and ``offset_km``
    is its distance from the estimate. All three are null if no fix is close enough in time.
    """
    scenes = filter_infrared_scenes(scenes)
    centres = collect_tiles_by_scene(filter_tiles_by_scenes(scenes, tiles)).mapInArrow(
        _locate_centres,
        "scene_id bigint, grid_row double, grid_col double, symmetry double",
    )
    centres_with_track = scenes.join(centres, "scene_id").join(
        _interpolate_track_at_scans(scenes, fixes), list(SCAN_KEY)
    )
    return centres_with_track.selectExpr(
        "scene_id",
        *SCAN_KEY,
        f"least(greatest({row_latitude('grid_row')}, -90), 90) AS lat",
        f"{wrap_longitude(column_longitude('grid_col'))} AS lon",
        "symmetry",
        "track_lat",
        "track_lon",
    ).selectExpr(
        "*", f"{distance_km('lat', 'lon', 'track_lat', 'track_lon')} AS offset_km"
    )


def compute_motion_vectors(
    scenes: DataFrame,
    tiles: DataFrame,
    max_gap: timedelta = timedelta(hours=7),
    fastest_ms: float = 75,
    min_correlation: float = 0.8,
) -> DataFrame:
    """Compute the cloud-top wind for each cloudy infrared tile that has a match in the storm's next scan.

    Template matching searches the next scan up to one tile in each direction, limited to speeds up to
    ``fastest_ms``. The displacement is the peak of the normalised cross-correlation, refined to
    sub-cell precision. A tile without a clear peak in the search range produces no vector.

    ``lat`` and ``lon`` are the tile centre, and ``u_ms`` and ``v_ms`` are the eastward and northward
    components. By meteorological convention, ``direction_deg`` is the direction the wind blows from.
    ``cloud_top_kelvin`` is the temperature of the tile's coldest cell, a proxy for height.
    """
    lat = row_latitude(f"tile_row * {TILE_SIDE} + {_TILE_CENTRE_OFFSET}D")
    winds = _compute_tile_displacements(
        scenes, tiles, max_gap, fastest_ms, min_correlation
    ).selectExpr(
        "*",
        f"{lat} AS lat",
        f"{column_longitude(f'tile_col * {TILE_SIDE} + {_TILE_CENTRE_OFFSET}D')} AS lon",
        f"across * {_CELL_METRES}D * cos(radians({lat})) / seconds AS u_ms",
        f"-down * {_CELL_METRES}D / seconds AS v_ms",
    )
    return winds.selectExpr(*_SCAN_PAIR_COLUMNS, "lat", "lon", *_WIND_COLUMNS)


def compute_rapid_scan_winds(
    scenes: DataFrame,
    tiles: DataFrame,
    cell_metres: float = 2_000,
    max_gap: timedelta = timedelta(minutes=10),
    fastest_ms: float = 75,
    min_correlation: float = 0.8,
    tolerance_ms: float = 5,
) -> DataFrame:
    """Compute motion vectors by ``tile_row, tile_col`` for infrared rapid scans, with a consistency check.

    Works like ``compute_motion_vectors``, but on a flat, ground-fixed grid that does not wrap. Wind changes
    little between scans minutes apart, while a false match rarely repeats. ``change_ms`` is therefore the
    smaller of a vector's differences from the same tile's previous and next vectors, or null if neither
    exists. A vector is ``confirmed`` if ``change_ms`` is within ``tolerance_ms``.
    """
    infrared_scenes = scenes.selectExpr("scene_id", *SCAN_KEY, f"{INFRARED} AS band")
    displacements = _compute_tile_displacements(
        infrared_scenes, tiles, max_gap, fastest_ms, min_correlation, cell_metres
    )
    velocity_exprs = (
        f"across * {cell_metres}D / seconds AS u_ms",
        f"-down * {cell_metres}D / seconds AS v_ms",
    )
    winds = materialize(displacements.selectExpr("*", *velocity_exprs), "winds")
    # Each (scan, tile) group has at most two vectors: one ending at that scan and one starting from it.
    winds_by_scan = winds.selectExpr(
        "*", "explode(array(previous_id, scene_id)) AS scan"
    ).groupBy("scan", *_TILE_POSITION_COLUMNS)
    change_expr = "hypot(max(u_ms) - min(u_ms), max(v_ms) - min(v_ms))"
    changes = (
        winds_by_scan.agg(
            *named_columns(met="collect_list(scene_id)", change=change_expr)
        )
        .filter("size(met) = 2")
        .selectExpr("explode(met) AS scene_id", *_TILE_POSITION_COLUMNS, "change")
        .groupBy("scene_id", *_TILE_POSITION_COLUMNS)
        .agg(*named_columns(change_ms="min(change)"))
    )
    return winds.join(
        changes, ["scene_id", *_TILE_POSITION_COLUMNS], "left"
    ).selectExpr(
        *_SCAN_PAIR_COLUMNS,
        *_TILE_POSITION_COLUMNS,
        *_WIND_COLUMNS,
        "change_ms",
        f"coalesce(change_ms <= {tolerance_ms}D, false) AS confirmed",
    )


def _compute_tile_displacements(
    scenes: DataFrame,
    tiles: DataFrame,
    max_gap: timedelta,
    fastest_ms: float,
    min_correlation: float,
    flat_cell_metres: float | None = None,
) -> DataFrame:
    """Return each matched tile's displacement between consecutive scans, in cells ``down`` and ``across``."""
    scan_pairs = pair_consecutive_scans(scenes, max_gap).selectExpr(
        "*", f"{hours_between('previous_at', 'scanned_at')} * 3600 AS seconds"
    )
    scan_pairs = materialize(scan_pairs, "pairs")
    paired_scene_ids = scan_pairs.selectExpr(
        "explode(array(scene_id, previous_id)) AS scene_id"
    )
    scene_tiles = collect_tiles_by_scene(
        filter_tiles_by_scenes(paired_scene_ids, tiles)
    )
    previous_tiles = scene_tiles.selectExpr(
        "scene_id AS previous_id", "tiles AS earlier_tiles"
    )
    displacements = (
        scan_pairs.select("scene_id", "previous_id", "seconds")
        .join(previous_tiles, "previous_id")
        .join(scene_tiles, "scene_id")
        .mapInArrow(
            functools.partial(_match_tile_batches, fastest_ms, flat_cell_metres),
            "scene_id bigint, tile_row int, tile_col int, down double, across double, "
            "correlation double, cloud_top_kelvin double",
        )
    )
    return displacements.filter(f"correlation >= {min_correlation}").join(
        scan_pairs, "scene_id"
    )


def _interpolate_track_at_scans(scenes: DataFrame, fixes: DataFrame) -> DataFrame:
    """Interpolate the track position at each scan time, falling back to a single fix within tolerance."""
    positioned_fixes = fixes.filter("lat IS NOT NULL").select(*FIX_KEY, "lat", "lon")
    bracketed = find_bracketing_rows(
        scenes,
        "scanned_at",
        positioned_fixes,
        "observed_at",
        ["storm_id"],
        2 * MATCH_TOLERANCE,
    )
    elapsed_hours = hours_between("start.observed_at", "scanned_at")
    fraction = f"coalesce(try_divide({elapsed_hours}, {hours_between('start.observed_at', 'end.observed_at')}), 0)"
    has_match = f"start != end OR abs({elapsed_hours}) <= {MATCH_TOLERANCE / timedelta(hours=1)}"
    lon = wrap_longitude(
        f"start.lon + progress * {wrap_longitude('end.lon - start.lon')}"
    )
    return (
        bracketed.selectExpr(
            *SCAN_KEY,
            "coalesce(earlier, later) AS start",
            "coalesce(later, earlier) AS end",
        )
        .selectExpr("*", f"if({has_match}, {fraction}, NULL) AS progress")
        .select(
            *SCAN_KEY,
            *named_columns(
                track_lat="start.lat + progress * (end.lat - start.lat)", track_lon=lon
            ),
        )
    )


def _locate_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cell_idx = np.arange(_SEARCH_WINDOW_SIDE)
    kernel = np.exp(
        -0.5 * ((cell_idx[TILE_SIDE:-TILE_SIDE, None] - cell_idx) / _SHIELD_WIDTH) ** 2
    )
    for chunk in iter_chunks(batches):
        stack = TileStack.of(chunk["tiles"])
        windows = stack.surroundings(stack.scene, stack.tile_row, stack.tile_col)
        cloud_mass = (
            kernel @ np.fmax(CLOUD_THRESHOLD_KELVIN - windows, 0) @ kernel.T
        ).reshape(len(windows), -1)
        sort_order = np.lexsort((-cloud_mass.max(axis=1), stack.scene))
        best_tiles = sort_order[
            np.unique(stack.scene[sort_order], return_index=True)[1]
        ]
        best_tiles = best_tiles[cloud_mass[best_tiles].max(axis=1) > 0]
        initial_guess = (
            np.stack(
                np.divmod(cloud_mass[best_tiles].argmax(axis=1), TILE_SIDE), axis=1
            )
            + TILE_SIDE
        )
        centre, symmetry = _fit_symmetry_centre(
            windows[best_tiles].astype(np.float64), initial_guess
        )
        yield pa.record_batch(
            {
                "scene_id": chunk["scene_id"].take(stack.scene[best_tiles]),
                "grid_row": (stack.tile_row[best_tiles] - 1) * TILE_SIDE + centre[:, 0],
                "grid_col": (stack.tile_col[best_tiles] - 1) * TILE_SIDE + centre[:, 1],
                "symmetry": symmetry,
            }
        )


def _fit_symmetry_centre(
    windows: np.ndarray, initial_guess: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares intersection of the gradient lines near each guess, and its symmetry score."""
    grad_row, grad_col = np.gradient(windows, axis=(1, 2))
    isotherm = np.stack([grad_col, -grad_row], axis=-1).reshape(
        len(windows), _SEARCH_WINDOW_SIDE**2, 2
    )
    isotherm[np.isnan(isotherm).any(axis=-1)] = 0
    grad_norm = np.linalg.norm(isotherm, axis=-1) + 1e-9
    coords = np.indices((_SEARCH_WINDOW_SIDE, _SEARCH_WINDOW_SIDE)).reshape(2, -1).T
    centre = initial_guess.astype(np.float64)
    for _ in range(2):
        offset = coords - centre[:, None]
        weight = np.exp(-0.5 * (offset**2).sum(axis=-1) / _CORE_WIDTH**2) / grad_norm
        residual = (isotherm * offset).sum(axis=-1)
        weighted = (isotherm * weight[..., None]).transpose(0, 2, 1)
        step = np.linalg.solve(
            weighted @ isotherm + 1e-3 * np.eye(2), weighted @ residual[..., None]
        )
        centre += np.clip(step[..., 0], -_CORE_WIDTH, _CORE_WIDTH)
    # Randomly oriented gradients give half the maximum squared error, so a ratio of 0.5 means no symmetry.
    max_error = (weight * grad_norm**2 * (offset**2).sum(axis=-1)).sum(axis=1)
    error_ratio = np.where(
        max_error > 1e-6,
        (weight * residual**2).sum(axis=1) / np.maximum(max_error, 1e-6),
        0.5,
    )
    return centre, np.clip(1 - 2 * error_ratio, 0, 1)


def _match_tile_batches(
    fastest_ms: float, flat_cell_metres: float | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    abs_shifts = np.abs(np.arange(-TILE_SIDE, TILE_SIDE + 1))
    is_global = flat_cell_metres is None
    cell_metres = flat_cell_metres or _CELL_METRES
    for chunk in iter_chunks(batches, "earlier_tiles", tiles_per_chunk=256):
        earlier, later = TileStack.of(chunk["earlier_tiles"]), TileStack.of(
            chunk["tiles"]
        )
        is_cloudy = (earlier.values < CLOUD_THRESHOLD_KELVIN).sum(
            axis=(1, 2)
        ) >= _FEWEST_CLOUD_CELLS
        pair_idx, row, col, templates = (column[is_cloudy] for column in earlier)
        correlation = _cross_correlate(
            templates, later.surroundings(pair_idx, row, col, wraps=is_global)
        )

        # Cells narrow toward the poles, so the same speed crosses more of them east to west.
        search_radius = (
            fastest_ms * chunk["seconds"].to_numpy()[pair_idx] / cell_metres
        )[:, None, None]
        colatitude = np.radians((row + 0.5) * TILE_SIDE * CELL_DEGREES)
        lon_scale = np.sin(colatitude)[:, None, None] if is_global else 1
        search_mask = (
            np.hypot(abs_shifts[:, None], abs_shifts * lon_scale) <= search_radius + 0.5
        )
        peak_value, peak_row, peak_col, is_valid = _find_correlation_peaks(
            correlation, search_mask
        )
        yield pa.record_batch(
            {
                "scene_id": chunk["scene_id"].take(pair_idx),
                "tile_row": row.astype(np.int32),
                "tile_col": col.astype(np.int32),
                "down": peak_row - TILE_SIDE,
                "across": peak_col - TILE_SIDE,
                "correlation": np.minimum(peak_value, 1),
                "cloud_top_kelvin": np.fmin.reduce(templates, axis=(1, 2)).astype(
                    np.float64
                ),
            }
        ).filter(is_valid)


def _cross_correlate(templates: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Compute the Pearson correlation of each template at every shift in its search window, ignoring NaNs.

    The sums are computed with FFTs (Padfield 2012). Shifts with insufficient overlap give NaN.
    """

    def compute_spectra(values: np.ndarray) -> list[np.ndarray]:
        centred = np.nan_to_num(values.astype(np.float64) - CLOUD_THRESHOLD_KELVIN)
        return [
            np.fft.rfft2(p, (_SEARCH_WINDOW_SIDE, _SEARCH_WINDOW_SIDE))
            for p in (~np.isnan(values), centred, centred**2)
        ]

    template_fft = compute_spectra(templates)
    window_fft = compute_spectra(windows)
    num_shifts = 2 * TILE_SIDE + 1

    def sum_products(template_power: int, window_power: int) -> np.ndarray:
        product = template_fft[template_power].conj() * window_fft[window_power]
        return np.fft.irfft2(product, (_SEARCH_WINDOW_SIDE, _SEARCH_WINDOW_SIDE))[
            :, :num_shifts, :num_shifts
        ]

    count = np.rint(sum_products(0, 0))
    template_sum = sum_products(1, 0)
    window_sum = sum_products(0, 1)
    covariance = count * sum_products(1, 1) - template_sum * window_sum
    variances = (
        count * sum_products(2, 0) - template_sum**2,
        count * sum_products(0, 2) - window_sum**2,
    )
    # A patch with a standard deviation below 1 K has too little contrast to track.
    is_valid = (count >= _LEAST_OVERLAP * TILE_SIDE**2) & (
        np.minimum(*variances) > count**2
    )
    return covariance / np.sqrt(np.where(is_valid, variances[0] * variances[1], np.nan))


def _find_correlation_peaks(
    surfaces: np.ndarray, search_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each surface's maximum within the mask, its position, and whether it is a true local maximum.

    The sub-cell position is the vertex of a quadratic fitted to the peak and its eight neighbours.
    """
    side = surfaces.shape[1]
    candidates = np.where(search_mask & ~np.isnan(surfaces), surfaces, -1).reshape(
        -1, side * side
    )
    row, col = np.divmod(candidates.argmax(axis=1), side)
    padded = np.pad(surfaces, ((0, 0), (1, 1), (1, 1)), constant_values=np.nan)
    windows = np.lib.stride_tricks.sliding_window_view(padded, (3, 3), axis=(1, 2))
    z = windows[np.arange(len(row)), row, col]
    grad_row = (z[:, 2, 1] - z[:, 0, 1]) / 2
    grad_col = (z[:, 1, 2] - z[:, 1, 0]) / 2
    hessian_rr = z[:, 2, 1] - 2 * z[:, 1, 1] + z[:, 0, 1]
    hessian_cc = z[:, 1, 2] - 2 * z[:, 1, 1] + z[:, 1, 0]
    hessian_rc = (z[:, 2, 2] - z[:, 2, 0] - z[:, 0, 2] + z[:, 0, 0]) / 4
    determinant = hessian_rr * hessian_cc - hessian_rc**2
    is_local_max = (z[:, 1, 1] >= z.max(axis=(1, 2))) & (determinant > 0)
    determinant = np.where(is_local_max, determinant, 1)
    row_offset = (hessian_rc * grad_col - hessian_cc * grad_row) / determinant
    col_offset = (hessian_rc * grad_row - hessian_rr * grad_col) / determinant
    return (
        z[:, 1, 1],
        row + row_offset,
        col + col_offset,
        is_local_max & (np.maximum(abs(row_offset), abs(col_offset)) <= 1),
    )
