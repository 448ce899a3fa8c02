"""Brute-force reference implementations of jobs that cannot be expressed in SQL. For small datasets only."""

import functools
import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from typing import NamedTuple

import numpy as np

from stormlake.plans.equivalent_sql import complete
from tests.comparison import connect_duckdb


class Scene(NamedTuple):
    """A decoded scene: its valid cells and the subset flagged as good quality (``None`` without usable flags)."""

    cells: np.ndarray
    good: np.ndarray | None


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB against the input tables and shared views, and return its rows."""
    return connect_duckdb(data_dir).sql(complete(sql)).fetchall()


def decode(content: bytes) -> Scene | None:
    """Decode a scene file with ``np.load``, returning ``None`` if it is unreadable."""
    try:
        if zipfile.ZipFile(io.BytesIO(content)).testzip():
            return None
        members = dict(np.load(io.BytesIO(content)))
        raw_values = members["CMI"]
    except Exception:
        return None
    if raw_values.dtype.kind not in "iuf" or not raw_values.size:
        return None
    valid_mask = ~np.isnan(raw_values) & (
        raw_values != members.get("_FillValue", np.nan)
    )
    values = raw_values.astype(float)
    if members.get("_Unsigned") and raw_values.dtype.kind == "i":
        values = values % 256**raw_values.itemsize
    values = values * float(members.get("scale_factor", 1)) + float(
        members.get("add_offset", 0)
    )
    flags = members.get("DQF")
    has_usable_flags = (
        flags is not None
        and flags.dtype.kind in "iuf"
        and flags.shape == raw_values.shape
    )
    return Scene(
        values[valid_mask],
        values[valid_mask & (flags == 0)] if has_usable_flags else None,
    )


def mean_and_peak(cells: np.ndarray) -> tuple[float, float]:
    """Return the mean and maximum at float32 precision, or NaN for both if there are no cells."""
    if not cells.size:
        return math.nan, math.nan
    return float(np.float32(cells.mean())), float(np.float32(cells.max()))


def decode_scene_files(files: dict[str, bytes]) -> dict[str, Scene | None]:
    """Decode the files matching ``raw/*.nc`` and return them keyed by filename."""
    scenes = {
        path: content
        for path, content in files.items()
        if re.fullmatch(r"raw/[^/]*\.nc", path)
    }
    return {
        path.removeprefix("raw/"): decode(content) for path, content in scenes.items()
    }


def read_raw_files(data_dir: str) -> dict[str, bytes]:
    """Return the content of each file in a data directory's raw zone, keyed by path."""
    return dict(run_reference_sql(data_dir, "SELECT path, content FROM scene_files"))


@functools.cache
def read_raw_scenes(data_dir: str) -> dict[str, Scene | None]:
    """Return the decoded scene files of a data directory, keyed by filename."""
    return decode_scene_files(read_raw_files(data_dir))


def features(scenes: dict[str, Scene | None]) -> list[tuple]:
    """Return the expected rows of the imagery table."""
    return [
        (name, *mean_and_peak(scene.cells)) for name, scene in scenes.items() if scene
    ]


def parse_scan_name(name: str) -> tuple[int, int, datetime] | None:
    """Parse the sector, band and start time from a scan filename, returning ``None`` if it is invalid."""
    match = re.fullmatch(
        r"IMG_R(\d{7})_C(\d\d)_s(\d{13})_c(\d{13})\.nc", name, re.ASCII
    )
    if not match:
        return None
    try:
        timestamps = [
            datetime.strptime(text, "%Y%j%H%M%S") for text in match.groups()[2:]
        ]
    except ValueError:
        return None
    round_trips = tuple(f"{ts:%Y%j%H%M%S}" for ts in timestamps) == match.groups()[2:]
    return (int(match[1]), int(match[2]), timestamps[0]) if round_trips else None


def connected_components(nodes, get_neighbours) -> list[list]:
    """Find connected components by breadth-first search and return each as a sorted list of nodes."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component += discovered
        components.append(sorted(component))
    return components


@functools.cache
def find_cold_objects(data_dir: str) -> dict[int, list[dict]]:
    """Return the cold objects in each infrared scene, each as a cell-to-value dict sorted by row and column."""
    cold_cells_by_scene = defaultdict(dict)
    sql = """SELECT scene_id, grid_row, grid_col, value FROM cells JOIN scenes USING (scene_id)
        WHERE band = 13 AND value < 235"""
    for scene_id, row, col, value in run_reference_sql(data_dir, sql):
        cold_cells_by_scene[scene_id][row, col] = value

    def get_neighbours(cell):
        return [
            (cell[0] + d_row, (cell[1] + d_col) % 1440)
            for d_row in (-1, 0, 1)
            for d_col in (-1, 0, 1)
        ]

    return {
        scene_id: [
            {cell: values[cell] for cell in component}
            for component in connected_components(values, get_neighbours)
        ]
        for scene_id, values in cold_cells_by_scene.items()
    }


def great_circle_km(lat1, lon1, lat2, lon2):
    """Compute the great-circle distance in km from the chord length between the positions' unit vectors."""
    chord = np.linalg.norm(unit_vectors(lat1, lon1) - unit_vectors(lat2, lon2), axis=-1)
    return 2 * 6371 * np.arcsin(np.minimum(chord / 2, 1))


def unit_vectors(lat, lon) -> np.ndarray:
    """Convert latitude and longitude to Cartesian unit vectors, with x, y and z along the last axis."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def within_rank_error(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> bool:
    """Check that an approximate quantile's rank error, as a fraction of the values, is at most ``relative_error``."""
    return (values < estimate).mean() <= quantile + relative_error and (
        values <= estimate
    ).mean() >= quantile - relative_error
