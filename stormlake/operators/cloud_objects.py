"""Detection of connected cold cloud objects within a scene, and tracking of cloud systems across scans."""

import functools
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.times import add_duration
from stormlake.operators.components import (
    STEPS_PER_BUCKET,
    label_temporal_components,
    label_connected_components,
)
from stormlake.operators.storm_imagery import get_distinct_infrared_scans
from stormlake.operators.tiles import (
    GRID_COLS,
    INFRARED,
    TILE_SIDE,
    TileStack,
    collect_tiles_by_scene,
    iter_chunks,
)
from stormlake.operators.timeline import time_series
from stormlake.sources.storage import materialize

COLD_THRESHOLD_KELVIN = 235

# The low bits of a cell ID hold its row-major grid index, leaving the high bits for the scene index.
_CELL_BITS = 20
_CELL_MASK = (1 << _CELL_BITS) - 1
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_OBJECT_SCHEMA = "scene_id bigint, anchor bigint, cell_count bigint, min_radiance double, mean_radiance double"


def detect_cold_objects(
    scenes: DataFrame, tiles: DataFrame, colder_than: float = COLD_THRESHOLD_KELVIN
) -> DataFrame:
    """Find the 8-connected regions of cold cells in each infrared scene.

    Regions can cross tile borders and the antimeridian. Each is identified by its anchor, which is
    its first cell in row-major order.
    """
    objects = _segment_scenes(
        scenes.filter(f"band = {INFRARED}"), tiles, colder_than, with_cells=False
    )
    return objects.selectExpr(
        "scene_id",
        *_anchor_columns("anchor"),
        "cell_count",
        "min_radiance",
        "mean_radiance",
    )


def track_cloud_systems(
    scenes: DataFrame,
    tiles: DataFrame,
    colder_than: float = COLD_THRESHOLD_KELVIN,
    max_gap: timedelta = timedelta(hours=7),
    scans_per_task: int = STEPS_PER_BUCKET,
) -> DataFrame:
    """Group cold objects into systems by linking those that overlap in a storm's consecutive scans.

    A system includes all merges and splits, and is identified by its first object. Each row reports
    the system's time span, object count and peak cell count in a single scene.
    """
    scans = time_series(["storm_id"], "scanned_at").with_running_total(
        get_distinct_infrared_scans(scenes), step="1"
    )
    # Within a storm, node IDs sort by scan and then by anchor, so a system's smallest is its first object.
    objects = materialize(
        _segment_scenes(scans, tiles, colder_than, with_cells=True)
        .join(scans, "scene_id")
        .selectExpr("*", f"shiftleft(step, {_CELL_BITS}) + anchor AS node"),
        "objects",
    )
    cells = objects.selectExpr(
        "storm_id", "step", "scanned_at", "node", "explode(cells) AS cell"
    )
    next_cells = cells.selectExpr(
        "storm_id", "step - 1 AS step", "cell", "scanned_at AS next_at", "node AS right"
    )
    edges = (
        cells.join(next_cells, ["storm_id", "step", "cell"])
        .filter(f"next_at <= {add_duration('scanned_at', max_gap)}")
        .selectExpr("storm_id", "step", "node AS left", "right")
    )
    per_scene = (
        objects.join(
            label_temporal_components(edges, "storm_id", scans_per_task),
            ["storm_id", "node"],
            "left",
        )
        .groupBy(
            "storm_id",
            *named_columns(system="coalesce(root, node)"),
            "scene_id",
            "scanned_at",
        )
        .agg(*named_columns(objects="count(*)", cells="sum(cell_count)"))
    )
    systems = per_scene.groupBy("storm_id", "system").agg(
        *named_columns(
            first_scene="min_by(scene_id, scanned_at)",
            first_at="min(scanned_at)",
            last_at="max(scanned_at)",
            object_count="sum(objects)",
            peak_cells="max(cells)",
        )
    )
    return systems.selectExpr(
        "first_scene AS scene_id",
        *_anchor_columns(f"(system & {_CELL_MASK})"),
        "storm_id",
        "first_at",
        "last_at",
        "object_count",
        "peak_cells",
    )


def _anchor_columns(cell_expr: str) -> tuple[str, str]:
    return (
        f"int({cell_expr} div {GRID_COLS}) AS anchor_row",
        f"int({cell_expr} % {GRID_COLS}) AS anchor_col",
    )


def _segment_scenes(
    scenes: DataFrame, tiles: DataFrame, colder_than: float, with_cells: bool
) -> DataFrame:
    """Label the scenes' cold objects in parallel. Tiles without a cold cell are dropped before the shuffle."""
    cold_tiles = collect_tiles_by_scene(
        tiles.filter(f"array_min(cmi) < {colder_than}D")
    )
    scene_tiles = cold_tiles.join(scenes.select("scene_id"), "scene_id")
    schema = f"{_OBJECT_SCHEMA}, cells array<int>" if with_cells else _OBJECT_SCHEMA
    return scene_tiles.mapInArrow(
        functools.partial(_segment_batches, colder_than, with_cells), schema
    )


def _segment_batches(
    colder_than: float, with_cells: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        cell_ids, values = _extract_cold_cells(
            TileStack.of(chunk["tiles"]), colder_than
        )
        if not cell_ids.size:
            continue
        roots = label_connected_components(
            cell_ids.size, *_find_adjacent_pairs(cell_ids)
        )
        sort_order = np.argsort(roots, kind="stable")
        anchors, starts, sizes = np.unique(
            roots[sort_order], return_index=True, return_counts=True
        )
        objects = {
            "scene_id": chunk["scene_id"].take(cell_ids[anchors] >> _CELL_BITS),
            "anchor": cell_ids[anchors] & _CELL_MASK,
            "cell_count": sizes,
            "min_radiance": np.minimum.reduceat(values[sort_order], starts),
            "mean_radiance": np.add.reduceat(values[sort_order], starts) / sizes,
        }
        if with_cells:
            offsets = np.append(starts, cell_ids.size).astype(np.int32)
            object_cells = (cell_ids[sort_order] & _CELL_MASK).astype(np.int32)
            objects["cells"] = pa.ListArray.from_arrays(offsets, object_cells)
        yield pa.record_batch(objects)


def _extract_cold_cells(
    stack: TileStack, colder_than: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the cold cells in ascending order, along with their values."""
    values = stack.values.astype(np.float64)
    tile, row, col = np.nonzero(values < colder_than)
    grid_row = stack.tile_row[tile] * TILE_SIDE + row
    grid_col = stack.tile_col[tile] * TILE_SIDE + col
    cell_ids = (stack.scene[tile] << _CELL_BITS) + grid_row * GRID_COLS + grid_col
    sort_order = np.argsort(cell_ids)
    return cell_ids[sort_order], values[tile, row, col][sort_order]


def _find_adjacent_pairs(cell_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of indices into ``cell_ids`` whose cells share a side or a corner."""
    col = (cell_ids & _CELL_MASK) % GRID_COLS
    left, right = [], []
    for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS:
        neighbour_ids = (
            cell_ids + row_offset * GRID_COLS + (col + col_offset) % GRID_COLS - col
        )
        neighbour_idx = np.minimum(
            np.searchsorted(cell_ids, neighbour_ids), cell_ids.size - 1
        )
        is_cold = cell_ids[neighbour_idx] == neighbour_ids
        left.append(np.flatnonzero(is_cold))
        right.append(neighbour_idx[is_cold])
    return np.concatenate(left), np.concatenate(right)
