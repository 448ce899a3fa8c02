"""Tiled rasters on a global quarter-degree grid, and statistics over their cells.

A tile is a row of ``scene_id, tile_row, tile_col`` and ``cmi``, 16 x 16 values in row-major order.
Only valid tiles (complete and on the grid) are used, redelivered tiles are deduplicated, and null,
NaN and infinite entries are treated as missing.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.times import utc_date
from stormlake.operators.ordered import OrderedSeries
from stormlake.sources.in_place import map_side_join

# Bands up to LAST_REFLECTIVE hold reflectance; the rest hold brightness temperature in kelvin.
LAST_REFLECTIVE, WATER_VAPOUR, INFRARED = 6, 8, 13
VERY_COLD_KELVIN = 220

CELL_DEGREES = 0.25
TILE_SIDE = 16
TILE_CELLS = TILE_SIDE * TILE_SIDE
TILE_ROWS, TILE_COLS = 45, 90
GRID_COLS = TILE_COLS * TILE_SIDE
TILE_KEY = ("scene_id", "tile_row", "tile_col")

IS_VALID_TILE = (
    f"(tile_row BETWEEN 0 AND {TILE_ROWS - 1} AND tile_col BETWEEN 0 AND {TILE_COLS - 1} "
    f"AND array_size(cmi) <=> {TILE_CELLS})"
)


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to double, or null if not finite. Spark sorts NaN above infinity."""
    return f"if(abs({expr}) < float('Infinity'), double({expr}), NULL)"


def row_latitude(grid_row: str) -> str:
    """Return SQL for the centre latitude of a grid row. The row index may be fractional."""
    return f"(90 - (({grid_row}) + 0.5D) * {CELL_DEGREES}D)"


def column_longitude(grid_col: str) -> str:
    """Return SQL for the centre longitude of a grid column. The column index may be fractional."""
    return f"((({grid_col}) + 0.5D) * {CELL_DEGREES}D - 180)"


def collect_tiles_by_scene(tiles: DataFrame) -> DataFrame:
    """Collect each scene's distinct valid tiles into one ``scene_id, tiles`` row.

    The grid has 4,050 tiles, so a row is at most 4 MB regardless of how often a tile is redelivered.
    """
    collect_expr = "collect_set(struct(tile_row, tile_col, cmi))"
    return (
        tiles.filter(IS_VALID_TILE)
        .groupBy("scene_id")
        .agg(*named_columns(tiles=collect_expr))
    )


def filter_tiles_by_scenes(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Keep only the tiles of the given scenes, using a map-side semi join."""
    return map_side_join(tiles, scenes.select("scene_id"), ["scene_id"], "left_semi")


def join_tiles_to_scenes(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Deduplicate valid tiles and join them to their scenes. Both steps share one shuffle."""
    return (
        collect_tiles_by_scene(tiles)
        .join(scenes, "scene_id")
        .selectExpr(*scenes.columns, "inline(tiles)")
    )


def valid_cells(tiles: DataFrame) -> DataFrame:
    """Explode valid tiles into one row per finite cell, replacing ``cmi`` with ``grid_row, grid_col, value``."""
    passthrough_cols = [column for column in tiles.columns if column != "cmi"]
    entries = tiles.selectExpr(
        *passthrough_cols, "posexplode(cmi) AS (entry_no, entry)"
    )
    return entries.filter("abs(entry) < float('Infinity')").selectExpr(
        *passthrough_cols,
        f"tile_row * {TILE_SIDE} + int(entry_no div {TILE_SIDE}) AS grid_row",
        f"tile_col * {TILE_SIDE} + entry_no % {TILE_SIDE} AS grid_col",
        "double(entry) AS value",
    )


def aggregate_scene_totals(tiles: DataFrame, **count_conditions: str) -> DataFrame:
    """Compute ``tile_count, cell_count, total, lowest, highest`` over each scene's valid cells.

    Each ``name="condition"`` on ``value`` adds a count column. No arrays are shuffled: cells are
    pre-aggregated map-side into per-tile means, which duplicate tiles do not affect.
    """
    count_conditions = {"cell_count": "value IS NOT NULL", **count_conditions}
    entries = tiles.selectExpr("*", f"{IS_VALID_TILE} AS whole").selectExpr(
        *TILE_KEY, "whole", "explode_outer(if(whole, cmi, NULL)) AS entry"
    )
    per_tile = (
        entries.selectExpr(*TILE_KEY, "whole", f"{finite_or_null('entry')} AS value")
        .groupBy(*TILE_KEY)
        .agg(
            *named_columns(
                whole="any(whole)",
                total="avg(coalesce(value, 0))",
                lowest="min(value)",
                highest="max(value)",
                **{
                    name: f"count_if({condition}) * {TILE_CELLS} div count(*)"
                    for name, condition in count_conditions.items()
                },
            )
        )
    )
    return per_tile.groupBy("scene_id").agg(
        *named_columns(
            tile_count="count_if(whole)",
            total=f"sum(total) * {TILE_CELLS}",
            lowest="min(lowest)",
            highest="max(highest)",
            **{name: f"sum({name})" for name in count_conditions},
        )
    )


def compute_scene_statistics(tiles: DataFrame) -> DataFrame:
    """Compute each scene's valid tile and cell counts, and its mean and max (NaN with no valid cells)."""
    return aggregate_scene_totals(tiles).selectExpr(
        "scene_id",
        "tile_count",
        "cell_count",
        "coalesce(float(try_divide(total, cell_count)), float('NaN')) AS mean_radiance",
        "coalesce(float(highest), float('NaN')) AS max_radiance",
    )


def audit_tile_delivery(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Count valid, invalid and duplicate tiles and missing cells for each scene in either input."""
    missing_count = f"if({IS_VALID_TILE}, array_size(filter(cmi, entry -> {finite_or_null('entry')} IS NULL)), NULL)"
    per_tile = tiles.groupBy(*TILE_KEY).agg(
        *named_columns(deliveries="count(*)", missing=f"max({missing_count})")
    )
    per_scene = per_tile.groupBy("scene_id").agg(
        *named_columns(
            whole_count="count(missing)",
            broken_count="count_if(missing IS NULL)",
            repeat_count="sum(deliveries - 1)",
            missing_cells="sum(missing)",
        )
    )
    listed_scenes = scenes.selectExpr("scene_id", "true AS listed")
    return listed_scenes.join(per_scene, "scene_id", "full").fillna(False).fillna(0)


def overviews(tiles: DataFrame, block_side: int = 4) -> DataFrame:
    """Downsample each scene to the count, mean and max of each square block of cells.

    Cells are counted with a bitmask. Like the mean and max, this is unaffected by duplicate tiles,
    so no deduplication shuffle is needed first.
    """
    if block_side not in (2, 4, 8):
        raise ValueError("a block side is 2, 4 or 8 cells")
    block_key = named_columns(
        block_row=f"int(grid_row div {block_side})",
        block_col=f"int(grid_col div {block_side})",
    )
    cell_bit = f"shiftleft(1L, grid_row % {block_side} * {block_side} + grid_col % {block_side})"
    agg_exprs = named_columns(
        cell_count=f"bit_count(bit_or({cell_bit}))",
        mean_radiance="float(avg(value))",
        max_radiance="float(max(value))",
    )
    return (
        valid_cells(tiles.filter(IS_VALID_TILE))
        .groupBy("scene_id", *block_key)
        .agg(*agg_exprs)
    )


def compute_band_histograms(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute each band's histogram and cumulative distribution, in bins of 1/16 reflectance or one kelvin."""
    tiles_with_band = join_tiles_to_scenes(scenes.select("scene_id", "band"), tiles)
    bins_per_unit = f"if(band BETWEEN 1 AND {LAST_REFLECTIVE}, 16, 1)"
    bins = (
        valid_cells(tiles_with_band)
        .groupBy("band", *named_columns(bin=f"floor(value * {bins_per_unit})"))
        .agg(*named_columns(cell_count="count(*)"))
    )
    bin_series = OrderedSeries(("band",), ("bin",), "shiftright(bin, 16)")
    return bin_series.with_cumulative_weight(bins, "cell_count").selectExpr(
        "band", "bin", "cell_count", "weight_so_far / total_weight AS cumulative_share"
    )


def build_monthly_composite(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Aggregate all infrared scenes by calendar month and grid cell."""
    scene_months = scenes.filter(f"band = {INFRARED}").selectExpr(
        "scene_id", f"month({utc_date('scanned_at')}) AS month"
    )
    cells = valid_cells(
        join_tiles_to_scenes(scene_months, filter_tiles_by_scenes(scene_months, tiles))
    )
    return cells.groupBy("month", "grid_row", "grid_col").agg(
        *named_columns(
            scene_count="count(*)",
            mean_radiance="avg(value)",
            min_radiance="min(value)",
            cold_count=f"count_if(value < {VERY_COLD_KELVIN})",
        )
    )


class TileStack(NamedTuple):
    """The tiles of several scenes as NumPy arrays, sorted by scene and position. Missing cells are NaN."""

    scene: np.ndarray
    tile_row: np.ndarray
    tile_col: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, tile_lists: pa.ListArray) -> "TileStack":
        """Flatten and deduplicate a ``tiles`` column; ``scene`` is each tile's row index in that column."""
        tiles = tile_lists.flatten()
        scene = np.repeat(
            np.arange(len(tile_lists)), tile_lists.value_lengths().to_numpy()
        )
        row, col = (
            tiles.field(name).to_numpy().astype(np.int64)
            for name in ("tile_row", "tile_col")
        )
        _, unique_idx = np.unique(
            (scene * TILE_ROWS + row) * TILE_COLS + col, return_index=True
        )
        entries = tiles.field("cmi").flatten().to_numpy(zero_copy_only=False)
        values = entries.reshape(-1, TILE_SIDE, TILE_SIDE)[unique_idx]
        values[~np.isfinite(values)] = np.nan
        return cls(scene[unique_idx], row[unique_idx], col[unique_idx], values)

    def surroundings(
        self,
        scene: np.ndarray,
        tile_row: np.ndarray,
        tile_col: np.ndarray,
        wraps: bool = True,
    ) -> np.ndarray:
        """Return the 3 x 3 tile neighbourhood of each given position as one square array of cells."""
        offsets = np.arange(-1, 2)
        rows = tile_row[:, None, None] + offsets[:, None]
        wrap_counts, cols = np.divmod(tile_col[:, None, None] + offsets, TILE_COLS)
        off_grid = (rows < 0) | (rows >= TILE_ROWS) | ((wrap_counts != 0) & (not wraps))
        lookup_keys = (scene[:, None, None] * TILE_ROWS + rows) * TILE_COLS + cols
        tile_keys = (self.scene * TILE_ROWS + self.tile_row) * TILE_COLS + self.tile_col
        match_idx = np.minimum(
            np.searchsorted(tile_keys, lookup_keys), len(tile_keys) - 1
        )
        neighbourhoods = self.values[match_idx]
        neighbourhoods[(tile_keys[match_idx] != lookup_keys) | off_grid] = np.nan
        return neighbourhoods.transpose(0, 1, 3, 2, 4).reshape(
            -1, 3 * TILE_SIDE, 3 * TILE_SIDE
        )


def iter_chunks(
    batches: Iterator[pa.RecordBatch],
    column: str = "tiles",
    tiles_per_chunk: int = 2048,
) -> Iterator[pa.RecordBatch]:
    """Split batches of collected tiles at row boundaries to bound the memory used per chunk."""
    for batch in batches:
        tile_counts = batch[column].value_lengths().to_numpy()
        chunk_ids = (np.cumsum(tile_counts) - tile_counts) // tiles_per_chunk
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts.tolist(), lengths.tolist())
