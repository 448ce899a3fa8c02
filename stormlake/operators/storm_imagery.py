"""Operators that match storm-following scenes to the storm's track and compare pairs of scenes."""

from datetime import timedelta

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.geo import KM_PER_DEGREE, distance_km
from stormlake.functions.wind import wind_category
from stormlake.operators.fixes import FIX_KEY, STORM_TIME_SERIES
from stormlake.operators.tiles import (
    CELL_DEGREES,
    INFRARED,
    IS_VALID_TILE,
    TILE_SIDE,
    VERY_COLD_KELVIN,
    WATER_VAPOUR,
    column_longitude,
    finite_or_null,
    filter_tiles_by_scenes,
    row_latitude,
    aggregate_scene_totals,
    join_tiles_to_scenes,
    valid_cells,
)
from stormlake.operators.timeline import nearest_in_time, value_before, with_lookups
from stormlake.sources.in_place import map_side_join
from stormlake.sources.storage import materialize

MATCH_TOLERANCE = timedelta(hours=3)
SCAN_KEY = ("storm_id", "scanned_at")


def filter_infrared_scenes(scenes: DataFrame) -> DataFrame:
    """Return ``scene_id, storm_id, scanned_at`` for the storm-following infrared scenes."""
    return scenes.filter(f"band = {INFRARED} AND storm_id IS NOT NULL").select(
        "scene_id", *SCAN_KEY
    )


def filter_infrared_tiles(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the tiles of the storm-following infrared scenes."""
    return filter_tiles_by_scenes(filter_infrared_scenes(scenes), tiles)


def get_distinct_infrared_scans(scenes: DataFrame) -> DataFrame:
    """Deduplicate infrared scenes by storm and scan time, keeping the highest ``scene_id``."""
    return (
        filter_infrared_scenes(scenes)
        .groupBy(*SCAN_KEY)
        .agg(*named_columns(scene_id="max(scene_id)"))
    )


def with_nearest_fix(
    scenes: DataFrame, fixes: DataFrame, *value_cols: str
) -> DataFrame:
    """Join each scene to its storm's nearest fix within three hours, dropping unmatched scenes.

    Adds the fix's ``observed_at`` and ``value_cols``. Fixes with a null in any of those columns are
    ignored, and ties go to the earlier fix.
    """
    non_null_fixes = fixes.select(*FIX_KEY, *value_cols).dropna()
    nearest = nearest_in_time(
        scenes,
        "scanned_at",
        non_null_fixes,
        "observed_at",
        ["storm_id"],
        MATCH_TOLERANCE,
    )
    matched = nearest.filter("nearest IS NOT NULL").select(*SCAN_KEY, "nearest.*")
    return scenes.join(matched, list(SCAN_KEY))


def compute_radial_profiles(
    scenes: DataFrame,
    tiles: DataFrame,
    fixes: DataFrame,
    ring_km: float = 50,
    num_rings: int = 6,
) -> DataFrame:
    """Aggregate cloud-top temperature per infrared scene in rings around the storm's reported centre."""
    infrared = filter_infrared_scenes(scenes)
    # Pre-filter to storms with imagery: tracks go back much further, and the nearest-fix join shuffles every fix.
    imaged_fixes = map_side_join(
        fixes, infrared.select("storm_id").distinct(), ["storm_id"], "left_semi"
    )
    centres = with_nearest_fix(infrared, imaged_fixes, "lat", "lon").drop("scanned_at")

    def km_to_centre(grid_row: str, grid_col: str) -> str:
        return distance_km(
            "lat", "lon", row_latitude(grid_row), column_longitude(grid_col)
        )

    # Pad the radius by one tile: a cell is at most half a tile from its tile's centre along each axis.
    tile_centre = (
        f"{index} * {TILE_SIDE} + {(TILE_SIDE - 1) / 2}D"
        for index in ("tile_row", "tile_col")
    )
    radius_km = num_rings * ring_km + TILE_SIDE * CELL_DEGREES * KM_PER_DEGREE
    nearby_tiles = join_tiles_to_scenes(
        centres, filter_infrared_tiles(scenes, tiles)
    ).filter(f"{km_to_centre(*tile_centre)} <= {radius_km}")
    ring_index = f"int({km_to_centre('grid_row', 'grid_col')} / {ring_km})"
    return (
        valid_cells(nearby_tiles)
        .selectExpr("*", f"{ring_index} AS ring")
        .filter(f"ring < {num_rings}")
        .groupBy("scene_id", "ring", *FIX_KEY)
        .agg(
            *named_columns(
                cell_count="count(*)",
                mean_radiance="avg(value)",
                min_radiance="min(value)",
            )
        )
    )


def aggregate_cold_cloud_by_category(
    scenes: DataFrame, tiles: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Compute the mean cloud-top temperature and the fraction of very cold cells per wind category."""
    totals = _aggregate_cold_cells(scenes, tiles)
    matched = with_nearest_fix(
        filter_infrared_scenes(scenes), fixes, "max_wind_knots"
    ).join(totals, "scene_id")
    return matched.groupBy(
        *named_columns(category=wind_category("max_wind_knots"))
    ).agg(
        *named_columns(
            scene_count="count(*)",
            storm_count="count(DISTINCT storm_id)",
            cell_count="sum(cell_count)",
            mean_radiance="sum(total) / sum(cell_count)",
            cold_share="sum(cold_count) / sum(cell_count)",
        )
    )


def compute_diurnal_cycle(
    scenes: DataFrame, tiles: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Average the scenes' very cold cell counts and minimum temperatures by local solar hour."""
    totals = _aggregate_cold_cells(scenes, tiles)
    matched = with_nearest_fix(filter_infrared_scenes(scenes), fixes, "lon").join(
        totals, "scene_id"
    )
    # Local solar time shifts by 240 seconds per degree of longitude.
    solar_hour = "int(pmod(unix_seconds(scanned_at) + rint(lon * 240), 86400) / 3600)"
    return matched.groupBy(*named_columns(solar_hour=solar_hour)).agg(
        *named_columns(
            scene_count="count(*)",
            mean_cold_cells="avg(cold_count)",
            mean_coldest="avg(lowest)",
        )
    )


def compute_imagery_coverage(
    scenes: DataFrame, tiles: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Count each storm's fixes with a usable infrared scene close in time, and its longest uncovered run."""
    non_empty_tiles = tiles.filter(
        f"{IS_VALID_TILE} AND exists(cmi, entry -> {finite_or_null('entry')} IS NOT NULL)"
    )
    usable_scenes = filter_infrared_scenes(scenes).join(
        non_empty_tiles.select("scene_id").distinct(), "scene_id"
    )
    nearest = nearest_in_time(
        fixes,
        "observed_at",
        usable_scenes.select(*SCAN_KEY),
        "scanned_at",
        ["storm_id"],
        MATCH_TOLERANCE,
    )
    flagged = nearest.selectExpr(*FIX_KEY, "int(nearest IS NOT NULL) AS covered")
    # Gaps and islands: the running count of covered fixes is constant within a run of uncovered ones.
    runs = (
        STORM_TIME_SERIES.with_running_total(flagged, run="covered")
        .groupBy("storm_id", "run")
        .agg(*named_columns(fixes="count(*)", covered="sum(covered)"))
    )
    per_storm = runs.groupBy("storm_id").agg(
        *named_columns(
            fix_count="sum(fixes)",
            covered_fixes="sum(covered)",
            longest="max(fixes - covered)",
        )
    )
    return per_storm.join(
        usable_scenes.groupBy("storm_id").count(), "storm_id", "left"
    ).selectExpr(
        "storm_id",
        "fix_count",
        "covered_fixes",
        "coalesce(count, 0) AS scene_count",
        "longest AS longest_uncovered",
    )


def detect_overshooting_tops(
    scenes: DataFrame, tiles: DataFrame, threshold_kelvin: float = 215
) -> DataFrame:
    """Count the cold cells that are warmer in water vapour than in infrared, per scan with both bands.

    This inversion indicates cloud that has penetrated the stratosphere.
    """
    pairs = (
        scenes.filter("storm_id IS NOT NULL")
        .groupBy(*SCAN_KEY)
        .agg(
            *named_columns(
                base_id=f"max(scene_id) FILTER (WHERE band = {INFRARED})",
                other_id=f"max(scene_id) FILTER (WHERE band = {WATER_VAPOUR})",
            )
        )
        .dropna()
    )
    return _compare_scenes(
        pairs,
        tiles,
        SCAN_KEY,
        overshoot_cells=f"count_if(difference > 0 AND base < {threshold_kelvin})",
        max_difference="max(difference)",
    )


def compute_cloud_top_cooling(
    scenes: DataFrame,
    tiles: DataFrame,
    max_gap: timedelta = timedelta(minutes=60),
    cooling_kelvin: float = 4,
) -> DataFrame:
    """Aggregate the change in shared cells between a storm's consecutive infrared scans within ``max_gap``."""
    pairs = pair_consecutive_scans(scenes, max_gap).selectExpr(
        "*", "previous_id AS base_id", "scene_id AS other_id"
    )
    return _compare_scenes(
        pairs,
        tiles,
        ("scene_id", "previous_id"),
        cooled_cells=f"count_if(difference <= {-cooling_kelvin})",
        mean_change="avg(difference)",
        min_change="min(difference)",
    )


def pair_consecutive_scans(scenes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the infrared scans whose storm has a previous scan within ``max_gap``, with ``previous_id, previous_at``."""
    lagged_scans = with_lookups(
        get_distinct_infrared_scans(scenes),
        ["storm_id"],
        "scanned_at",
        previous_id=value_before("scene_id", max_gap),
        previous_at=value_before("scanned_at", max_gap),
    )
    return lagged_scans.filter("previous_id IS NOT NULL")


def _aggregate_cold_cells(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    totals = aggregate_scene_totals(
        filter_infrared_tiles(scenes, tiles), cold_count=f"value < {VERY_COLD_KELVIN}"
    )
    return totals.filter("cell_count > 0")


def _compare_scenes(
    pairs: DataFrame, tiles: DataFrame, key: tuple[str, ...], **agg_exprs: str
) -> DataFrame:
    """Aggregate ``base`` and ``difference`` (other minus base) over the cells valid in both scenes.

    Tiles of unpaired scenes are filtered out map-side. A single shuffle then aligns and deduplicates
    the tiles of each pair. A pair with no shared cells still produces a row.
    """
    pairs = materialize(
        pairs.selectExpr(f"struct({', '.join(key)}) AS pair", "base_id", "other_id"),
        "pairs",
    )
    pair_scenes = pairs.selectExpr(
        "pair", "stack(2, base_id, true, other_id, false) AS (scene_id, is_base)"
    )
    aligned_tiles = (
        map_side_join(tiles.filter(IS_VALID_TILE), pair_scenes, ["scene_id"], "inner")
        .groupBy("pair", "tile_row", "tile_col")
        .agg(
            *named_columns(
                base_cmi="first(cmi) FILTER (WHERE is_base)",
                other_cmi="first(cmi) FILTER (WHERE NOT is_base)",
            )
        )
    )
    cells = (
        aligned_tiles.selectExpr(
            "pair.*", "other_cmi", "posexplode(base_cmi) AS (entry_no, entry)"
        )
        .selectExpr(
            *key,
            f"{finite_or_null('entry')} AS base",
            "get(other_cmi, entry_no) AS other_entry",
        )
        .selectExpr(
            *key, "base", f"{finite_or_null('other_entry')} - base AS difference"
        )
    )
    placeholder_rows = pairs.selectExpr(
        "pair.*", "double(NULL) AS base", "double(NULL) AS difference"
    )
    return (
        cells.union(placeholder_rows)
        .groupBy(*key)
        .agg(*named_columns(shared_cells="count(difference)", **agg_exprs))
    )
