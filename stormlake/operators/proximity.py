"""Exact radius and nearest-neighbour searches, using equi-joins on grid cells to avoid a cross join.

Rows are low-dimensional points with coordinates in kilometres, within one Earth radius of zero. A
search is exact as long as no coordinate of two rows differs by more than their true distance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.geo import EARTH_RADIUS_KM

# Cell sizes double at each grid level, until a single cell covers the whole Earth.
_CELL_SIZES_KM = tuple(32 << level for level in range(10))
_DISTANCE_TOLERANCE_KM = 1e-3


def join_within_radius(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    dimensions: int,
    radius: str,
) -> DataFrame:
    """Join each probe to the candidates in the grid cells within ``radius`` of it.

    Both inputs have ``keys``, an array ``point`` and a cell size ``side``, and no other column in
    common. Each candidate belongs to one cell, so there are no duplicate pairs. Callers must still
    filter the pairs by exact distance.
    """
    cell_columns = [f"cell_{axis}" for axis in range(dimensions)]
    for axis, cell_column in enumerate(cell_columns):
        cell_range = f"{_cell_index(f'point[{axis}] - {radius}')}, {_cell_index(f'point[{axis}] + {radius}')}"
        probes = probes.selectExpr(
            "*", f"explode(sequence({cell_range})) AS {cell_column}"
        )
    candidates = _with_grid_cell(candidates, dimensions).drop("point")
    return (
        probes.drop("point")
        .join(candidates, [*keys, "side", *cell_columns])
        .drop("side", *cell_columns)
    )


def find_nearest_neighbours(
    targets: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    dimensions: int,
    distance: str,
    count: int,
) -> DataFrame:
    """Return up to ``count`` nearest candidates with the same keys for each target.

    Targets have ``target_id, target, point`` and candidates ``candidate_id, candidate, point``.
    ``distance`` is a SQL expression over ``target`` and ``candidate``. The result is ``target_id,
    place, candidate_id, distance``, ranked by distance to six decimals, with ties broken by lowest ID.

    A sample of candidates from the target's cell at each grid level gives an upper bound on the
    distance to its neighbours. The search then covers that radius, at the grid level that fits it.
    """
    key_columns = ", ".join(keys)
    cell_sizes = f"array({', '.join(map(str, _CELL_SIZES_KM))})"
    cell_columns = [f"cell_{axis}" for axis in range(dimensions)]

    def explode_grid_levels(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"explode({cell_sizes}) AS side")

    def keep_nearest(pairs: DataFrame) -> DataFrame:
        distances = pairs.selectExpr(
            "target_id", "candidate_id", f"{distance} AS distance"
        )
        order_by = "round(distance, 6), candidate_id"
        return _top_n_per_group(distances, "target_id", order_by, count, "dense_rank")

    # Among identical candidates, only the lowest IDs can rank in the top N, so drop the rest early.
    candidates = _top_n_per_group(
        candidates, f"{key_columns}, candidate", "candidate_id", count
    )
    grid_candidates = explode_grid_levels(candidates.drop("place"))

    cell_key = ", ".join((key_columns, "side", *cell_columns))
    samples = _top_n_per_group(
        _with_grid_cell(grid_candidates, dimensions), cell_key, "candidate_id", count
    )
    sample_pairs = _with_grid_cell(explode_grid_levels(targets), dimensions).join(
        samples.drop("point", "place"), [*keys, "side", *cell_columns]
    )
    search_radii = (
        keep_nearest(sample_pairs)
        .groupBy("target_id")
        .agg(*named_columns(reach=f"max(distance) + {_DISTANCE_TOLERANCE_KM}"))
    )

    search_cell_size = f"coalesce(get(filter({cell_sizes}, side -> side >= 3 * reach), 0), {_CELL_SIZES_KM[-1]})"
    probes = targets.join(search_radii, "target_id").selectExpr(
        "*", f"{search_cell_size} AS side"
    )
    return keep_nearest(
        join_within_radius(probes, grid_candidates, keys, dimensions, "reach")
    )


def _top_n_per_group(
    df: DataFrame,
    partition_by: str,
    order_by: str,
    count: int,
    rank_function: str = "row_number",
) -> DataFrame:
    """Keep the top ``count`` ranks per group. Spark also limits before the shuffle, so large groups are cheap."""
    rank_expr = f"{rank_function}() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {count}")


def _with_grid_cell(df: DataFrame, dimensions: int) -> DataFrame:
    cell_exprs = (
        f"{_cell_index(f'point[{axis}]')} AS cell_{axis}" for axis in range(dimensions)
    )
    return df.selectExpr("*", *cell_exprs)


def _cell_index(coordinate: str) -> str:
    clamped = f"least(greatest({coordinate}, -{EARTH_RADIUS_KM}D), {EARTH_RADIUS_KM}D)"
    return f"int(({clamped} + {EARTH_RADIUS_KM}D) / side)"
