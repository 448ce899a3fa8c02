"""Spatial analysis of storms: gale swaths, close encounters and analog tracks."""

from datetime import timedelta

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    KM_PER_NAUTICAL_MILE,
    distance_km,
    unit_vector,
    wrap_longitude,
)
from stormlake.functions.times import is_synoptic
from stormlake.operators.fixes import FIX_KEY, QUADRANTS, with_track_lookups
from stormlake.operators.proximity import join_within_radius, find_nearest_neighbours
from stormlake.operators.timeline import value_at
from stormlake.sources.storage import materialize

_INITIAL_POSITION_COLUMNS = ("at_start", "after_one_day", "after_two_days")


def compute_gale_swaths(fixes: DataFrame) -> DataFrame:
    """Return each storm's whole-degree grid points within a gale radius, with fix count and time range.

    Each fix is exploded only to the points in the bounding box of its largest radius, which avoids
    joining against a full grid.
    """
    max_radius = f"greatest({', '.join(f'gale_{quadrant}' for quadrant in QUADRANTS)})"
    gale_fixes = fixes.filter(f"lat IS NOT NULL AND {max_radius} > 0").selectExpr(
        "*",
        f"least({max_radius} * {KM_PER_NAUTICAL_MILE / KM_PER_DEGREE}D + 1e-6, 180) AS reach",
    )
    # A circle containing a pole spans all longitudes; otherwise its two tangent meridians bound it.
    half_width = "degrees(asin(sin(radians(reach)) / cos(radians(lat))))"
    bounding_boxes = (
        gale_fixes.selectExpr(
            "*", f"if(abs(lat) + reach >= 90, 180, nanvl({half_width}, 180)) AS width"
        )
        .selectExpr(
            "*",
            "int(greatest(ceil(lat - reach), -89)) AS south",
            "int(least(floor(lat + reach), 89)) AS north",
            "int(ceil(lon - width)) AS west",
            "int(least(floor(lon + width), ceil(lon - width) + 359)) AS east",
        )
        .filter("south <= north AND west <= east")
    )
    points = (
        bounding_boxes.selectExpr("*", "explode(sequence(south, north)) AS point_lat")
        .selectExpr("*", "explode(sequence(west, east)) AS meridian")
        .selectExpr(
            "*",
            "pmod(meridian + 180, 360) - 180 AS point_lon",
            f"{wrap_longitude('meridian - lon')} >= 0 AS is_east",
        )
    )
    radius = "if(point_lat >= lat, if(is_east, gale_ne, gale_nw), if(is_east, gale_se, gale_sw))"
    distance = distance_km("lat", "lon", "point_lat", "point_lon")
    covered_points = points.filter(
        f"{radius} > 0 AND {distance} <= {radius} * {KM_PER_NAUTICAL_MILE}D"
    )
    return covered_points.groupBy("storm_id", "point_lat", "point_lon").agg(
        *named_columns(
            fix_count="count(*)",
            first_at="min(observed_at)",
            last_at="max(observed_at)",
        )
    )


def find_encounters(
    fixes: DataFrame,
    storms: DataFrame,
    within_km: float = 1000,
    storms_per_block: int = 256,
) -> DataFrame:
    """Find pairs of storms in the same catalog with simultaneous fixes at most ``within_km`` apart.

    Only storms in neighbouring cells of a 3D grid are compared. That grid has no discontinuity at
    the antimeridian and no distortion at the poles. To handle skew, the join is salted: the storms
    of each catalog and time are hashed into blocks, and probes are replicated to every block.
    """
    join_keys = ["catalog_id", "observed_at"]
    positions = fixes.filter("lat IS NOT NULL").select(
        "storm_id", "observed_at", "lat", "lon"
    )
    positions = materialize(
        positions.join(storms.select("storm_id", "catalog_id"), "storm_id"), "positions"
    )
    storm_counts = positions.groupBy(*join_keys).count().filter("count > 1")
    points = positions.join(storm_counts, join_keys).selectExpr(
        "*",
        f"ceil(count / {storms_per_block}) AS blocks",
        f"array({', '.join(_to_cartesian_km('lat', 'lon'))}) AS point",
        f"{2 * within_km}D AS side",
    )

    def build_join_side(suffix: str, block_expr: str) -> DataFrame:
        aliased_columns = (
            f"storm_id AS storm_{suffix}",
            f"lat AS lat_{suffix}",
            f"lon AS lon_{suffix}",
        )
        return points.selectExpr(
            *join_keys, "point", "side", *aliased_columns, f"{block_expr} AS block"
        )

    probes = build_join_side("a", "explode(sequence(0L, blocks - 1))")
    encounters = (
        join_within_radius(
            probes,
            build_join_side("b", "pmod(xxhash64(storm_id), blocks)"),
            [*join_keys, "block"],
            3,
            f"{within_km}D",
        )
        .filter("storm_a < storm_b")
        .selectExpr("*", f"{distance_km('lat_a', 'lon_a', 'lat_b', 'lon_b')} AS km")
        .filter(f"km <= {within_km}")
    )
    return encounters.groupBy("storm_a", "storm_b").agg(
        *named_columns(
            meeting_count="count(*)",
            first_at="min(observed_at)",
            last_at="max(observed_at)",
            min_km="min(km)",
        )
    )


def find_analogs(fixes: DataFrame, storms: DataFrame, count: int = 5) -> DataFrame:
    """Match each latest-season storm to the most similar earlier-season storms in its catalog and basin.

    Similarity is the mean distance between two storms at their start, and one and two days later.
    The search is exact without a cross join: neither the centroids of two initial tracks nor a
    third of their displacements can differ by more than that mean, so both serve as index coordinates.
    """
    group_keys = ["catalog_id", "basin"]
    valid_storms = storms.filter("basin IS NOT NULL AND season IS NOT NULL")
    eligible = materialize(
        _get_initial_positions(fixes).join(
            valid_storms.select("storm_id", *group_keys, "season"), "storm_id"
        ),
        "openings",
    )
    start, middle, end = (
        _to_cartesian_km(f"opening.{field}.lat", f"opening.{field}.lon")
        for field in _INITIAL_POSITION_COLUMNS
    )
    centroid = [f"({a} + {b} + {c}) / 3" for a, b, c in zip(start, middle, end)]
    displacement = [f"({c} - {a}) / 3" for a, c in zip(start, end)]
    latest_seasons = eligible.groupBy(*group_keys).agg(
        *named_columns(latest_season="max(season)")
    )
    indexed = eligible.join(latest_seasons, group_keys).selectExpr(
        "*", f"array({', '.join(centroid + displacement)}) AS point"
    )

    def build_search_input(role: str, season_filter: str) -> DataFrame:
        columns = (f"storm_id AS {role}_id", f"opening AS {role}", "point")
        return indexed.filter(season_filter).selectExpr(*group_keys, *columns)

    distances = (
        distance_km(
            *(
                f"{role}.{field}.{axis}"
                for role in ("target", "candidate")
                for axis in ("lat", "lon")
            )
        )
        for field in _INITIAL_POSITION_COLUMNS
    )
    nearest = find_nearest_neighbours(
        build_search_input("target", "season = latest_season"),
        build_search_input("candidate", "season < latest_season"),
        keys=group_keys,
        dimensions=len(centroid + displacement),
        distance=f"({' + '.join(distances)}) / 3",
        count=count,
    )
    return nearest.selectExpr(
        "target_id AS storm_id",
        "place",
        "candidate_id AS analog_id",
        "distance AS mean_km",
    )


def _get_initial_positions(fixes: DataFrame) -> DataFrame:
    """Return each storm's first synoptic position and those one and two days later, if all three exist."""
    positions = fixes.filter(
        f"lat IS NOT NULL AND {is_synoptic('observed_at')}"
    ).selectExpr(*FIX_KEY, "struct(lat, lon) AS at_start")
    with_later_positions = with_track_lookups(
        positions,
        after_one_day=value_at("at_start", timedelta(days=1)),
        after_two_days=value_at("at_start", timedelta(days=2)),
    )
    earliest_expr = (
        f"min_by(struct({', '.join(_INITIAL_POSITION_COLUMNS)}), observed_at)"
    )
    initial_positions = with_later_positions.groupBy("storm_id").agg(
        *named_columns(opening=earliest_expr)
    )
    return initial_positions.filter(
        " AND ".join(
            f"opening.{field} IS NOT NULL" for field in _INITIAL_POSITION_COLUMNS
        )
    )


def _to_cartesian_km(lat: str, lon: str) -> list[str]:
    return [f"{EARTH_RADIUS_KM}D * {component}" for component in unit_vector(lat, lon)]
