"""Point-in-time correct inputs for intensity forecasts, for training without data leakage.

Reports get corrected and scenes arrive late, so a model trained on the final data sees better inputs
than it will get in production. Here every input is the version available at the forecast's issue time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.times import (
    SYNOPTIC_STEP,
    is_synoptic,
    floor_to_synoptic_time,
    add_duration,
)
from stormlake.operators import tiles as rasters
from stormlake.operators.fixes import (
    FIX_KEY,
    IS_USABLE,
    with_track_lookups,
    parse_reports,
)
from stormlake.operators.timeline import value_at

FORECAST_INPUTS_SCHEMA = (
    "storm_id bigint, observed_at timestamp, report_id bigint, lat double, lon double, wind_now int, "
    "min_pressure_mb int, wind_12h_ago int, scene_id bigint, mean_radiance float, max_radiance float, "
    "actual_wind int"
)

ISSUE_DELAY = timedelta(hours=3)
LOOK_BACK = timedelta(hours=12)
LEAD_TIME = timedelta(hours=24)


def build_point_in_time_inputs(
    reports: DataFrame, scenes: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return a ``FORECAST_INPUTS_SCHEMA`` row per storm and synoptic time with a report received by issue time.

    A forecast is issued three hours after its synoptic time. Only the label ``actual_wind``, the wind of
    the final fix 24 hours later, uses data received after that. Unknown values are null, as are the
    scene columns when no scene is available.
    """
    return _point_in_time_reports(reports).join(
        _point_in_time_scenes(scenes, tiles), list(FIX_KEY), "left"
    )


def _point_in_time_reports(reports: DataFrame) -> DataFrame:
    """Select report values as of issue time.

    Each observation is only looked up at three fixed delays, so one aggregation computes all three versions.
    """

    def latest_as_of(column: str, delay: timedelta) -> str:
        return f"max_by({column}, if(received_at <= {add_duration('observed_at', delay)}, report_id, NULL))"

    synoptic_reports = parse_reports(reports).filter(
        f"{IS_USABLE} AND {is_synoptic('observed_at')}"
    )
    versions = synoptic_reports.groupBy(*FIX_KEY).agg(
        *named_columns(
            seen_id=latest_as_of("report_id", ISSUE_DELAY),
            **{
                name: latest_as_of(name, ISSUE_DELAY)
                for name in ("lat", "lon", "min_pressure_mb")
            },
            wind_now=latest_as_of("max_wind_knots", ISSUE_DELAY),
            wind_looking_back=latest_as_of("max_wind_knots", LOOK_BACK + ISSUE_DELAY),
            final_wind="max_by(max_wind_knots, report_id)",
        )
    )
    enriched_reports = with_track_lookups(
        versions,
        wind_12h_ago=value_at("wind_looking_back", -LOOK_BACK),
        actual_wind=value_at("final_wind", LEAD_TIME),
    )
    available_reports = enriched_reports.filter(
        "seen_id IS NOT NULL"
    ).withColumnRenamed("seen_id", "report_id")
    return available_reports.drop("wind_looking_back", "final_wind")


def _point_in_time_scenes(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Select the latest infrared scene with a valid cell received by issue time, per storm and synoptic time.

    A scene may be up to one synoptic step old, so it is exploded to the synoptic times just before and
    after its scan, which avoids a range join.
    """
    previous_synoptic_time = floor_to_synoptic_time("scanned_at")
    candidates = (
        scenes.filter(f"band = {rasters.INFRARED} AND storm_id IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(array({previous_synoptic_time}, {add_duration(previous_synoptic_time, SYNOPTIC_STEP)})) AS observed_at",
        )
        .filter(
            f"greatest(scanned_at, received_at) <= {add_duration('observed_at', ISSUE_DELAY)}"
        )
    )
    scene_stats = rasters.compute_scene_statistics(
        rasters.filter_tiles_by_scenes(candidates, tiles)
    ).filter("cell_count > 0")
    latest_expr = "max(struct(scanned_at, scene_id, mean_radiance, max_radiance))"
    latest_scenes = (
        candidates.join(scene_stats, "scene_id")
        .groupBy(*FIX_KEY)
        .agg(*named_columns(latest=latest_expr))
    )
    return latest_scenes.select(
        *FIX_KEY, "latest.scene_id", "latest.mean_radiance", "latest.max_radiance"
    )
