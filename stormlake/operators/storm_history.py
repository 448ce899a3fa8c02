"""Per-storm history derived from fixes: life cycle, motion, status runs, landfalls and quality checks."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.geo import distance_km, initial_bearing_degrees, wrap_longitude
from stormlake.functions.times import hours_between, epoch_period_index, add_duration
from stormlake.functions.wind import wind_category
from stormlake.operators.fixes import FIX_KEY, STORM_TIME_SERIES, with_track_lookups
from stormlake.operators.timeline import value_after, value_at

RAPID_GAIN_KNOTS = 30
RAPID_WINDOW = timedelta(hours=24)

_POSITION_STRUCT = "if(lat IS NULL, NULL, struct(observed_at, lat, lon))"
_LEG_COORDINATES = ("origin.lat", "origin.lon", "lat", "lon")
_LEG_HOURS = hours_between("origin.observed_at", "observed_at")


@dataclass(frozen=True)
class PlausibilityLimits:
    """Value ranges and rate-of-change thresholds beyond which a fix is flagged for review."""

    wind_knots: tuple[int, int] = (0, 200)
    pressure_mb: tuple[int, int] = (850, 1050)
    wind_jump_knots: int = 50
    wind_jump_hours: float = 6
    speed_kmh: float = 150


def summarise_lifecycles(fixes: DataFrame, storms: DataFrame) -> DataFrame:
    """Summarise each storm with a fix: time range, peak wind and its first occurrence, and minimum pressure."""
    peak_at = "min_by(observed_at, struct(-max_wind_knots, observed_at))"
    lifecycles = fixes.groupBy("storm_id").agg(
        *named_columns(
            first_at="min(observed_at)",
            last_at="max(observed_at)",
            fix_count="count(*)",
            peak_wind="max(max_wind_knots)",
            peak_at=f"{peak_at} FILTER (WHERE max_wind_knots IS NOT NULL)",
            peak_category=wind_category("max(max_wind_knots)"),
            min_pressure_mb="min(min_pressure_mb)",
        )
    )
    storm_metadata = storms.select("storm_id", "storm_name", "basin", "season")
    return storm_metadata.join(lifecycles, "storm_id", "right")


def compute_motion(fixes: DataFrame) -> DataFrame:
    """Compute duration, distance, speed, heading and cumulative distance between consecutive known positions."""
    positions = fixes.filter("lat IS NOT NULL").select(*FIX_KEY, "lat", "lon")
    legs = STORM_TIME_SERIES.with_previous(positions, origin=_POSITION_STRUCT).filter(
        "origin IS NOT NULL"
    )
    leg_metrics = legs.selectExpr(
        *FIX_KEY,
        f"{_LEG_HOURS} AS hours",
        f"{distance_km(*_LEG_COORDINATES)} AS distance_km",
        f"{initial_bearing_degrees(*_LEG_COORDINATES)} AS heading_deg",
    )
    return STORM_TIME_SERIES.with_running_total(
        leg_metrics, track_km="distance_km"
    ).selectExpr(
        *FIX_KEY,
        "hours",
        "distance_km",
        "distance_km / hours AS speed_kmh",
        "heading_deg",
        "track_km",
    )


def find_implausible_fixes(
    fixes: DataFrame, limits: PlausibilityLimits = PlausibilityLimits()
) -> DataFrame:
    """Return one row per fix and violated plausibility rule. Null values never violate a rule."""
    lagged = STORM_TIME_SERIES.with_previous(
        fixes.select(
            *FIX_KEY, "report_id", "lat", "lon", "max_wind_knots", "min_pressure_mb"
        ),
        origin=_POSITION_STRUCT,
        earlier="if(max_wind_knots IS NULL, NULL, struct(observed_at, max_wind_knots))",
    )
    rules = {
        "wind_range": "max_wind_knots NOT BETWEEN {} AND {}".format(*limits.wind_knots),
        "pressure_range": "min_pressure_mb NOT BETWEEN {} AND {}".format(
            *limits.pressure_mb
        ),
        "wind_jump": (
            f"abs(bigint(max_wind_knots) - earlier.max_wind_knots) > {limits.wind_jump_knots} AND "
            f"{hours_between('earlier.observed_at', 'observed_at')} <= {limits.wind_jump_hours}"
        ),
        "position_jump": f"{distance_km(*_LEG_COORDINATES)} / {_LEG_HOURS} > {limits.speed_kmh}",
    }
    violation_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in rules.items()
    )
    flagged = lagged.selectExpr(
        *FIX_KEY, f"explode(array({violation_exprs})) AS rule_name", "report_id"
    )
    return flagged.filter("rule_name IS NOT NULL")


def compute_status_runs(fixes: DataFrame) -> DataFrame:
    """Group each storm's consecutive same-status fixes into runs, numbered in time order, with the next status.

    Fixes without a status are skipped and do not end a run.
    """
    status_fixes = fixes.filter("status != ''").select(
        *FIX_KEY, "status", "max_wind_knots"
    )
    with_run_starts = STORM_TIME_SERIES.with_previous(
        status_fixes, before="status"
    ).selectExpr(*status_fixes.columns, "NOT status <=> before AS opens")
    numbered = STORM_TIME_SERIES.with_running_total(
        with_run_starts, own_spell="int(opens)"
    )
    # Duplicate the first fix of each run into the previous run to supply its next_status.
    run_numbers = "sequence(own_spell - int(opens AND own_spell > 1), own_spell)"
    exploded = numbered.selectExpr("*", f"explode({run_numbers}) AS spell")
    own_run_filter = "FILTER (WHERE spell = own_spell)"
    return exploded.groupBy("storm_id", *named_columns(spell_no="int(spell)")).agg(
        *named_columns(
            status=f"max(status) {own_run_filter}",
            first_at=f"min(observed_at) {own_run_filter}",
            last_at=f"max(observed_at) {own_run_filter}",
            fix_count=f"count(*) {own_run_filter}",
            peak_wind=f"max(max_wind_knots) {own_run_filter}",
            next_status="max(status) FILTER (WHERE spell < own_spell)",
        )
    )


def detect_rapid_intensification(
    fixes: DataFrame,
    gain_knots: int = RAPID_GAIN_KNOTS,
    window: timedelta = RAPID_WINDOW,
) -> DataFrame:
    """Find windows where wind rises by at least ``gain_knots``; merge overlapping or adjacent ones into episodes."""
    winds = fixes.filter("max_wind_knots IS NOT NULL").select(
        *FIX_KEY, "max_wind_knots"
    )
    rapid_windows = (
        with_track_lookups(winds, later_wind=value_at("max_wind_knots", window))
        .selectExpr("*", "bigint(later_wind) - max_wind_knots AS gain")
        .filter(f"gain >= {gain_knots}")
    )
    is_new_episode = (
        f"int(coalesce(observed_at > {add_duration('window_before', window)}, true))"
    )
    numbered = STORM_TIME_SERIES.with_running_total(
        STORM_TIME_SERIES.with_previous(rapid_windows, window_before="observed_at"),
        episode=is_new_episode,
    )
    episodes = numbered.groupBy("storm_id", "episode").agg(
        *named_columns(
            start_at="min(observed_at)",
            end_at=add_duration("max(observed_at)", window),
            start_wind="min_by(max_wind_knots, observed_at)",
            end_wind="max_by(later_wind, observed_at)",
            window_count="count(*)",
            max_gain="try_cast(max(gain) AS INT)",
        )
    )
    return episodes.drop("episode")


def find_landfalls(fixes: DataFrame) -> DataFrame:
    """Return landfall fixes, numbered per storm, with the minimum wind over the next 24 hours.

    That window covers the rest of the day and the next day up to the same time of day. Each fix is
    duplicated into the previous day's partition, so two running minima per day are enough,
    regardless of how dense the fixes are.
    """
    exploded = fixes.selectExpr(
        "*", "explode(array(false, true)) AS from_next_day"
    ).selectExpr(
        "*",
        f"{epoch_period_index('observed_at', timedelta(days=1))} - int(from_next_day) AS day",
        "pmod(unix_seconds(observed_at), 86400) AS clock",
    )

    def running_min_wind(condition: str, order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"PARTITION BY storm_id, day ORDER BY {order_by} {frame}"
        return f"min(if({condition}, max_wind_knots, NULL)) OVER ({window})"

    rest_of_day_min = running_min_wind("NOT from_next_day", "clock DESC")
    next_day_min = running_min_wind("from_next_day", "clock, from_next_day DESC")
    flagged = exploded.selectExpr(
        "*", f"least({rest_of_day_min}, {next_day_min}) AS lowest_wind_24h"
    ).filter("record_flag = 'L' AND NOT from_next_day")
    landfalls = flagged.select(
        *FIX_KEY, "lat", "lon", "max_wind_knots", "lowest_wind_24h"
    )
    return STORM_TIME_SERIES.with_running_total(
        landfalls, landfalls_so_far="1"
    ).selectExpr(
        *FIX_KEY,
        "int(landfalls_so_far) AS landfall_no",
        "lat",
        "lon",
        "max_wind_knots",
        f"{wind_category('max_wind_knots')} AS category",
        "lowest_wind_24h",
    )


def interpolate_hourly_positions(
    fixes: DataFrame, max_gap: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Linearly interpolate position and wind at every full hour between fixes at most ``max_gap`` apart.

    Longitude follows the shorter arc. Longer gaps are not filled, and nothing is extrapolated.
    """
    complete_fixes = fixes.filter(
        "lat IS NOT NULL AND max_wind_knots IS NOT NULL"
    ).selectExpr(
        *FIX_KEY,
        "unix_seconds(observed_at) AS second",
        "lat",
        "lon",
        "max_wind_knots AS wind",
    )
    legs = with_track_lookups(
        complete_fixes, next=value_after("struct(second, lat, lon, wind)", max_gap)
    )
    # Each leg covers the hours in the half-open interval [start, end).
    hour_ranges = legs.selectExpr(
        "*",
        "ceil(second / 3600) AS first_hour",
        "floor(coalesce(next.second - 1, second) / 3600) AS last_hour",
    ).filter("first_hour <= last_hour")
    hourly = hour_ranges.selectExpr(
        "*", "explode(sequence(first_hour, last_hour)) AS hour"
    ).selectExpr("*", "(hour * 3600 - second) / (next.second - second) AS progress")

    def interpolate(start: str, delta: str) -> str:
        return f"rint(({start} + coalesce(({delta}) * progress, 0)) * 1e6) / 1e6"

    return hourly.selectExpr(
        "storm_id",
        "timestamp_seconds(hour * 3600) AS hour_at",
        f"{interpolate('lat', 'next.lat - lat')} AS lat",
        f"{wrap_longitude(interpolate('lon', wrap_longitude('next.lon - lon')))} AS lon",
        f"{interpolate('wind', 'double(next.wind) - wind')} AS wind_knots",
        "hour * 3600 > second AS interpolated",
    )
