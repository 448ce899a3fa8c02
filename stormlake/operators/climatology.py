"""Statistics across storms: seasonal activity, rankings, transitions, baselines and return periods.

Fixes are aggregated per storm before they are joined to the storms table, so the join stays small
no matter how many fixes a storm has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.functions.geo import floor_to_grid, distance_km, wrap_longitude
from stormlake.functions.times import hours_between, is_synoptic, utc_date
from stormlake.functions.wind import (
    GALE_KNOTS,
    HURRICANE_KNOTS,
    MAJOR_HURRICANE_KNOTS,
    wind_category,
)
from stormlake.operators.fixes import FIX_KEY, IS_USABLE, with_track_lookups
from stormlake.operators.ordered import OrderedSeries, weighted_quantile
from stormlake.operators.timeline import value_at, value_before

ALL_DECADES = -1

_CELL_DEGREES = 5
_AMBIENT_PRESSURE_MB = 1010
_HAS_SEASON = "basin IS NOT NULL AND season IS NOT NULL"


def season_activity(fixes: DataFrame, storms: DataFrame) -> DataFrame:
    """Compute storm counts by peak intensity and accumulated cyclone energy per catalog, basin and season.

    The energy (ACE) sums the squared wind speed of tropical storms and hurricanes at synoptic times.
    """
    active_fixes = fixes.filter(
        f"status IN ('TS', 'SS', 'HU') AND max_wind_knots >= {GALE_KNOTS}"
    )
    per_storm = active_fixes.groupBy("storm_id").agg(
        *named_columns(
            hurricane_wind="max(max_wind_knots) FILTER (WHERE status = 'HU')",
            energy=f"sum(if({is_synoptic('observed_at')}, pow(max_wind_knots, 2), 0))",
        )
    )
    storm_stats = storms.filter(_HAS_SEASON).join(per_storm, "storm_id", "left")
    return storm_stats.groupBy("catalog_id", "basin", "season").agg(
        *named_columns(
            storm_count="count(*)",
            tropical_storms="count(energy)",
            hurricanes=f"count_if(hurricane_wind >= {HURRICANE_KNOTS})",
            major_hurricanes=f"count_if(hurricane_wind >= {MAJOR_HURRICANE_KNOTS})",
            ace="coalesce(sum(energy), 0) / 10000",
        )
    )


def rank_strongest_storms(
    fixes: DataFrame, storms: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` storms per basin and season, ranked by peak wind and then by lowest pressure."""
    peaks = fixes.groupBy("storm_id").agg(
        *named_columns(
            peak_wind="max(max_wind_knots)", min_pressure_mb="min(min_pressure_mb)"
        )
    )
    order_by = "peak_wind DESC, min_pressure_mb ASC NULLS LAST, storm_id"
    storm_peaks = storms.filter(_HAS_SEASON).join(
        peaks.filter("peak_wind IS NOT NULL"), "storm_id"
    )
    return storm_peaks.selectExpr(
        "basin",
        "season",
        f"row_number() OVER (PARTITION BY basin, season ORDER BY {order_by}) AS place",
        "storm_id",
        "storm_name",
        "peak_wind",
        "min_pressure_mb",
    ).filter(f"place <= {top_n}")


def category_transitions(fixes: DataFrame, storms: DataFrame) -> DataFrame:
    """Compute the count and probability of each six-hour wind category transition per basin."""
    wind_pairs = with_track_lookups(
        _synoptic_winds(fixes),
        later_wind=value_at("max_wind_knots", timedelta(hours=6)),
    ).filter("later_wind IS NOT NULL")
    category_cols = named_columns(
        from_category=wind_category("max_wind_knots"),
        to_category=wind_category("later_wind"),
    )
    per_storm = wind_pairs.groupBy("storm_id", *category_cols).count()
    transition_counts = (
        _join_basin(per_storm, storms)
        .groupBy("basin", "from_category", "to_category")
        .agg(*named_columns(step_count="sum(count)"))
    )
    return transition_counts.selectExpr(
        "*",
        "step_count / sum(step_count) OVER (PARTITION BY basin, from_category) AS share",
    )


def persistence_errors(
    fixes: DataFrame, storms: DataFrame, lead_hours: Sequence[int] = (12, 24, 48, 72)
) -> DataFrame:
    """Compute the bias, MAE and RMSE of a persistence (constant wind) forecast per basin and lead time."""
    winds = fixes.filter("max_wind_knots IS NOT NULL").select(
        *FIX_KEY, "max_wind_knots"
    )
    lead_lookups = {
        f"after_{h}": value_at("max_wind_knots", timedelta(hours=h)) for h in lead_hours
    }
    stack_args = ", ".join(
        f"{h}, double(max_wind_knots) - after_{h}" for h in lead_hours
    )
    errors = (
        with_track_lookups(winds, **lead_lookups)
        .filter(is_synoptic("observed_at"))
        .selectExpr(
            "storm_id",
            f"stack({len(lead_lookups)}, {stack_args}) AS (lead_hours, error)",
        )
        .filter("error IS NOT NULL")
    )
    per_storm = errors.groupBy("storm_id", "lead_hours").agg(
        *named_columns(
            cases="count(*)",
            signed="sum(error)",
            absolute="sum(abs(error))",
            squared="sum(error * error)",
        )
    )
    return (
        _join_basin(per_storm, storms)
        .groupBy("basin", "lead_hours")
        .agg(
            *named_columns(
                case_count="sum(cases)",
                bias="sum(signed) / sum(cases)",
                mae="sum(absolute) / sum(cases)",
                rmse="sqrt(sum(squared) / sum(cases))",
            )
        )
    )


def error_cones(
    fixes: DataFrame,
    storms: DataFrame,
    lead_hours: Sequence[int] = (12, 24, 48, 72),
    quantile: float = 2 / 3,
) -> DataFrame:
    """Compute the position errors of a linear track extrapolation per basin and lead time.

    The forecast extrapolates the last 12 hours' change in latitude and longitude. ``cone_km`` is the
    given ``quantile`` of its errors, exact to the kilometre, and is the radius of a warning cone.
    """
    positioned_fixes = fixes.filter(f"lat IS NOT NULL AND {is_synoptic('observed_at')}")
    offsets = {"back": -12, **{f"after_{hours}": hours for hours in lead_hours}}
    tracks = with_track_lookups(
        positioned_fixes.select(*FIX_KEY, "lat", "lon"),
        **{
            name: value_at("struct(lat, lon)", timedelta(hours=hours))
            for name, hours in offsets.items()
        },
    )
    stack_args = ", ".join(f"{hours}, after_{hours}" for hours in lead_hours)
    cases = tracks.selectExpr(
        "*", f"stack({len(lead_hours)}, {stack_args}) AS (lead_hours, actual)"
    )
    forecasts = cases.filter("back IS NOT NULL AND actual IS NOT NULL").selectExpr(
        "*",
        "least(greatest(lat + (lat - back.lat) * lead_hours / 12, -90), 90) AS lat_ahead",
        f"lon + {wrap_longitude('lon - back.lon')} * lead_hours / 12 AS lon_ahead",
    )
    error_km = f"int(rint({distance_km('lat_ahead', 'lon_ahead', 'actual.lat', 'actual.lon')}))"
    errors = _join_basin(
        forecasts.selectExpr("storm_id", "lead_hours", f"{error_km} AS km"), storms
    )
    error_series = OrderedSeries(("basin", "lead_hours"), ("km",), "km div 4096")
    return (
        error_series.with_cumulative_weight(
            errors.groupBy("basin", "lead_hours", "km").count(), "count"
        )
        .groupBy("basin", "lead_hours")
        .agg(
            *named_columns(
                case_count="sum(count)",
                median_km=weighted_quantile("km", 0.5),
                cone_km=weighted_quantile("km", quantile),
            )
        )
    )


def return_periods(
    fixes: DataFrame,
    storms: DataFrame,
    thresholds: Sequence[int] = (GALE_KNOTS, HURRICANE_KNOTS, MAJOR_HURRICANE_KNOTS),
) -> DataFrame:
    """Compute the return period (years of record / years hit) per five-degree cell and wind threshold.

    Each catalog is an independent history, so years are summed across catalogs.
    """
    storms_with_season = storms.filter("season IS NOT NULL")
    record_years = (
        storms_with_season.groupBy("catalog_id")
        .agg(*named_columns(years="bigint(max(season)) - min(season) + 1"))
        .agg(F.sum("years"))
        .scalar()
    )
    strong_fixes = fixes.filter(
        f"lat IS NOT NULL AND max_wind_knots >= {min(thresholds)}"
    )
    hit_years = (
        strong_fixes.groupBy("storm_id", *_grid_cell_columns())
        .agg(*named_columns(wind="max(max_wind_knots)"))
        .join(storms_with_season, "storm_id")
        .groupBy("cell_lat", "cell_lon", "catalog_id", "season")
        .agg(*named_columns(wind="max(wind)"))
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, thresholds))})) AS threshold_knots"
        )
        .filter("wind >= threshold_knots")
        .groupBy("cell_lat", "cell_lon", "threshold_knots")
        .agg(*named_columns(hit_years="count(*)"))
    )
    return hit_years.withColumn("record_years", record_years).selectExpr(
        "*", "record_years / hit_years AS return_years"
    )


def landfall_decay(
    fixes: DataFrame,
    storms: DataFrame,
    within: timedelta = timedelta(hours=24),
    background_knots: float = 26.7,
) -> DataFrame:
    """Estimate, per basin, the hourly decay rate of the wind above a background level after landfall.

    Fits the exponential decay model of Kaplan and DeMaria (1995) by least squares in log space.
    Each fix is compared with its storm's most recent prior landfall.
    """
    winds = fixes.filter("max_wind_knots IS NOT NULL").selectExpr(
        *FIX_KEY,
        "record_flag = 'L' AS is_landfall",
        f"max_wind_knots - {background_knots}D AS excess",
    )
    landfall_lookup = value_before(
        "if(is_landfall, struct(observed_at, excess), NULL)", within
    )
    inland_fixes = with_track_lookups(winds, landfall=landfall_lookup).filter(
        "excess > 0 AND landfall.excess > 0"
    )
    elapsed_hours = hours_between("landfall.observed_at", "observed_at")
    per_landfall = inland_fixes.groupBy("storm_id", "landfall").agg(
        *named_columns(
            fixes="count(*)",
            products=f"sum({elapsed_hours} * ln(landfall.excess / excess))",
            squares=f"sum(pow({elapsed_hours}, 2))",
        )
    )
    fit_cols = named_columns(
        landfall_count="count(*)",
        fix_count="sum(fixes)",
        decay_per_hour="sum(products) / sum(squares)",
    )
    return _join_basin(per_landfall, storms).groupBy("basin").agg(*fit_cols)


def estimate_storms_per_cell(
    parsed_reports: DataFrame, log_sketch_size: int = 12
) -> DataFrame:
    """Estimate the distinct storm count per five-degree cell and decade, with an ``ALL_DECADES`` rollup.

    HyperLogLog sketches ignore duplicates, so the feed needs no deduplication, and the per-decade
    sketches are merged for the rollup. The default size has a relative error of about 1.6%.
    """
    decade = f"int(year({utc_date('observed_at')}) div 10 * 10)"
    sketches = (
        parsed_reports.filter(f"{IS_USABLE} AND lat IS NOT NULL")
        .groupBy(*_grid_cell_columns(), *named_columns(own_decade=decade))
        .agg(*named_columns(storms=f"hll_sketch_agg(storm_id, {log_sketch_size})"))
    )
    return (
        sketches.selectExpr("*", f"explode(array(own_decade, {ALL_DECADES})) AS decade")
        .groupBy("cell_lat", "cell_lon", "decade")
        .agg(
            *named_columns(storm_estimate="hll_sketch_estimate(hll_union_agg(storms))")
        )
    )


def fit_wind_pressure_relationship(
    fixes: DataFrame, storms: DataFrame, min_fixes: int = 10
) -> DataFrame:
    """Fit ``wind = coefficient * (1010 - pressure) ^ exponent`` per basin by least squares in log space.

    A single pass aggregates the tropical fixes into moments per pressure, at most 160 rows per basin.
    Both the fit and its RMSE in knots are derived from those moments.
    """
    tropical_fixes = fixes.filter(
        "status IN ('HU', 'TS', 'TD') AND max_wind_knots > 0 "
        f"AND min_pressure_mb BETWEEN 850 AND {_AMBIENT_PRESSURE_MB - 1}"
    )
    per_storm = tropical_fixes.groupBy(
        "storm_id", "min_pressure_mb", "max_wind_knots"
    ).count()
    moments = (
        _join_basin(per_storm, storms)
        .groupBy(
            "basin", *named_columns(x=f"ln({_AMBIENT_PRESSURE_MB} - min_pressure_mb)")
        )
        .agg(
            *named_columns(
                n="sum(count)",
                y_sum="sum(count * ln(max_wind_knots))",
                wind_sum="sum(count * double(max_wind_knots))",
                square_sum="sum(count * pow(max_wind_knots, 2))",
                lowest="min(max_wind_knots)",
                highest="max(max_wind_knots)",
            )
        )
    )

    def sum_over_basin(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY basin)"

    fitted = (
        moments.selectExpr(
            "*",
            f"{sum_over_basin('n * x')} / {sum_over_basin('n')} AS x_mean",
            f"{sum_over_basin('y_sum')} / {sum_over_basin('n')} AS y_mean",
        )
        .selectExpr(
            "*",
            f"try_divide({sum_over_basin('(x - x_mean) * (y_sum - n * y_mean)')}, "
            f"{sum_over_basin('n * pow(x - x_mean, 2)')}) AS slope",
        )
        .selectExpr("*", "exp(y_mean + slope * (x - x_mean)) AS model")
    )
    squared_error = (
        "square_sum - wind_sum * wind_sum / n + n * pow(wind_sum / n - model, 2)"
    )
    basin_fits = fitted.groupBy("basin").agg(
        *named_columns(
            fix_count="sum(n)",
            coefficient="first(exp(y_mean - slope * x_mean))",
            exponent="first(slope)",
            rmse_knots=f"sqrt(greatest(sum({squared_error}), 0) / sum(n))",
            varied="count(*) > 1 AND min(lowest) < max(highest)",
        )
    )
    return basin_fits.filter(f"varied AND fix_count >= {min_fixes}").drop("varied")


def _synoptic_winds(fixes: DataFrame) -> DataFrame:
    synoptic_fixes = fixes.filter(
        f"max_wind_knots IS NOT NULL AND {is_synoptic('observed_at')}"
    )
    return synoptic_fixes.select(*FIX_KEY, "max_wind_knots")


def _join_basin(df: DataFrame, storms: DataFrame) -> DataFrame:
    return df.join(
        storms.filter("basin IS NOT NULL").select("storm_id", "basin"), "storm_id"
    )


def _grid_cell_columns() -> list:
    return named_columns(
        cell_lat=floor_to_grid("lat", _CELL_DEGREES),
        cell_lon=floor_to_grid("lon", _CELL_DEGREES),
    )
