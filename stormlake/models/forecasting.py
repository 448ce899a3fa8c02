"""24-hour forecasts of wind, rapid intensification and position, and wind estimates from imagery alone.

Each model is trained on examples whose outcome was known before a cutoff, and scores every example
from the cutoff onward. The forecasts are climatology and persistence regressions: their features use
only the storm's own fixes from the preceding 24 hours.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from stormlake.concurrency import run_concurrently
from stormlake.functions import named_columns
from stormlake.functions.geo import wrap_longitude
from stormlake.functions.times import is_synoptic, timestamp
from stormlake.models.learning import clamp, fit_linear, fit_logistic
from stormlake.operators.fixes import FIX_KEY, with_track_lookups
from stormlake.operators.storm_history import RAPID_GAIN_KNOTS
from stormlake.operators.storm_imagery import (
    filter_infrared_scenes,
    filter_infrared_tiles,
    with_nearest_fix,
)
from stormlake.operators.tiles import aggregate_scene_totals
from stormlake.operators.timeline import value_at
from stormlake.sources.storage import materialize

TRAINING_CUTOFF = datetime(2014, 1, 1, tzinfo=UTC)
LEAD_TIME = timedelta(hours=24)

_MAX_WIND_KNOTS = 200
_MAX_STEP_DEGREES = 12
_TYPICAL_LATITUDE = 20

_WIND_FEATURES = (
    *("wind", "wind * wind", "spike", "is_new", "is_tropical", "is_decaying"),
    *("gain_6h", "gain_12h", "abs(gain_12h)", "earlier_gain", "wind * gain_12h"),
    *("latitude", "latitude * latitude", "latitude * wind", "latitude * gain_12h"),
)
_TRACK_FEATURES = (
    *(
        "poleward_6h",
        "poleward_12h",
        "earlier_poleward",
        "east_6h",
        "east_12h",
        "earlier_east",
    ),
    *("latitude", "pow(latitude, 2)", "pow(latitude, 3)"),
)
# Temperature thresholds in kelvin. The cloud area colder than each is a predictor of storm intensity.
_CLOUD_LEVELS = (205, 220, 235, 250)


def forecast_wind(
    fixes: DataFrame, cutoff: datetime = TRAINING_CUTOFF, largest_change_knots: int = 90
) -> DataFrame:
    """Forecast the wind 24 hours ahead, returning it with the current and actual wind.

    Without training data, the forecast is the current wind. Examples whose wind changes by more than
    ``largest_change_knots`` are treated as data entry errors: they are scored but excluded from training.
    """
    train_df, test_df = _train_test_split(_build_wind_examples(fixes), cutoff)
    valid_train_df = train_df.filter(f"abs(gain) <= {largest_change_knots}")
    predicted_gain = fit_linear(
        valid_train_df, _WIND_FEATURES, "gain", ridge=1e-3, fallback="0D"
    )
    predicted_wind = f"greatest(wind_now + {predicted_gain}, least(wind_now, 0))"
    return test_df.selectExpr(
        *FIX_KEY, "wind_now", "actual_wind", f"{predicted_wind} AS predicted_wind"
    )


def predict_rapid_intensification(
    fixes: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of gaining at least 30 knots in 24 hours, returning it with the actual outcome."""
    train_df, test_df = _train_test_split(_build_wind_examples(fixes), cutoff)
    label_expr = f"gain >= {RAPID_GAIN_KNOTS}"
    probability = fit_logistic(train_df, _WIND_FEATURES, label_expr, ridge=3e-3)
    return test_df.selectExpr(
        *FIX_KEY, f"{label_expr} AS intensified", f"{probability} AS probability"
    )


def forecast_position(
    fixes: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the position 24 hours ahead, returning it with the actual position.

    Without training data, the last 12 hours of motion are extrapolated. Southern tracks are mirrored
    onto the northern hemisphere so that one model is trained on both. Examples with an impossible
    displacement, such as a flipped hemisphere, are scored but excluded from training.
    """
    train_df, test_df = _train_test_split(_build_track_examples(fixes), cutoff)
    valid_train_df = train_df.filter("is_smooth")

    def fit(direction: str) -> str:
        return fit_linear(
            valid_train_df,
            _TRACK_FEATURES,
            f"{direction}_ahead",
            ridge=1e-5,
            fallback=f"2 * {direction}_12h",
        )

    poleward, east = run_concurrently(
        fixes.sparkSession, lambda: fit("poleward"), lambda: fit("east")
    )
    return test_df.selectExpr(
        *FIX_KEY,
        "actual_lat",
        "actual_lon",
        f"least(greatest(lat + hemisphere * {poleward}, -90), 90) AS predicted_lat",
        f"{wrap_longitude(f'lon + {east}')} AS predicted_lon",
    )


def estimate_wind_from_imagery(
    scenes: DataFrame,
    tiles: DataFrame,
    fixes: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate a storm's wind from a single infrared scene, returning it with the wind of the nearest fix.

    Without training data, the estimate is null. The features are the minimum cell temperature and the
    cloud width at several temperature thresholds. Unlike area fractions, these do not depend on how
    much clear sky the scene covers.
    """
    area_conditions = {
        f"below_{kelvin}": f"value < {kelvin}" for kelvin in _CLOUD_LEVELS
    }
    totals = aggregate_scene_totals(
        filter_infrared_tiles(scenes, tiles), **area_conditions
    )
    cloud_stats = totals.filter("cell_count > 0").select(
        "scene_id", "lowest", *area_conditions
    )
    labeled_scenes = with_nearest_fix(
        filter_infrared_scenes(scenes), fixes, "max_wind_knots"
    )
    examples = materialize(labeled_scenes.join(cloud_stats, "scene_id"), "cases")
    is_before_cutoff = f"scanned_at < {timestamp(cutoff)}"
    features = (
        clamp("lowest", 160, 320),
        *(f"sqrt({column})" for column in area_conditions),
    )
    target = clamp("max_wind_knots", 0, _MAX_WIND_KNOTS)
    estimate = fit_linear(
        examples.filter(is_before_cutoff),
        features,
        target,
        ridge=3e-3,
        fallback="double(NULL)",
    )
    return (
        examples.filter(f"NOT {is_before_cutoff}")
        .selectExpr(
            "scene_id",
            "storm_id",
            "max_wind_knots AS actual_wind",
            f"{estimate} AS estimate",
        )
        .selectExpr(
            "scene_id",
            "storm_id",
            "actual_wind",
            f"{clamp('estimate', 0, _MAX_WIND_KNOTS)} AS estimated_wind",
        )
    )


def _train_test_split(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training examples (outcome known before the cutoff) and test examples (observed at or after it)."""
    examples = materialize(examples, "cases")
    return (
        examples.filter(f"observed_at < {timestamp(cutoff - LEAD_TIME)}"),
        examples.filter(f"observed_at >= {timestamp(cutoff)}"),
    )


def _with_lag_features(fixes: DataFrame, value_expr: str) -> DataFrame:
    """Add lags and a lead of ``value_expr``, keeping synoptic fixes where it is non-null at 0, -12 and +24 hours."""
    synoptic_fixes = fixes.filter(f"{is_synoptic('observed_at')}").selectExpr(
        "*", f"{value_expr} AS now"
    )
    lags = {
        f"ago_{hours}": value_at("now", -timedelta(hours=hours))
        for hours in (6, 12, 24)
    }
    lagged_df = with_track_lookups(
        synoptic_fixes.filter("now IS NOT NULL"),
        **lags,
        ahead=value_at("now", LEAD_TIME),
    )
    return lagged_df.filter("ago_12 IS NOT NULL AND ahead IS NOT NULL")


def _build_wind_examples(fixes: DataFrame) -> DataFrame:
    def clamped_gain(later: str, earlier: str) -> str:
        return clamp(f"({later} - {earlier})", -40, 40)

    return _with_lag_features(fixes, "double(max_wind_knots)").select(
        *FIX_KEY,
        *named_columns(
            wind_now="max_wind_knots",
            actual_wind="int(ahead)",
            gain="ahead - now",
            wind=clamp("now", 0, _MAX_WIND_KNOTS),
            gain_6h=f"coalesce({clamped_gain('now', 'ago_6')}, {clamped_gain('now', 'ago_12')} / 2)",
            gain_12h=clamped_gain("now", "ago_12"),
            earlier_gain=f"coalesce({clamped_gain('ago_12', 'ago_24')}, 0)",
            spike=clamp(
                f"(now - ago_12 - {clamped_gain('now', 'ago_12')})",
                -_MAX_WIND_KNOTS,
                _MAX_WIND_KNOTS,
            ),
            latitude=f"least(coalesce(abs(lat), {_TYPICAL_LATITUDE}), 60)",
            is_new="int(ago_24 IS NULL)",
            is_tropical="if(status IN ('TS', 'HU'), 1, 0)",
            is_decaying="if(status IN ('EX', 'LO'), 1, 0)",
        ),
    )


def _build_track_examples(fixes: DataFrame) -> DataFrame:
    """Build track examples with velocity features in degrees per 12 hours, clamped to a plausible range.

    Missing velocities are imputed with the most recent 12-hour velocity.
    """
    positions = _with_lag_features(fixes, "if(lat IS NULL, NULL, struct(lat, lon))")
    positions = positions.selectExpr("*", "if(lat < 0, -1, 1) AS hemisphere")
    velocities, targets = {}, {}
    for direction, displacement in (
        (
            "poleward",
            lambda later, earlier: f"hemisphere * ({later}.lat - {earlier}.lat)",
        ),
        ("east", lambda later, earlier: wrap_longitude(f"{later}.lon - {earlier}.lon")),
    ):
        velocity_12h = displacement("now", "ago_12")
        velocities[f"{direction}_12h"] = velocity_12h
        velocities[f"{direction}_6h"] = (
            f"coalesce(2 * {displacement('now', 'ago_6')}, {velocity_12h})"
        )
        velocities[f"earlier_{direction}"] = (
            f"coalesce({displacement('ago_12', 'ago_24')}, {velocity_12h})"
        )
        targets[f"{direction}_ahead"] = displacement("ahead", "now")
    features_df = positions.select(
        *FIX_KEY,
        "lat",
        "lon",
        "hemisphere",
        *named_columns(
            actual_lat="ahead.lat", actual_lon="ahead.lon", **velocities, **targets
        ),
    )
    max_speed = _MAX_STEP_DEGREES
    speeds = (
        *(f"abs({velocity})" for velocity in velocities),
        *(f"abs({target}) / 2" for target in targets),
    )
    return features_df.select(
        *(column for column in features_df.columns if column not in velocities),
        *named_columns(
            **{
                velocity: clamp(velocity, -max_speed, max_speed)
                for velocity in velocities
            },
            latitude="least(abs(lat), 70)",
            is_smooth=f"greatest({', '.join(speeds)}) < {max_speed}",
        ),
    )
