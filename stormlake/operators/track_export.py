"""Export fixes as best-track text, making the live feed compatible with the archive and its tools."""

from pyspark.sql import DataFrame

from stormlake.functions.times import utc_date
from stormlake.operators.fixes import FIX_KEY, QUADRANTS, STORM_TIME_SERIES

# The format's sentinel values for a missing wind, pressure, radius and name.
_NO_WIND = -99
_NO_PRESSURE = -999
_NO_RADIUS = -999
_NO_NAME = "UNNAMED"
_STORM_CODE = r"""concat(
    if(basin RLIKE r'^[A-Z]{2}\z', basin, 'XX'),
    if(storm_id BETWEEN 0 AND 9, '0', ''),
    conv(storm_id, 10, 10),
    lpad(string(if(season BETWEEN 0 AND 9999, season, 0)), 4, '0')
)"""


def format_track_lines(fixes: DataFrame, storms: DataFrame) -> DataFrame:
    """Format one file per storm as ``filename, line_no, value`` rows: a header, then fixes in time order.

    The storm code concatenates basin, storm id and season. A basin or season that is missing or invalid
    in ``storms`` defaults to ``XX`` or ``0000``. Codes have no sign, so a negative id is written as unsigned.
    """
    minute_of_day = "pmod(unix_seconds(observed_at), 86400) div 60"
    fields = (
        f"replace(string({utc_date('observed_at')}), '-')",
        f"lpad(string({minute_of_day} div 60 * 100 + {minute_of_day} % 60), 4, '0')",
        _sanitise_field("record_flag"),
        _sanitise_field("status"),
        _format_degrees("lat", "N", "S"),
        _format_degrees("lon", "E", "W"),
        f"string(coalesce(max_wind_knots, {_NO_WIND}))",
        f"string(coalesce(min_pressure_mb, {_NO_PRESSURE}))",
        *(
            f"string(if(gale_{quadrant} >= 0, gale_{quadrant}, {_NO_RADIUS}))"
            for quadrant in QUADRANTS
        ),
    )
    observations = fixes.selectExpr(
        *FIX_KEY, f"concat_ws(', ', {', '.join(fields)}) AS observation"
    )
    numbered = STORM_TIME_SERIES.with_cumulative_weight(observations, "1")
    name = f"coalesce(nullif({_sanitise_field('storm_name')}, ''), '{_NO_NAME}')"
    header = f"if(weight_so_far = 1, concat({_STORM_CODE}, ', ', {name}, ', ', total_weight, ','), NULL)"
    lines = numbered.join(storms, "storm_id", "left").selectExpr(
        f"concat({_STORM_CODE}, '.txt') AS filename",
        f"stack(2, 1L, {header}, weight_so_far + 1, observation) AS (line_no, value)",
    )
    return lines.filter("value IS NOT NULL")


def _sanitise_field(text: str) -> str:
    """Return SQL that replaces field and line delimiters with spaces, and null with an empty string."""
    return rf"translate(coalesce({text}, ''), ',\r\n', '   ')"


def _format_degrees(degrees: str, positive_suffix: str, negative_suffix: str) -> str:
    hemisphere = f"if({degrees} < 0, '{negative_suffix}', '{positive_suffix}')"
    return f"coalesce(concat(string(abs({degrees})), {hemisphere}), '')"
