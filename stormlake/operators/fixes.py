"""Deduplicate the live report feed into fixes: one current observation per storm and time.

The feed contains redelivered messages and corrections. A fix is the report with the highest
``report_id`` for a storm and a valid timestamp. It replaces the other reports in full, even where
its own values are null.
"""

from pyspark.sql import DataFrame

from stormlake.functions import with_pushdown_barrier, named_columns
from stormlake.functions.geo import parse_latitude, parse_longitude
from stormlake.functions.times import parse_timestamp
from stormlake.functions.wind import known
from stormlake.operators.timeline import WindowLookup, time_series, with_lookups

FIX_KEY = ("storm_id", "observed_at")
QUADRANTS = ("ne", "se", "sw", "nw")
IS_USABLE = "storm_id IS NOT NULL AND observed_at IS NOT NULL"

STORM_TIME_SERIES = time_series(["storm_id"], "observed_at")


def with_position(df: DataFrame) -> DataFrame:
    """Parse ``latitude`` and ``longitude`` into ``lat`` and ``lon``; both are null if either is invalid."""
    parsed = df.selectExpr(
        "*",
        f"{parse_latitude('latitude')} AS _lat",
        f"{parse_longitude('longitude')} AS _lon",
    )
    return parsed.selectExpr(
        *df.columns,
        "if(_lon IS NULL, NULL, _lat) AS lat",
        "if(_lat IS NULL, NULL, _lon) AS lon",
    )


def with_observed_at(reports: DataFrame) -> DataFrame:
    """Add ``observed_at``, which is null unless ``date`` and ``time`` form a valid timestamp."""
    return reports.selectExpr(
        "*", f"{with_pushdown_barrier(parse_timestamp('date', 'time'))} AS observed_at"
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse reports into typed columns, with unknown values as null. Supports streaming DataFrames."""
    return with_position(with_observed_at(reports)).selectExpr(
        *FIX_KEY,
        "report_id",
        "received_at",
        "record_flag",
        "status",
        "lat",
        "lon",
        f"{known('max_wind_knots')} AS max_wind_knots",
        f"{known('min_pressure_mb')} AS min_pressure_mb",
        *(f"gale_radii.{quadrant} AS gale_{quadrant}" for quadrant in QUADRANTS),
    )


def get_latest_reports(parsed: DataFrame) -> DataFrame:
    """Keep the row with the highest ``report_id`` per storm and time.

    Each column is aggregated separately so that Spark can prune unused columns from the scan and
    the shuffle, and deduplicate redeliveries by partial aggregation before the shuffle.
    """
    value_columns = (column for column in parsed.columns if column not in FIX_KEY)
    return parsed.groupBy(*FIX_KEY).agg(
        *named_columns(**{c: f"max_by({c}, report_id)" for c in value_columns})
    )


def get_current_fixes(reports: DataFrame) -> DataFrame:
    """Parse and deduplicate reports into fixes, dropping those without a storm ID or valid timestamp."""
    return get_latest_reports(parse_reports(reports).filter(IS_USABLE))


def with_track_lookups(fixes: DataFrame, **lookups: WindowLookup) -> DataFrame:
    """Add columns from time-bounded lookback or lookahead windows within each storm."""
    return with_lookups(fixes, ["storm_id"], "observed_at", **lookups)
