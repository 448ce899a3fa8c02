"""Queries on the live feed of storm reports and on the storm registry."""

from pyspark.sql import DataFrame, SparkSession

from stormlake.operators import (
    climatology,
    feed_health,
    storm_geometry,
    storm_history,
    track_export,
)
from stormlake.operators.batches import compute_batch_boundaries, split_by_range
from stormlake.operators.fixes import get_current_fixes, parse_reports
from stormlake.sources import text_files
from stormlake.sources.fix_store import FixStore
from stormlake.sources.inputs import read_input
from stormlake.sources.storage import create_scratch_dir


def storm_fix_upsert(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Upsert the feed into the current fixes table in batches by arrival time, and read the table back."""
    reports_df = read_input(spark, data_dir, "storm_reports")
    arrival_expr = "unix_seconds(received_at)"
    store = FixStore(spark, create_scratch_dir(spark, "fixes"))
    for batch_id, batch_df in enumerate(
        split_by_range(
            reports_df,
            arrival_expr,
            compute_batch_boundaries(reports_df, arrival_expr, batches),
        )
    ):
        store.apply(batch_id, batch_df)
    return store.fixes()


def implausible_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixes with physically implausible values or jumps for review."""
    return storm_history.find_implausible_fixes(read_fixes(spark, data_dir))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival latency and the number of subsequently corrected observations per year."""
    return feed_health.compute_feed_latency(
        parse_reports(read_input(spark, data_dir, "storm_reports"))
    )


def best_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current fixes as best-track text, one file per storm, and read those files back."""
    export_dir = create_scratch_dir(spark, "export")
    text_files.write_text_files(
        track_export.format_track_lines(*_read_fixes_and_storms(spark, data_dir)),
        export_dir,
    )
    return text_files.read_numbered_lines(spark, export_dir)


def storm_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each storm's start, end, peak wind, peak category and minimum pressure."""
    return storm_history.summarise_lifecycles(*_read_fixes_and_storms(spark, data_dir))


def storm_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storm's speed, heading and distance travelled between consecutive positions."""
    return storm_history.compute_motion(read_fixes(spark, data_dir))


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each storm's fixes into consecutive runs of the same status, such as depression or hurricane."""
    return storm_history.compute_status_runs(read_fixes(spark, data_dir))


def rapid_intensification_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes in which a storm's wind increased by at least 30 knots within 24 hours."""
    return storm_history.detect_rapid_intensification(read_fixes(spark, data_dir))


def landfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landfall with its intensity and the drop in wind over the following 24 hours."""
    return storm_history.find_landfalls(read_fixes(spark, data_dir))


def hourly_track_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track to hourly positions and winds."""
    return storm_history.interpolate_hourly_positions(read_fixes(spark, data_dir))


def season_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute storm counts by intensity and accumulated cyclone energy per catalog, basin and season."""
    return climatology.season_activity(*_read_fixes_and_storms(spark, data_dir))


def strongest_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest storms per basin and season."""
    return climatology.rank_strongest_storms(*_read_fixes_and_storms(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-hour transition probabilities between wind categories per basin."""
    return climatology.category_transitions(*_read_fixes_and_storms(spark, data_dir))


def persistence_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the persistence (no-change) wind forecast, the baseline for other forecasts."""
    return climatology.persistence_errors(*_read_fixes_and_storms(spark, data_dir))


def track_error_cones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radius containing two thirds of track extrapolation errors per basin and lead time."""
    return climatology.error_cones(*_read_fixes_and_storms(spark, data_dir))


def wind_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return periods in years for gales, hurricanes and major hurricanes per five-degree cell."""
    return climatology.return_periods(*_read_fixes_and_storms(spark, data_dir))


def landfall_decay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-landfall wind decay rates per basin, which indicate how far inland winds reach."""
    return climatology.landfall_decay(*_read_fixes_and_storms(spark, data_dir))


def wind_pressure_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law between central pressure and wind per basin, to estimate one from the other."""
    return climatology.fit_wind_pressure_relationship(
        *_read_fixes_and_storms(spark, data_dir)
    )


def approx_storms_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of storms crossing each five-degree cell, per decade and overall."""
    return climatology.estimate_storms_per_cell(
        parse_reports(read_input(spark, data_dir, "storm_reports"))
    )


def gale_swaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storm's wind footprint: the whole-degree grid points its gales reached, and when."""
    return storm_geometry.compute_gale_swaths(read_fixes(spark, data_dir))


def storm_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of storms that were within 1,000 km of each other at the same time, close enough to interact."""
    return storm_geometry.find_encounters(*_read_fixes_and_storms(spark, data_dir))


def storm_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each storm in the latest season, find the five earlier storms with the most similar first two days."""
    return storm_geometry.find_analogs(*_read_fixes_and_storms(spark, data_dir))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fixes from the storm report feed in a data directory."""
    return get_current_fixes(read_input(spark, data_dir, "storm_reports"))


def _read_fixes_and_storms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_fixes(spark, data_dir), read_input(spark, data_dir, "storms")
