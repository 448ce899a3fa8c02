"""Machine learning queries on storm history. Forecasts train on data before 2014 and predict from 2014 on."""

from pyspark.sql import DataFrame, SparkSession

from stormlake.models import forecasting
from stormlake.models import major_hurricane_odds as odds
from stormlake.models.forecast_inputs import (
    FORECAST_INPUTS_SCHEMA,
    build_point_in_time_inputs,
)
from stormlake.models.track_families import cluster_tracks
from stormlake.plans.clouds import read_scenes
from stormlake.plans.storms import read_fixes
from stormlake.sources.inputs import read_input
from stormlake.sources.storage import create_scratch_dir
from stormlake.sources.stored import Table


def forecast_inputs_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time track and imagery features as of each forecast's issue time, and read them back."""
    table = Table(
        spark,
        f"{create_scratch_dir(spark, 'forecasts')}/inputs",
        FORECAST_INPUTS_SCHEMA,
        rebalance=False,
    )
    reports_df = read_input(spark, data_dir, "storm_reports")
    table.replace(build_point_in_time_inputs(reports_df, *read_scenes(spark, data_dir)))
    return table.read()


def intensity_forecast_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storm's 24-hour wind forecast alongside the observed wind."""
    return forecasting.forecast_wind(read_fixes(spark, data_dir))


def rapid_intensification_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a storm gains 30 knots in the next 24 hours, with the observed outcome."""
    return forecasting.predict_rapid_intensification(read_fixes(spark, data_dir))


def track_forecast_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storm's 24-hour position forecast alongside the observed position."""
    return forecasting.forecast_position(read_fixes(spark, data_dir))


def satellite_intensity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storm's wind estimated from infrared imagery only, alongside the reported wind."""
    return forecasting.estimate_wind_from_imagery(
        *read_scenes(spark, data_dir), read_fixes(spark, data_dir)
    )


def major_hurricane_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a storm becomes a major hurricane, given its wind and latitude."""
    return odds.estimate_major_hurricane_probability(read_fixes(spark, data_dir))


def track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group storms into eight clusters by their start and end positions."""
    return cluster_tracks(read_fixes(spark, data_dir))
