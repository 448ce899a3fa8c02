"""Queries on the raw zone's satellite files, stored in the data directory as NumPy archives."""

from pyspark.sql import DataFrame, SparkSession

from stormlake.operators import acquisition, scene_statistics
from stormlake.operators.scene_names import scene_files
from stormlake.plans import workflows
from stormlake.sources.bucket import TableBucket
from stormlake.sources.inputs import read_input
from stormlake.sources.lake import IMAGERY_SCHEMA, Lake
from stormlake.sources.rasters import NPZ
from stormlake.sources.raw_zone import RawZone
from stormlake.sources.storage import create_scratch_dir
from stormlake.sources.stored import Table


def imagery_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum of each readable scene file, write the table, and read it back."""
    return _build_imagery_lake(spark, data_dir).imagery.read()


def imagery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the imagery table by filename, or no rows if the table does not exist."""
    return workflows.preview_imagery(_build_imagery_lake(spark, data_dir))


def imagery_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imagery table from the raw zone, then upsert only the new and changed bucket objects."""
    scratch_dir = create_scratch_dir(spark, "imagery")
    raw_zone = RawZone(spark, data_dir, landing=f"{scratch_dir}/landing")
    table = Table(spark, f"{scratch_dir}/imagery", f"{IMAGERY_SCHEMA}, origin string")
    features_df = scene_statistics.extract_scene_features(
        scene_files(raw_zone.files()), NPZ
    )
    table.replace(features_df.selectExpr("*", "'raw' AS origin"))
    workflows.sync_imagery(
        TableBucket(read_input(spark, data_dir, "bucket_objects")), raw_zone, table, NPZ
    )
    return table.read()


def scene_read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scene file as valid or failed, with the error, so that failed files can be refetched."""
    return scene_statistics.classify_read_outcomes(
        _read_scene_files(spark, data_dir), NPZ
    )


def duplicate_scene_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical scene files, which can indicate a stalled feed or an error page."""
    return acquisition.find_duplicate_files(_read_scene_files(spark, data_dir))


def quality_masked_scene_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scene's mean and maximum over the cells flagged as good quality."""
    return scene_statistics.extract_quality_masked_features(
        _read_scene_files(spark, data_dir), NPZ
    )


def band_daily_radiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled cell statistics and count unreadable files per band and day."""
    return scene_statistics.aggregate_daily_band_radiance(
        _read_scene_files(spark, data_dir), NPZ
    )


def scene_radiance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scenes that deviate sharply from the preceding scans, which can indicate bad calibration."""
    return scene_statistics.flag_radiance_outliers(
        _read_scene_files(spark, data_dir), NPZ
    )


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each band's lower, median and upper cell value quantiles for contrast limits and calibration."""
    return scene_statistics.estimate_band_quantiles(
        _read_scene_files(spark, data_dir), NPZ
    )


def track_scene_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two lake tables, matching each track observation to the infrared scene nearest in time."""
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    workflows.build_tables(RawZone(spark, data_dir), lake, NPZ)
    return scene_statistics.match_tracks_to_scenes(
        lake.tracks.read(), lake.imagery.read()
    )


def _build_imagery_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    workflows.build_imagery_table(
        read_input(spark, data_dir, "scene_files"), lake.imagery, NPZ
    )
    return lake


def _read_scene_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scene_files(read_input(spark, data_dir, "scene_files"))
