"""Queries on storm-centred satellite scenes, stored as raster tiles."""

from pyspark.sql import DataFrame, SparkSession

from stormlake.operators import cloud_objects, cloud_patterns, storm_imagery, tiles
from stormlake.plans.storms import read_fixes
from stormlake.sources.inputs import read_input
from stormlake.sources.storage import create_scratch_dir
from stormlake.sources.stored import Table

_OVERVIEW_SCHEMA = (
    "scene_id bigint, block_row int, block_col int, cell_count int, "
    "mean_radiance float, max_radiance float"
)


def scene_stats_from_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scene's mean and maximum value across all of its tiles."""
    return tiles.compute_scene_statistics(read_input(spark, data_dir, "scene_tiles"))


def scene_tile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit tile completeness per scene to identify scenes that need redelivery."""
    return tiles.audit_tile_delivery(*read_scenes(spark, data_dir))


def scene_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every scene to one-degree blocks and store the result for browsing and cheaper analysis."""
    table = Table(
        spark,
        f"{create_scratch_dir(spark, 'overviews')}/blocks",
        _OVERVIEW_SCHEMA,
        rebalance=False,
    )
    table.replace(tiles.overviews(read_input(spark, data_dir, "scene_tiles")))
    return table.read()


def band_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of cell values for each band."""
    return tiles.compute_band_histograms(*read_scenes(spark, data_dir))


def monthly_cloud_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an infrared cloud climatology by calendar month and grid cell."""
    return tiles.build_monthly_composite(*read_scenes(spark, data_dir))


def overshooting_tops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overshooting tops per scan: cold cloud that is warmer in water vapour than in infrared."""
    return storm_imagery.detect_overshooting_tops(*read_scenes(spark, data_dir))


def cloud_top_cooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cloud-top cooling between closely spaced scans, an indicator of growing convection."""
    return storm_imagery.compute_cloud_top_cooling(*read_scenes(spark, data_dir))


def storm_radial_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cloud-top temperature in 50 km rings around the storm centre for each infrared scene."""
    return storm_imagery.compute_radial_profiles(
        *read_scenes(spark, data_dir), read_fixes(spark, data_dir)
    )


def cold_cloud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cloud-top temperature and very cold cloud cover by wind category."""
    fixes_df = read_fixes(spark, data_dir)
    return storm_imagery.aggregate_cold_cloud_by_category(
        *read_scenes(spark, data_dir), fixes_df
    )


def diurnal_cloud_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cold cloud by local time of day, so the diurnal cycle is not mistaken for an intensity change."""
    return storm_imagery.compute_diurnal_cycle(
        *read_scenes(spark, data_dir), read_fixes(spark, data_dir)
    )


def storm_imagery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each storm's track is covered by usable infrared imagery."""
    return storm_imagery.compute_imagery_coverage(
        *read_scenes(spark, data_dir), read_fixes(spark, data_dir)
    )


def cold_cloud_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each infrared scene into connected components of cold cloud."""
    return cloud_objects.detect_cold_objects(*read_scenes(spark, data_dir))


def cloud_system_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cold cloud systems across scans, including merges and splits, and report their lifetimes."""
    return cloud_objects.track_cloud_systems(*read_scenes(spark, data_dir))


def cloud_motion_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive wind vectors by tracking cloud patterns between a storm's consecutive infrared scans."""
    return cloud_patterns.compute_motion_vectors(*read_scenes(spark, data_dir))


def rapid_scan_winds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive wind vectors from rapid scans minutes apart, validating each against the previous or next one."""
    scenes_df, tiles_df = (
        read_input(spark, data_dir, table_name)
        for table_name in ("rapid_scenes", "rapid_tiles")
    )
    return cloud_patterns.compute_rapid_scan_winds(scenes_df, tiles_df)


def imagery_centre_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each storm's centre from its cloud pattern, with the distance from the reported track."""
    return cloud_patterns.estimate_storm_centres(
        *read_scenes(spark, data_dir), read_fixes(spark, data_dir)
    )


def read_scenes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the scene metadata and tile tables from a data directory."""
    return read_input(spark, data_dir, "sector_scenes"), read_input(
        spark, data_dir, "scene_tiles"
    )
