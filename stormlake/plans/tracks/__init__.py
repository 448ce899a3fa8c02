"""Queries on best-track text and on the track table built from it."""

from pyspark.sql import DataFrame, SparkSession

from stormlake.operators import track_summaries, track_text
from stormlake.plans import workflows
from stormlake.sources import text_files
from stormlake.sources.inputs import LINE_SCHEMA, read_input
from stormlake.sources.lake import Lake, TrackTable
from stormlake.sources.storage import create_scratch_dir
from stormlake.sources.stored import Table


def track_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text files into the cleaned, wind-classified track table, and read the table back.

    The data directory stores the files' lines in a single table, so they are first written out as text.
    """
    scratch_dir = create_scratch_dir(spark, "tracks")
    text_files.write_lines(_lines(spark, data_dir), f"{scratch_dir}/text")
    table = Lake(spark, scratch_dir).tracks
    workflows.build_track_table(
        text_files.read_lines(spark, f"{scratch_dir}/text"), table
    )
    return table.read()


def lake_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored track table with a SQL summary of observation count and peak wind per storm status."""
    return workflows.summarise_by_status(build_track_lake(spark, data_dir))


def major_hurricane_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hurricane observations of category 3 or higher, using partition pruning."""
    return track_summaries.filter_major_hurricanes(
        _build_and_read_tracks(spark, data_dir)
    )


def lake_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows affected by each data quality issue that cleaning does not filter out."""
    return track_summaries.run_integrity_checks(_build_and_read_tracks(spark, data_dir))


def lake_partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored table by status and category, with subtotals and a grand total."""
    return track_summaries.compute_partition_totals(
        _build_and_read_tracks(spark, data_dir)
    )


def yearly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored observations per year and wind category to show changes over time."""
    return track_summaries.count_by_year(_build_and_read_tracks(spark, data_dir))


def track_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate storm observation frequency and intensity on a one-degree grid."""
    return track_summaries.build_density_grid(_build_and_read_tracks(spark, data_dir))


def approx_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of wind per status and decade."""
    return track_summaries.estimate_wind_quantiles(
        track_text.clean_tracks(_lines(spark, data_dir))
    )


def track_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line rejected during cleaning, with its source location and rejection reason."""
    quarantine_table = Table(
        spark,
        f"{create_scratch_dir(spark, 'rejects')}/lines",
        f"{LINE_SCHEMA}, reason string",
    )
    quarantine_table.replace(track_text.get_rejected_lines(_lines(spark, data_dir)))
    return quarantine_table.read()


def track_storm_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed observations attributed to their storm, with code, name, time, coordinates and pressure."""
    return track_text.attribute_to_storms(_lines(spark, data_dir))


def storm_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each header's declared line count with the actual count to detect truncated or spliced files."""
    return track_text.audit_headers(_lines(spark, data_dir))


def track_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations added, deleted or updated by the next release of the track files."""
    release_df = read_input(spark, data_dir, "track_updates")
    return track_text.compare_releases(_lines(spark, data_dir), release_df)


def track_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a track table with a source filename column, merge in the next release, and read it back."""
    table = TrackTable(
        spark, f"{create_scratch_dir(spark, 'release')}/tracks", "filename string"
    )
    workflows.build_track_table(_lines(spark, data_dir), table)
    workflows.merge_release(read_input(spark, data_dir, "track_updates"), table)
    return table.read()


def track_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a release by comparing the track table with its single retained previous version.

    The table is built, rebuilt to simulate a scheduled job, and then rebuilt with the next release. Returns
    the observation count and peak wind per status and category for the current and retained versions.
    """
    lines_df = _lines(spark, data_dir)
    release_df = read_input(spark, data_dir, "track_updates")
    updated_df = lines_df.join(
        track_text.filenames(release_df), "filename", "left_anti"
    ).unionByName(release_df)
    table = build_track_lake(spark, data_dir).tracks
    for source_df in (lines_df, updated_df):
        workflows.build_track_table(source_df, table)
    table.expire(keep=1)
    (previous_version_path,) = table.replaced()
    return track_summaries.compute_drift(
        TrackTable(spark, previous_version_path).read(), table.read()
    )


def build_track_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake in a scratch directory and build its track table from the data directory."""
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    workflows.build_track_table(_lines(spark, data_dir), lake.tracks)
    return lake


def _build_and_read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_track_lake(spark, data_dir).tracks.read()


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "track_lines")
