"""Queries that replay the input tables of a data directory through the streaming jobs.

Each input table is delivered in several batches. After each batch, the job resumes from its checkpoint,
processes all available data and stops, like a scheduled job. Each query returns the final output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stormlake.operators.batches import (
    compute_batch_boundaries,
    split_by_range,
    split_by_hash,
)
from stormlake.plans.workflows import merge_release
from stormlake.sources.inputs import SCHEMAS, read_input
from stormlake.sources.lake import TrackTable
from stormlake.sources.rasters import NPZ
from stormlake.sources.storage import create_scratch_dir
from stormlake.sources.stored import Table
from stormlake.streaming import jobs
from stormlake.streaming.inbox import Inbox, run_available_now, create_catch_up_session
from stormlake.streaming.table_sink import MaintenancePolicy

DEFAULT_NUM_BATCHES = 3

_ARRIVAL_TIME_EXPR = "unix_seconds(received_at)"


def stream_track_etl(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Clean track lines as they arrive and append them to the partitioned track table."""
    work_dir = create_scratch_dir(spark, "stream")
    table = TrackTable(spark, f"{work_dir}/tracks", "filename string, line_no bigint")
    batch_dfs = _split_track_lines(spark, data_dir, batches)
    _replay_batches(
        work_dir,
        lambda lines_df: jobs.append_tracks(lines_df, table),
        track_lines=batch_dfs,
    )
    return table.read()


def stream_track_upkeep(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Run streaming appends, compaction and a batch merge against one track table, as in a live archive.

    The stream compacts the table after every second batch and deletes the replaced small files. The next
    release is then merged into the same table.
    """
    work_dir = create_scratch_dir(spark, "stream")
    maintenance = MaintenancePolicy(every=2, keep_versions=0)
    table = TrackTable(spark, f"{work_dir}/tracks", "filename string, line_no bigint")
    batch_dfs = _split_track_lines(spark, data_dir, batches)
    _replay_batches(
        work_dir,
        lambda lines_df: jobs.append_tracks(lines_df, table, maintenance),
        track_lines=batch_dfs,
    )
    merge_release(read_input(spark, data_dir, "track_updates"), table)
    maintenance.apply(table)
    return table.read()


def stream_status_summary(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Maintain a running record count and peak wind per status as track lines arrive."""
    work_dir = create_scratch_dir(spark, "stream")
    table = Table(spark, f"{work_dir}/summary", jobs.STATUS_SUMMARY_SCHEMA)
    batch_dfs = _split_track_lines(spark, data_dir, batches)
    _replay_batches(
        work_dir,
        lambda lines_df: jobs.maintain_status_summary(lines_df, table),
        track_lines=batch_dfs,
    )
    return table.read()


def stream_imagery_etl(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Extract features from incoming satellite files and append them to the imagery table."""
    work_dir = create_scratch_dir(spark, "stream")
    table = Table(spark, f"{work_dir}/imagery", jobs.LANDED_IMAGERY_SCHEMA)
    batch_dfs = _split_into_ordered_batches(
        spark, data_dir, "scene_files", "unix_seconds(modified_at)", batches
    )
    _replay_batches(
        work_dir,
        lambda files_df: jobs.append_imagery(files_df, table, NPZ),
        scene_files=batch_dfs,
    )
    return table.read()


def stream_storm_state(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Maintain each storm's latest position, intensity and peak wind, applying late corrections."""
    work_dir = create_scratch_dir(spark, "stream")
    state = jobs.StormState(spark, f"{work_dir}/storms")
    batch_dfs = _split_into_ordered_batches(
        spark, data_dir, "storm_reports", _ARRIVAL_TIME_EXPR, batches
    )
    _replay_batches(work_dir, state.maintain, large_state=True, storm_reports=batch_dfs)
    return state.read()


def stream_daily_basin_peaks(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Compute the on-time report count, on-time peak wind and late report count per basin and day."""
    work_dir = create_scratch_dir(spark, "stream")
    storms_df = read_input(spark, data_dir, "storms")
    peaks = jobs.DailyBasinPeaks(spark, f"{work_dir}/peaks")
    batch_dfs = _split_into_ordered_batches(
        spark, data_dir, "storm_reports", _ARRIVAL_TIME_EXPR, batches
    )
    _replay_batches(
        work_dir,
        lambda reports_df: peaks.maintain(reports_df, storms_df),
        large_state=True,
        storm_reports=batch_dfs,
    )
    return peaks.read()


def stream_category_alerts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Emit one alert the first time a storm is reported at each hurricane category."""
    work_dir = create_scratch_dir(spark, "stream")
    alerts = jobs.CategoryAlerts(spark, f"{work_dir}/alerts")
    batch_dfs = _split_into_ordered_batches(
        spark, data_dir, "storm_reports", "report_id", batches
    )
    _replay_batches(
        work_dir, alerts.maintain, large_state=True, storm_reports=batch_dfs
    )
    return alerts.read()


def stream_report_scene_pairs(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Join live reports to scans of the same storm within an hour, regardless of which arrives first."""
    work_dir = create_scratch_dir(spark, "stream")
    table = Table(spark, f"{work_dir}/pairs", jobs.PAIRS_SCHEMA)
    reports_df, scenes_df = (
        read_input(spark, data_dir, name) for name in ("storm_reports", "sector_scenes")
    )
    boundaries = compute_batch_boundaries(reports_df, _ARRIVAL_TIME_EXPR, batches)
    _replay_batches(
        work_dir,
        lambda *streams: jobs.append_report_scene_pairs(*streams, table),
        storm_reports=split_by_range(reports_df, _ARRIVAL_TIME_EXPR, boundaries),
        sector_scenes=split_by_range(scenes_df, _ARRIVAL_TIME_EXPR, boundaries),
    )
    return table.read()


def _replay_batches(
    work_dir: str,
    job: Callable[..., DataStreamWriter],
    large_state: bool = False,
    **batches_by_table: list[DataFrame],
) -> None:
    """Deliver one batch per table at a time, running ``job`` on the input streams after each delivery."""
    session = create_catch_up_session(
        next(iter(batches_by_table.values()))[0].sparkSession, large_state
    )
    inboxes = [
        Inbox(session, f"{work_dir}/inbox/{name}", SCHEMAS[name])
        for name in batches_by_table
    ]
    writer = None
    for batch_dfs in zip(*batches_by_table.values()):
        for inbox, batch_df in zip(inboxes, batch_dfs):
            inbox.deliver(batch_df)
        writer = writer or job(*(inbox.stream() for inbox in inboxes))
        run_available_now(writer, f"{work_dir}/checkpoint")


def _split_track_lines(
    spark: SparkSession, data_dir: str, batches: int
) -> list[DataFrame]:
    return split_by_hash(
        read_input(spark, data_dir, "track_lines"), "filename, line_no", batches
    )


def _split_into_ordered_batches(
    spark: SparkSession, data_dir: str, table: str, order: str, batches: int
) -> list[DataFrame]:
    df = read_input(spark, data_dir, table)
    return split_by_range(df, order, compute_batch_boundaries(df, order, batches))
