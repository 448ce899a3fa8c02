"""Streaming jobs. Each takes input streams and a destination, and returns an unstarted ``DataStreamWriter``."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stormlake.functions import named_columns
from stormlake.functions.times import epoch_period_index, add_duration, utc_date
from stormlake.functions.wind import CATEGORY_MIN_KNOTS
from stormlake.operators.fixes import FIX_KEY, IS_USABLE, parse_reports
from stormlake.operators.scene_names import scene_files
from stormlake.operators.scene_statistics import extract_scene_features
from stormlake.operators.track_summaries import aggregate_count_and_peak
from stormlake.operators.track_text import clean_tracks
from stormlake.sources.batch_log import BatchLog
from stormlake.sources.lake import TrackTable
from stormlake.sources.rasters import SceneFormat
from stormlake.sources.stored import Table
from stormlake.streaming.storm_months import (
    MONTH_SUMMARY_SCHEMA,
    summarize_changed_months,
)
from stormlake.streaming.table_sink import MaintenancePolicy, append_to_table

LATENESS_THRESHOLD = timedelta(hours=48)
PAIRING_WINDOW = timedelta(minutes=60)

LANDED_IMAGERY_SCHEMA = (
    "filename string, landed_at timestamp, mean_radiance float, max_radiance float"
)
STATUS_SUMMARY_SCHEMA = "status string, record_count bigint, max_wind int"
PAIRS_SCHEMA = (
    "report_id bigint, scene_id bigint, storm_id bigint, band int, "
    "observed_at timestamp, scanned_at timestamp, ready_at timestamp"
)
_LATEST_FIX_COLUMNS = (
    "observed_at",
    "report_id",
    "status",
    "lat",
    "lon",
    "max_wind_knots",
)


def append_tracks(
    lines_df: DataFrame, table: TrackTable, maintenance: MaintenancePolicy | None = None
) -> DataStreamWriter:
    """Clean track lines as they arrive and append them to the partitioned track table."""
    return append_to_table(clean_tracks(lines_df), table, maintenance)


def append_imagery(
    files_df: DataFrame,
    table: Table,
    scene_format: SceneFormat,
    maintenance: MaintenancePolicy | None = None,
) -> DataStreamWriter:
    """Extract features from incoming scene files and append them to an imagery table, skipping unreadable files."""
    scenes_df = scene_files(files_df).withColumnRenamed("modified_at", "landed_at")
    return append_to_table(
        extract_scene_features(scenes_df, scene_format, "landed_at"), table, maintenance
    )


def maintain_status_summary(
    lines_df: DataFrame, table: Table, keep_versions: int = 2
) -> DataStreamWriter:
    """Maintain a running record count and peak wind per status. The state holds one row per status.

    Each micro-batch overwrites the table and expires its old versions, retaining the latest ``keep_versions``.
    """

    def overwrite_summary(summary_df: DataFrame, batch_id: int) -> None:
        table.replace(summary_df)
        table.expire(keep_versions)

    totals_df = aggregate_count_and_peak(clean_tracks(lines_df), "status")
    return totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_summary)


def append_report_scene_pairs(
    reports_df: DataFrame,
    scenes_df: DataFrame,
    table: Table,
    pairing_window: timedelta = PAIRING_WINDOW,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> DataStreamWriter:
    """Join each report to scans of the same storm within ``pairing_window``, regardless of which arrives first.

    Both streams must be ordered by arrival time. Late rows are filtered out up front, so the
    watermark can evict state without ever dropping an on-time row.
    """
    if pairing_window >= timedelta(days=1):
        raise ValueError("reports and scans are paired within less than a day")
    usable_df = (
        parse_reports(reports_df)
        .filter(IS_USABLE)
        .select(*FIX_KEY, "report_id", "received_at")
    )
    on_time_reports_df = (
        _drop_late_rows(
            _deduplicate_within_partitions(usable_df), "observed_at", late_after
        )
        .dropDuplicates(["report_id", "observed_at"])
        .selectExpr(
            "*", f"{epoch_period_index('observed_at', 2 * pairing_window)} AS slot"
        )
    )
    # Adding a time slot to the join key splits the state of a heavily reported storm into many small groups.
    first_slot = epoch_period_index(
        add_duration("scanned_at", -pairing_window), 2 * pairing_window
    )
    on_time_scenes_df = _drop_late_rows(
        scenes_df.filter("storm_id IS NOT NULL"), "scanned_at", late_after
    ).selectExpr(
        "scene_id",
        "storm_id AS scene_storm",
        "band",
        "scanned_at",
        "received_at AS scene_received_at",
        f"explode(array({first_slot}, {first_slot} + 1)) AS scene_slot",
    )
    # Spark derives the state retention for each side of the join from these time bounds.
    interval = f"INTERVAL {int(pairing_window.total_seconds())} SECONDS"
    join_condition = F.expr(
        "storm_id = scene_storm AND slot = scene_slot "
        f"AND scanned_at >= observed_at - {interval} AND scanned_at <= observed_at + {interval}"
    )
    pairs_df = on_time_reports_df.join(on_time_scenes_df, join_condition).selectExpr(
        "*", "greatest(received_at, scene_received_at) AS ready_at"
    )
    return append_to_table(table.to_stored(pairs_df), table)


@dataclass(frozen=True)
class StormState:
    """Tracks each storm's latest fix, fix count and peak wind from a feed that may be out of order.

    All fixes are kept in state, so use a session configured with ``inbox.LARGE_STATE_CONF``. Each micro-batch
    writes a new summary for every storm and month it changes, and compaction drops the superseded ones. Write
    cost therefore scales with the storms updated, and read cost with the number of storms rather than fixes.
    """

    spark: SparkSession
    root: str
    fan_in: int = 16

    def maintain(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the summaries from each micro-batch of reports."""
        writer = summarize_changed_months(reports_df).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: self._log.write(batch_id, batch_df)
        )

    def read(self) -> DataFrame:
        """Return the current state, one row per storm."""
        latest_fix_expr = (
            f"max_by(struct({', '.join(_LATEST_FIX_COLUMNS)}), observed_at)"
        )
        agg_exprs = named_columns(
            latest=latest_fix_expr,
            fix_count="sum(fix_count)",
            peak_wind="max(peak_wind)",
        )
        states_df = self._newest(self._log.read()).groupBy("storm_id").agg(*agg_exprs)
        return states_df.select("storm_id", "latest.*", "fix_count", "peak_wind")

    @staticmethod
    def _newest(summaries_df: DataFrame) -> DataFrame:
        agg_exprs = named_columns(
            newest=f"max_by(struct({', '.join(summaries_df.columns)}), batch)"
        )
        return (
            summaries_df.groupBy("storm_id", "month").agg(*agg_exprs).select("newest.*")
        )

    @property
    def _log(self) -> BatchLog:
        return BatchLog(
            self.spark, self.root, MONTH_SUMMARY_SCHEMA, self.fan_in, fold=self._newest
        )


@dataclass(frozen=True)
class DailyBasinPeaks:
    """Tracks on-time report count, on-time peak wind and late report count per basin and observation date.

    Duplicates can arrive at any time, so every report ID is kept in state, which requires a session with
    ``inbox.LARGE_STATE_CONF``. Each micro-batch appends partial aggregates that are combined on read.
    """

    spark: SparkSession
    root: str
    late_after: timedelta = LATENESS_THRESHOLD

    def maintain(self, reports_df: DataFrame, storms_df: DataFrame) -> DataStreamWriter:
        """Aggregate a stream of reports. Storms without a registered basin are grouped under ``UNKNOWN``."""
        parsed_df = (
            parse_reports(reports_df)
            .filter("observed_at IS NOT NULL")
            .selectExpr(
                "report_id",
                "storm_id",
                f"{utc_date('observed_at')} AS observed_on",
                f"received_at > {add_duration('observed_at', self.late_after)} AS is_late",
                "max_wind_knots",
            )
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            per_storm_df = batch_df.groupBy("storm_id", "observed_on").agg(
                *named_columns(
                    report_count="count_if(NOT is_late)",
                    late_count="count_if(is_late)",
                    max_wind="max(max_wind_knots) FILTER (WHERE NOT is_late)",
                )
            )
            with_basin_df = per_storm_df.join(
                storms_df.select("storm_id", "basin"), "storm_id", "left"
            )
            self._log.write(
                batch_id, self._totals(with_basin_df.fillna({"basin": "UNKNOWN"}))
            )

        return (
            _deduplicate_within_partitions(parsed_df)
            .dropDuplicates(["report_id"])
            .writeStream.foreachBatch(write_batch)
        )

    def read(self) -> DataFrame:
        """Return the totals, one row per basin and day."""
        return self._totals(self._log.read())

    @staticmethod
    def _totals(counts_df: DataFrame, **extra_aggs: str) -> DataFrame:
        sum_exprs = named_columns(
            report_count="sum(report_count)", late_count="sum(late_count)"
        )
        return counts_df.groupBy("basin", "observed_on").agg(
            *sum_exprs, *named_columns(max_wind="max(max_wind)", **extra_aggs)
        )

    @property
    def _log(self) -> BatchLog:
        schema = "basin string, observed_on date, report_count bigint, late_count bigint, max_wind int"
        return BatchLog(
            self.spark,
            self.root,
            schema,
            fold=lambda counts_df: self._totals(counts_df, batch="max(batch)"),
        )


@dataclass(frozen=True)
class CategoryAlerts:
    """Emits one alert for the first report that shows a storm at or above each hurricane category.

    Reports must arrive in ID order. The state holds one row per alert, so use a session with
    ``inbox.LARGE_STATE_CONF``. Each micro-batch appends only new alerts, and alerts are never retracted.
    """

    spark: SparkSession
    root: str
    fan_in: int = 16

    def maintain(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends new alerts from a stream of reports."""
        detail_cols = ("report_id", "received_at", "observed_at", "max_wind_knots")
        thresholds_sql = ", ".join(
            f"'{category}', {min_knots}"
            for category, min_knots in CATEGORY_MIN_KNOTS.items()
        )
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        batch_time_expr = "current_timestamp() AS batch_time"
        is_new_expr = "min(batch_time) = max(batch_time)"
        new_alerts_df = (
            parse_reports(reports_df)
            .filter(
                f"{IS_USABLE} AND max_wind_knots >= {min(CATEGORY_MIN_KNOTS.values())}"
            )
            .selectExpr(
                "*",
                batch_time_expr,
                f"explode(map({thresholds_sql})) AS (category, floor_knots)",
            )
            .filter("max_wind_knots >= floor_knots")
            .groupBy("storm_id", "category")
            .agg(
                *named_columns(
                    is_new=is_new_expr,
                    **{
                        column: f"min_by({column}, report_id)" for column in detail_cols
                    },
                )
            )
            .filter("is_new")
            .drop("is_new")
        )
        return new_alerts_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self._log.write(batch_id, batch_df)
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._log.read().drop("batch")

    @property
    def _log(self) -> BatchLog:
        schema = (
            "storm_id bigint, category string, report_id bigint, received_at timestamp, "
            "observed_at timestamp, max_wind_knots int"
        )
        return BatchLog(self.spark, self.root, schema, self.fan_in)


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch map-side, since streaming deduplication shuffles all copies to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _drop_late_rows(
    df: DataFrame, event_time_col: str, late_after: timedelta
) -> DataFrame:
    """Filter out late rows and set a watermark on ``event_time_col`` that never drops an on-time row.

    Rows with an event time after their arrival time are kept but must not advance the watermark:
    a single mistyped year would otherwise cause all subsequent rows to be dropped.
    """
    on_time_df = df.filter(f"received_at <= {add_duration(event_time_col, late_after)}")
    watermark_delay = f"{int(late_after.total_seconds()) + 1} seconds"
    # The watermark starts at the epoch, so an epoch timestamp never advances it.
    watermark_expr = f"if({event_time_col} <= received_at, {event_time_col}, timestamp_seconds(0)) AS clock"
    watermarked_df = on_time_df.selectExpr("*", watermark_expr).withWatermark(
        "clock", watermark_delay
    )
    # State eviction uses the column with the watermark metadata, so copy that to the real event-time column.
    return watermarked_df.withMetadata(
        event_time_col, watermarked_df.schema["clock"].metadata
    ).drop("clock")
