"""The table of current storm fixes, upserted from batches of reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormlake.concurrency import run_concurrently
from stormlake.functions.times import utc_date
from stormlake.functions.wind import wind_category
from stormlake.operators.fixes import (
    IS_USABLE,
    get_latest_reports,
    parse_reports,
    with_observed_at,
)
from stormlake.sources.batch_log import BatchLog
from stormlake.sources.inputs import SCHEMAS
from stormlake.sources.stored import Table

_FIX_SCHEMA = (
    "storm_id bigint, observed_at timestamp, report_id bigint, status string, lat double, "
    "lon double, max_wind_knots int, min_pressure_mb int, category string, period date"
)


@dataclass(frozen=True)
class FixStore:
    """Stores one row per storm and valid time, and quarantines reports that lack either.

    The table is partitioned by the ``period`` of the observation: year, quarter, month or week.
    A batch rewrites only the partitions it touches, so use a short period for a high-volume feed.
    """

    spark: SparkSession
    root: str
    period: str = "year"

    def __post_init__(self):
        if self.period not in ("year", "quarter", "month", "week"):
            raise ValueError(f"unknown period {self.period!r}")

    def apply(self, batch_id: int, reports_df: DataFrame) -> None:
        """Upsert a batch's valid reports and quarantine the invalid ones.

        An older report never replaces a newer one, so batches can be replayed or arrive out of order.
        """
        invalid_df = (
            with_observed_at(reports_df)
            .filter(f"NOT ({IS_USABLE})")
            .selectExpr(
                *reports_df.columns,
                "if(storm_id IS NULL, 'no_storm', 'invalid_time') AS reason",
            )
        )
        valid_df = (
            parse_reports(reports_df)
            .filter(IS_USABLE)
            .selectExpr(
                "*",
                f"{wind_category('max_wind_knots')} AS category",
                f"trunc({utc_date('observed_at')}, '{self.period}') AS period",
            )
        )
        run_concurrently(
            self.spark,
            lambda: self._fixes.upsert(valid_df, get_latest_reports),
            lambda: self._quarantine.write(batch_id, invalid_df),
        )

    def fixes(self) -> DataFrame:
        """Return the current fixes."""
        return self._fixes.read().drop("period")

    def quarantined(self) -> DataFrame:
        """Return the original invalid reports with their ``reason``, deduplicated by ``report_id``."""
        return self._quarantine.read().drop("batch").dropDuplicates(["report_id"])

    @property
    def _fixes(self) -> Table:
        return Table(self.spark, f"{self.root}/fixes", _FIX_SCHEMA, ("period",))

    @property
    def _quarantine(self) -> BatchLog:
        schema = f"{SCHEMAS['storm_reports']}, reason string"
        return BatchLog(self.spark, f"{self.root}/quarantine", schema)
