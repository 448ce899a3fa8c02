"""The data lake's track and imagery tables, and SQL access to them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormlake.functions.text import matches
from stormlake.sources import storage
from stormlake.sources.stored import Table

TRACK_VIEW = "tracks"
IMAGERY_VIEW = "imagery"
IMAGERY_SCHEMA = "filename string, mean_radiance float, max_radiance float"

_TRACK_DATA_SCHEMA = (
    "date string, time string, latitude string, longitude string, max_wind_knots int"
)
_PARTITION_SAFE_PATTERN = r"^[\x01-\x7e]{1,24}\z"
_NULL_STATUS_PARTITION = "status=__HIVE_DEFAULT_PARTITION__"
# Most observations are of weak tropical systems. Salt these skewed partitions to spread them across writers.
_SALT = (
    "if(status IN ('TS', 'TD') AND category = 'Non_Hurricane', pmod(hash(date), 32), 0)"
)


class TrackTable(Table):
    """Clean track observations, partitioned by status and then by category.

    Status is unvalidated text and may not be a valid partition directory name: it can be too long or
    contain a character the file system rejects. Such rows go to the null partition with their status in
    the ``unfiled_status`` column, so no input line can fail a write. ``read`` restores the original status.
    """

    def __init__(self, spark: SparkSession, path: str, provenance_schema: str = ""):
        """``provenance_schema`` is the DDL for leading columns that record each row's source."""
        schema_parts = [
            provenance_schema,
            _TRACK_DATA_SCHEMA,
            "unfiled_status string, status string, category string",
        ]
        super().__init__(
            spark, path, ", ".join(filter(None, schema_parts)), ("status", "category")
        )

    def read(self) -> DataFrame:
        stored_df = super().read()
        tracks_df = stored_df.drop("unfiled_status")
        null_partition_dirs = (
            f"{parent}/{_NULL_STATUS_PARTITION}" for parent in (self.path, self.staging)
        )
        if not any(
            storage.exists(self.spark, partition_dir)
            for partition_dir in null_partition_dirs
        ):
            return tracks_df
        null_partition_df = stored_df.filter("status IS NULL").drop("status")
        return tracks_df.filter("status IS NOT NULL").unionByName(
            null_partition_df.withColumnRenamed("unfiled_status", "status")
        )

    def file_rows(self) -> DataFrame:
        """Return the row count (``rows``) per data ``file``, ``status`` and ``category``."""
        return self._rows_per_file(
            "coalesce(status, unfiled_status) AS status", "category"
        )

    def to_stored(self, df: DataFrame) -> DataFrame:
        is_partition_safe = matches("status", _PARTITION_SAFE_PATTERN)
        other_columns = [name for name in df.columns if name != "status"]
        return super().to_stored(
            df.selectExpr(
                *other_columns,
                f"if({is_partition_safe}, status, NULL) AS status",
                f"if({is_partition_safe}, NULL, status) AS unfiled_status",
            )
        )

    def balanced(self, stored_df: DataFrame) -> DataFrame:
        salted_df = stored_df.selectExpr("*", f"{_SALT} AS salt")
        return salted_df.hint("rebalance", *self.partition_by, "salt").drop("salt")


@dataclass(frozen=True)
class Lake:
    """The track and imagery tables that a build writes under one root directory."""

    spark: SparkSession
    root: str

    @property
    def tracks(self) -> TrackTable:
        """One row per clean track observation."""
        return TrackTable(self.spark, f"{self.root}/tracks")

    @property
    def imagery(self) -> Table:
        """One row per readable scene file, with its mean and maximum radiance."""
        return Table(self.spark, f"{self.root}/imagery", IMAGERY_SCHEMA)

    def sql(self, query: str, track_view: str = TRACK_VIEW) -> DataFrame:
        """Run a query against the temporary views ``tracks`` and ``imagery``.

        ``track_view`` overrides the name of the tracks view, for queries that expect a different one.
        """
        self.tracks.read().createOrReplaceTempView(track_view)
        self.imagery.read().createOrReplaceTempView(IMAGERY_VIEW)
        return self.spark.sql(query)
