"""Intermediate tables for multi-step jobs, stored in a directory shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stormlake.sources import storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Truncates lineage by writing intermediate tables, so executor loss recomputes at most part of one step."""

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = directory
        self.numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to Parquet and return a DataFrame that is readable until the workspace closes."""
        path = f"{self.folder}/{next(self.numbers)}"
        with self._freeing_shuffles():
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame that is readable until the application ends."""
        with self._freeing_shuffles():
            return storage.materialize(df, "result")

    @contextmanager
    def _freeing_shuffles(self) -> Iterator[None]:
        """Temporarily enable shuffle file cleanup, as Spark would otherwise retain the files after a step is written."""
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def open_workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Create a workspace whose tables are deleted when the ``with`` block exits successfully."""
    with storage.staging_dir(
        spark, storage.create_scratch_dir(spark, label), "steps"
    ) as directory:
        yield Workspace(spark, directory)
