"""Helpers for grouped data with many small groups or a few heavily skewed keys."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stormlake.llm.columns import run_starts

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    """Aggregate by key so that the result can be joined back with skew join optimization.

    Spark splits a skewed join key only if both sides come directly from a shuffle. A plain aggregate
    is already partitioned by its key and would not be shuffled again, so it is rebalanced.
    """
    return rows.groupBy(key).agg(*aggregations).hint("rebalance")


def map_groups(
    rows: DataFrame, key: str, compute: GroupFunction, schema, order: tuple = ()
) -> DataFrame:
    """Group by a bigint ``key`` and call ``compute`` with batches of complete groups and their offsets.

    The caller must bound the group size. The work is compute-heavy per byte, so the partition count is
    pinned to the session's setting, which stops Spark from coalescing small partitions.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = run_starts(batch[key].to_numpy())
            pending = [batch[starts[-1] :]]
            if len(starts) > 1:
                yield from compute(batch[: starts[-1]], starts)
        for batch in pending:
            yield from compute(batch, np.array([0, len(batch)]))

    return (
        rows.repartition(task_count(rows), key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, schema)
    )


def task_count(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
