"""Assign global row numbers without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame

from stormlake.llm.workspace import Workspace

# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def with_global_index(df: DataFrame, order_by: list, workspace: Workspace) -> DataFrame:
    """Materialize the rows and add a consecutive, zero-based ``position`` in the given sort order.

    Each task sorts and counts one range partition, and only the counts are collected. Rows with equal
    sort keys end up in the same partition, so ``order_by`` should end with a tie-breaker column.
    """
    sorted_df = workspace.store(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    local_index = f"(_place & {(1 << _ROW_BITS) - 1})"
    partition_sizes = dict(
        sorted_df.selectExpr(f"{partition_id} AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.selectExpr(
        "*", f"{partition_offset} + {local_index} AS position"
    ).drop("_place")
