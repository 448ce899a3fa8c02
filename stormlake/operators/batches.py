"""Helpers for splitting a table into batches to replay it as incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def compute_batch_boundaries(
    df: DataFrame, order_expr: str, num_batches: int
) -> list[int]:
    """Return the values of an integer expression that split the rows into roughly equal batches."""
    percentiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
    if not percentiles:
        return []
    return (
        df.selectExpr(
            f"approx_percentile({order_expr}, array({percentiles}), 100)"
        ).first()[0]
        or []
    )


def split_by_range(
    df: DataFrame, order_expr: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split the rows into ``len(boundaries) + 1`` consecutive ranges with inclusive upper bounds."""
    lower_filters = ["true", *(f"{order_expr} > {boundary}" for boundary in boundaries)]
    upper_filters = [
        *(f"{order_expr} <= {boundary}" for boundary in boundaries),
        "true",
    ]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def split_by_hash(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Hash-partition the rows into unordered batches, keeping rows with equal ``key`` columns together."""
    return [
        df.filter(f"pmod(xxhash64({key}), {num_batches}) = {i}")
        for i in range(num_batches)
    ]
