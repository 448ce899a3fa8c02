"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A uniform value in [0, 1) that depends only on the id, so Spark can push the filter to both sides of a join.
UNIFORM_HASH_SQL = (
    "(xxhash64('training sample', doc_id) & 9007199254740991) / 9007199254740992D"
)


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` rows by the hash of ``doc_id``, or return all rows if there are at most ``size``."""
    return df.filter(F.expr(UNIFORM_HASH_SQL) < size / max(df.count(), 1))


def stratified_sample(df: DataFrame, size: int, max_labels: int) -> DataFrame:
    """Sample about ``size`` rows, with an equal quota for each value of ``label``."""
    counts = dict(df.groupBy("label").count().limit(max_labels + 1).collect())
    if len(counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    if not counts:
        return df
    label_fractions = [
        F.lit(value)
        for label, count in counts.items()
        for value in (label, size / len(counts) / count)
    ]
    return df.filter(
        F.expr(UNIFORM_HASH_SQL) < F.create_map(*label_fractions)[F.col("label")]
    )


def take_deterministic(df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows, ordered by a hash of their content. Rows should be bounded in size."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit)
