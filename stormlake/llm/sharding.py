"""Size-balanced corpus sharding with longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned, largest first, to the least loaded shard (Graham,
"Bounds on Multiprocessing Timing Anomalies", 1969). The algorithm is sequential, but groups of equal size
are interchangeable, so the scheduler only needs a histogram of group sizes to compute how many groups of
each size go to each shard. Groups totalling n bytes have at most sqrt(2n) distinct sizes.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.llm.numbering import with_global_index
from stormlake.llm.workspace import Workspace, open_workspace

ROW_OVERHEAD = 16
TEXT_SIZE = f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD}L"
TEXT_GROUP_KEY = "coalesce(text, '')"
MAX_SHARDS = 100_000

_NUM_SALTS = 1_024
_GROUPS_PER_CHUNK = 4_096
_RUNS_PER_BATCH = 10_000
_RUN_SCHEMA = pa.schema({"shard": pa.int32(), "first": pa.int64(), "last": pa.int64()})


def assign_shards(
    docs: DataFrame, shards: int, group: str = TEXT_GROUP_KEY, size: str = TEXT_SIZE
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` (contiguous zero-based index in the shard).

    ``group`` and ``size`` are SQL expressions. Rows with the same ``group`` value, including null, get
    consecutive slots in one shard, ordered by ``doc_id``. Groups are ordered by hash, which also breaks
    ties in size. Ties in load go to the lowest shard number. The largest shard exceeds the smallest by at
    most the size of its own smallest group.

    Null text is treated as empty, and a null or negative size as 0. Duplicate rows each get a slot. An
    oversized text or group is never split and takes up a shard of its own. With fewer groups than shards,
    the trailing shards are empty. All columns of ``docs`` are shuffled, so select only those you need.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    keyed = docs.selectExpr(
        "struct(*) AS row",
        f"xxhash64({group}) AS digest",
        f"greatest(bigint({size}), 0) AS size",
        "monotonically_increasing_id() AS serial",
    )
    with open_workspace(docs.sparkSession, "shards") as workspace:
        salted = workspace.store(keyed).selectExpr(
            "*", f"pmod(hash(serial), {_NUM_SALTS}) AS salt"
        )
        groups = workspace.store(
            salted.groupBy("digest").agg(
                *named_columns(size="sum(size)", salts="collect_set(salt)")
            )
        )
        assignments = _assign_groups_to_shards(groups, shards, workspace).selectExpr(
            "digest", "explode(salts) AS salt", "shard"
        )
        sharded = workspace.store(
            salted.join(assignments, ["digest", "salt"]).drop("salt")
        )
        indexed = with_global_index(
            sharded, ["shard", "digest", "row.doc_id", "size", "serial"], workspace
        )
        shard_offsets = indexed.groupBy("shard").agg(
            *named_columns(start="min(position)")
        )
        input_fields = F.col("row").dropFields("size", "shard", "slot")
        with_offsets = indexed.join(F.broadcast(shard_offsets), "shard").withColumn(
            "row", input_fields
        )
        return workspace.result(
            with_offsets.selectExpr(
                "row.*", "size", "shard", "position - start AS slot"
            )
        )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    A large shard is written by multiple tasks. Rows within each file are sorted by ``slot``.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def schedule_groups(
    size_counts: Iterable[tuple[int, int]], shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``shard, first, last`` runs of zero-based group ranks, given ``size, count`` by descending size."""
    heap = [(0, shard) for shard in range(shards)]
    next_rank = 0
    for size, count in size_counts:
        for load, shard, num_assigned in _allocate_to_lightest_shards(
            heap, size, count
        ):
            heapq.heappush(heap, (load + num_assigned * size, shard))
            if num_assigned:
                yield shard, next_rank, next_rank + num_assigned - 1
                next_rank += num_assigned


def _allocate_to_lightest_shards(
    heap: list[tuple[int, int]], size: int, count: int
) -> list[tuple[int, int, int]]:
    """Pop the shards for ``count`` equal-sized groups and return ``load, shard, num_assigned`` for each.

    The result matches assigning the groups greedily, one at a time. The least loaded shards are filled
    together, in whole groups, until they reach the level of the next shard on the heap (water-filling).
    """
    popped = [heapq.heappop(heap)]
    if size == 0:
        return [(*popped[0], count)]
    level, remaining = popped[0][0] // size, count
    while (
        heap
        and len(popped) < count
        and (needed := (heap[0][0] // size - level) * len(popped)) < remaining
    ):
        level, remaining = heap[0][0] // size, remaining - needed
        popped.append(heapq.heappop(heap))
    per_shard, remainder = divmod(remaining, len(popped))
    popped.sort(key=lambda entry: (entry[0] % size, entry[1]))
    return [
        (load, shard, level - load // size + per_shard + (index < remainder))
        for index, (load, shard) in enumerate(popped)
    ]


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, workspace: Workspace
) -> DataFrame:
    """Add ``shard`` to each group. The join key is the rank, so a common size does not become a hot key."""
    ranked = with_global_index(groups, [F.desc("size"), "digest"], workspace)
    size_counts = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    runs = size_counts.mapInArrow(
        partial(_iter_schedule_batches, shards), "shard int, first bigint, last bigint"
    )
    chunks = runs.selectExpr(
        "shard", "last", f"explode(sequence(first, last, {_GROUPS_PER_CHUNK})) AS first"
    )
    num_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = chunks.repartition(num_partitions, "first").selectExpr(
        "shard",
        f"explode(sequence(first, least(first + {_GROUPS_PER_CHUNK - 1}, last))) AS position",
    )
    # Materialize the ranks for accurate size statistics. Spark would otherwise estimate from the runs and broadcast.
    return ranked.join(workspace.store(ranks), "position")


def _iter_schedule_batches(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size_counts = (
        pair
        for batch in batches
        for pair in zip(batch["size"].to_pylist(), batch["count"].to_pylist())
    )
    runs = schedule_groups(size_counts, shards)
    while batch_runs := list(islice(runs, _RUNS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_runs)), schema=_RUN_SCHEMA)
