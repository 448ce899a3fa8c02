"""Tests for longest-processing-time (LPT) scheduling and shard assignment."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake.llm import queries
from stormlake.llm.numbering import with_global_index
from stormlake.llm.sharding import assign_shards, schedule_groups, write_shards
from stormlake.llm.workspace import open_workspace
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    random_prose,
    read_column,
    with_conflicting_columns,
)


def assert_matches_greedy_schedule(assignments: list[tuple], num_shards: int) -> None:
    """Check ``(group, size, shard, slot)`` rows against a greedy schedule that assigns one group at a time."""
    rows_by_group = defaultdict(list)
    slots_by_shard = defaultdict(list)
    loads = [0] * num_shards
    for group, size, shard, slot in assignments:
        rows_by_group[group].append((size, shard, slot))
        slots_by_shard[shard].append(slot)
        loads[shard] += size
    assert loads == brute_force.shard_loads(
        [sum(row[0] for row in rows) for rows in rows_by_group.values()], num_shards
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for _, group_shards, group_slots in (zip(*rows) for rows in rows_by_group.values()):
        assert (
            len(set(group_shards)) == 1
            and max(group_slots) - min(group_slots) == len(group_slots) - 1
        )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 30) | st.integers(0, 2_000), st.integers(1, 60)),
    st.integers(1, 9),
)
def test_batched_scheduling_matches_greedy_shard_loads(counts_by_size, num_shards):
    sizes = sorted(Counter(counts_by_size).elements(), reverse=True)
    loads = [0] * num_shards
    assigned_indices = []
    for shard, first, last in schedule_groups(
        sorted(counts_by_size.items(), reverse=True), num_shards
    ):
        loads[shard] += sum(sizes[first : last + 1])
        assigned_indices += range(first, last + 1)
    assert assigned_indices == list(
        range(len(sizes))
    ) and loads == brute_force.shard_loads(sizes, num_shards)


def test_scheduling_cost_scales_with_distinct_sizes_not_group_count():
    ranges = list(schedule_groups([(10**9, 1), (1_000, 10**12), (17, 10**12)], 40))
    assert len(ranges) <= 81 and ranges[-1][2] == 2 * 10**12


def test_global_index_is_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 900, 1, 4).selectExpr("id", "id % 3 = 0 AS hot")
    with open_workspace(spark, "test") as workspace:
        indexed_df = with_global_index(df, ["hot", "id"], workspace)
        assert len(indexed_df.inputFiles()) > 1
        actual = dict(indexed_df.select("position", "id").collect())
    assert actual == dict(enumerate(sorted(range(900), key=lambda n: (n % 3 == 0, n))))


def test_assignment_is_independent_of_partitioning_with_skew_and_ties(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = ["copied"] * 300 + [f"{n:03}" for n in range(400)]
    texts += [random_prose(n % 150, n % 150 + 1) for n in range(200)]
    docs = documents(spark, texts)
    baseline, repartitioned = (
        sorted(assign_shards(df, 7).collect()) for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned and len(baseline) == len(texts)
    assert_matches_greedy_schedule(
        [(row.text, row.size, row.shard, row.slot) for row in baseline], 7
    )


def test_preserves_columns_and_assigns_slots_to_edge_case_rows(spark):
    docs = with_conflicting_columns(make_edge_case_documents(spark)).selectExpr(
        "*", "'mine' AS slot", "'mine' AS digest"
    )
    sharded_df = assign_shards(docs.coalesce(2), 40)
    rows = sharded_df.collect()
    assert sharded_df.columns == [*docs.drop("slot").columns, "size", "shard", "slot"]
    assert Counter(tuple(row[:-3]) for row in rows) == Counter(
        map(tuple, docs.drop("slot").collect())
    )
    assert all(row.size == len((row.text or "").encode()) + 16 for row in rows)
    assert_matches_greedy_schedule(
        [(row.text or "", row.size, row.shard, row.slot) for row in rows], 40
    )
    empty_df = assign_shards(docs.limit(0), 40)
    assert empty_df.dtypes == sharded_df.dtypes and not empty_df.collect()


def test_balances_and_writes_shards_with_custom_group_and_size(spark, tmp_path):
    texts = [None, *("x" * n for n in range(59))]
    docs = documents(spark, texts, sources=[None, None, *"abcdefgh"] * 6)
    write_shards(
        assign_shards(docs, 3, group="source", size="length(text) - 1"),
        f"{tmp_path}/shards",
    )
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted(row.size for row in rows) == [0, 0, *range(58)]
    assert_matches_greedy_schedule(
        [(row.source, row.size, row.shard, row.slot) for row in rows], 3
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, ["a"]), 0)


def test_shard_query_assigns_every_document(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    rows = queries.document_shards(spark, sample_dir).collect()
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert_matches_greedy_schedule(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in rows], 40
    )
