"""Tests for bottom-k sketches, connected components, and near-duplicate clustering."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stormlake.llm import near_dedup, queries
from stormlake.llm.graph import EDGE_SCHEMA, connected_components
from stormlake.llm.groups import aggregate_for_skew_join
from stormlake.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from stormlake.llm.shingles import estimated_jaccard, intersection_sizes, shingle_sets
from stormlake.llm.workspace import open_workspace
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_physical_plan,
    random_prose,
    read_column,
)


def collect_duplicate_classes(docs, minhash: MinHashConfig) -> list[tuple]:
    return sorted(map(tuple, cluster_near_duplicates(docs, minhash).collect()))


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_shingle_intersections_match_brute_force(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b c D",
        "a B c d",
        "a b",
        "b a",
        "a a a a a a a",
        "É é",
        "é É",
    ]
    exact_sets = [brute_force.shingles(text, width) for text in texts]
    hashed_sets = shingle_sets(
        pa.array([text.encode() for text in ["sliced off", *texts]])[1:], width
    )
    assert [len(hashes) for hashes in hashed_sets] == [
        len(shingles) for shingles in exact_sets
    ]
    overlaps = intersection_sizes(hashed_sets, len(hashed_sets))
    assert all(
        overlaps[a, b] == len(exact_sets[a] & exact_sets[b])
        for a in range(len(hashed_sets))
        for b in range(a)
    )


def test_jaccard_estimate_is_exact_for_small_sets_and_unbiased_for_large_sets():
    assert (
        estimated_jaccard([np.array([1, 2, 3]), np.array([2, 3, 4, 5])], 64)[0, 1]
        == 2 / 5
    )
    pairs = [
        (numbered_words(n, n + 900), numbered_words(n + 100, n + 1_000))
        for n in range(0, 200_000, 1_000)
    ]
    sketches = [
        [hashes[:64] for hashes in shingle_sets(pa.array(pair, pa.binary()), 1)]
        for pair in pairs
    ]
    assert np.mean(
        [estimated_jaccard(pair, 64)[0, 1] for pair in sketches]
    ) == pytest.approx(0.8, abs=0.015)


def test_connected_components_handles_chains_and_stars_spanning_multiple_tasks(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(150)] + [(1_000, n) for n in range(1_001, 1_300)]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(90)
    ]
    with open_workspace(spark, "test") as workspace:
        actual = dict(
            connected_components(
                workspace.store(spark.createDataFrame(edges, EDGE_SCHEMA)),
                workspace,
                120,
            ).collect()
        )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert brute_force.components(actual, actual.items()) == expected


def test_joining_aggregate_back_on_hot_key_uses_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    skewed_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "xxhash64(id) AS payload"
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, "key", F.count("*")), "key"
    )
    assert len(joined_df.collect()) == 40_000 and "skew=true" in get_physical_plan(
        joined_df
    )


def test_similarity_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [
        *(
            numbered_words(0, 102),
            numbered_words(0, 87),
            numbered_words(200, 302),
            numbered_words(200, 286),
        ),
        *(numbered_words(400 + 6 * n, 502 + 6 * n) for n in range(12)),
        *("Two Words", "two\twords", "words two", *EDGE_CASE_TEXTS, "", None),
    ]
    actual = collect_duplicate_classes(
        documents(spark, texts), MinHashConfig(shingle_words=3, min_percent=85)
    )
    assert actual == brute_force.near_duplicate_classes(dict(enumerate(texts)), 3, 85)
    assert [row[2] for row in actual[:19]] == [0, 0, 2, 3, *[4] * 12, 16, 16, 18]


@pytest.mark.parametrize(
    "minhash", [MinHashConfig(), MinHashConfig(block_documents=12, edges_per_task=400)]
)
def test_large_clusters_and_shared_passages_match_brute_force(spark, minhash):
    base = random_prose(1, 200)
    passage = random_prose(2, 120)
    texts = [replace_random_words(base, n, 1 + n % 6) for n in range(90)] + [
        base.upper()
    ] * 40
    texts += [f"{passage} {random_prose(100 + n, 5 + n)}" for n in range(50)]
    outliers = [replace_random_words(base, 500 + n, 8) for n in range(10)]
    texts += outliers + [replace_random_words(text, 0, 1) for text in outliers]
    random.Random(0).shuffle(texts)
    expected = brute_force.near_duplicate_classes(dict(enumerate(texts)), 5, 80)
    assert (
        collect_duplicate_classes(documents(spark, texts).repartition(5), minhash)
        == expected
    )


def test_compared_rows_scale_linearly_for_pages_sharing_a_template(spark, monkeypatch):
    compared_counts = []
    original_map_groups = near_dedup.map_groups
    template = random_prose(0, 160)

    def spy_map_groups(df, *args, **kwargs):
        compared_counts[-1] += df.count()
        return original_map_groups(df, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    for num_pages in (200, 400):
        texts = [
            f"{template} {random_prose(n + 1, 40 - n % 2 * 20)}"
            for n in range(num_pages)
        ]
        texts += [f"{text} again" for text in texts[::4]]
        compared_counts.append(0)
        actual = collect_duplicate_classes(
            documents(spark, texts).coalesce(2),
            MinHashConfig(3, 85, block_documents=20),
        )
        assert actual == brute_force.near_duplicate_classes(
            dict(enumerate(texts)), 3, 85
        )
    assert compared_counts[1] < 2.3 * compared_counts[0] and compared_counts[
        1
    ] < 3 * len(texts)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    first = random_prose(1, 150)
    second = random_prose(2, 150)
    third = random_prose(3, 150)
    texts = [
        first,
        first,
        replace_random_words(first, 0, 1),
        first,
        second,
        third,
        third,
        "",
        "",
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, texts, ids=[7, 7, 8, None, 7, None, None, 20, 21])
    )
    assert sorted(
        ((row.text, row.doc_id) for row in deduped_df.collect()), key=str
    ) == sorted([(first, 7), (second, 7), (third, None), ("", 20), ("", 21)], key=str)


def test_rejects_too_small_sketch_size():
    with pytest.raises(ValueError, match="large enough"):
        MinHashConfig(sketch_size=4)


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_classes(
        read_column(sample_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert (
        sorted(
            map(tuple, queries.near_duplicate_components(spark, sample_dir).collect())
        )
        == expected
    )
