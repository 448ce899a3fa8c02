"""Tests for bit-parallel edit distance, pigeonhole search and benchmark contamination detection."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake.llm import decontamination, queries
from stormlake.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from stormlake.llm.edit_distance import (
    min_substring_distance,
    build_character_bitmasks,
    iter_edit_distances,
)
from stormlake.llm.piece_index import PieceIndex, normalize_text
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_prose,
    read_column,
    write_corpus,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", f"q{text[pos]}"]) + text[pos + 1 :]
    return text


@settings(max_examples=200, deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abéc", max_size=120))
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    expected = brute_force.substring_distance(pattern, text)
    assert min_substring_distance(pattern, text) == expected
    if len(pattern) <= 64 and text:
        match_masks = np.array(
            [[build_character_bitmasks(pattern).get(char, 0)] for char in text],
            np.uint64,
        )
        assert (
            min(
                iter_edit_distances(
                    match_masks,
                    np.array([len(pattern)], np.uint64),
                    ~np.zeros(1, np.uint64),
                )
            )
            == expected
        )


@pytest.mark.parametrize("percent", [0, 1, 10, 30])
@pytest.mark.parametrize(
    "alphabet", ["ab", "abcdefgh", "".join(map(chr, range(0x4E00, 0x5200)))], ids=len
)
def test_search_returns_exactly_the_matches_within_distance_threshold(
    percent, alphabet
):
    rng = random.Random(percent)
    lengths = (4, 9, 11, 20, 63, 64, 65, 150, 210)
    items = [
        (item_id, "".join(rng.choices(alphabet, k=length)))
        for item_id, length in enumerate(lengths)
    ]
    texts = []
    for _, item in items * 3:
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice((0, 15)))) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(
                item, len(item) * percent // 100 + rng.choice((0, 0, 1, 3)), rng
            )
            + suffix
        )
    matches = PieceIndex(items, percent).search(
        pa.array([text.encode() for text in texts])
    )["leaks"]
    exact_distances = [
        [
            (item_id, brute_force.substring_distance(item, text))
            for item_id, item in items
        ]
        for text in texts
    ]
    assert list(map(sorted, matches)) == [
        [
            (item_id, d)
            for item_id, d in distances
            if 100 * d <= percent * len(items[item_id][1])
        ]
        for distances in exact_distances
    ]


def test_matches_are_found_once_regardless_of_block_case_and_whitespace(spark):
    first_item = random_prose(1, 40)
    second_item = random_prose(2, 40)
    long_item = random_prose(3, 2_000)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, long_item),
        (4, " \n"),
        (5, None),
        (6, ""),
    ]
    texts = [
        f"{random_prose(4, 30_000)} {first_item.upper()}",
        second_item.replace(" ", " \n") + first_item[:-3] + "qqq",
        apply_random_edits(long_item, 400, random.Random(0)),
        *(first_item[:120], first_item[120:], *EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, texts)
    benchmark_df = spark.createDataFrame(items, queries.SCHEMAS["benchmark"])
    matches_df = find_benchmark_matches(
        docs, benchmark_df, block_length=5_000
    ).selectExpr("document.doc_id", "item_id", "distance")
    distances = {
        (doc_id, item_id): distance
        for doc_id, item_id, distance in matches_df.collect()
    }
    assert 300 < distances.pop((2, 3)) <= 400 and distances == {
        (0, 1): 0,
        (1, None): 0,
        (1, 1): 3,
    }
    flags = collect_by_doc_id(
        flag_contaminated(docs, benchmark_df), "contaminated", "n_items", "min_distance"
    )
    assert flags[:2] == [(True, 1, 0), (True, 2, 0)] and set(flags[3:]) == {
        (False, 0, None)
    }
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(texts)


def test_drop_contaminated_keeps_clean_rows_with_same_doc_id(spark):
    benchmark_df = spark.createDataFrame(
        [(1, random_prose(1, 40))], queries.SCHEMAS["benchmark"]
    )
    docs = documents(
        spark,
        [random_prose(1, 40), "clean", random_prose(1, 40), "also clean"],
        ids=[1, 1, None, None],
    )
    assert sorted(
        row.text for row in drop_contaminated(docs, benchmark_df).collect()
    ) == ["also clean", "clean"]


def test_corpus_is_scanned_once_for_small_and_large_benchmarks(spark, monkeypatch):
    calls = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    for num_items in (200, 20_000):
        text_expr = "concat_ws(' ', transform(sequence(1, 4), n -> sha2(concat(id, ':', n), 256)))"
        benchmark_df = spark.range(num_items).selectExpr(
            "id AS item_id", f"{text_expr} AS text"
        )
        docs = benchmark_df.filter("item_id % 100 = 7").selectExpr(
            "item_id AS doc_id", "substr(text, 4) AS text"
        )
        actual = collect_by_doc_id(
            flag_contaminated(docs, benchmark_df), "n_items", "min_distance"
        )
        assert actual == [(1, 3)] * (num_items // 100)
    assert len(calls) == 2


def test_query_matches_brute_force_including_short_items(spark, tmp_path):
    rng = random.Random(2)
    items = [
        "What is 17 * 23?",
        "十七乘以二十三等于多少呢请写出过程",
        "2+2=?",
        *(random_prose(n, 8 + n) for n in range(9)),
    ]
    texts = [
        f"{random_prose(100 + n, 12)} {apply_random_edits(item, edit_level * (len(item) // 10 + 1) // 2, rng)} {random_prose(n + 200, 5)}"
        for n, item in enumerate(items)
        for edit_level in range(4)
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=list(enumerate(items))
    )
    expected = []
    for text in texts:
        item_distances = (
            (item, brute_force.substring_distance(item.lower(), normalize_text(text)))
            for item in items
        )
        match_distances = [
            distance for item, distance in item_distances if 10 * distance <= len(item)
        ]
        expected.append(
            (
                bool(match_distances),
                len(match_distances),
                min(match_distances, default=None),
            )
        )
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert (
        collect_by_doc_id(result_df, "contaminated", "n_items", "min_distance")
        == expected
    )
    assert (
        expected[0] == expected[4] == (True, 1, 0)
        and len({row[2] for row in expected}) > 5
    )


def test_query_flags_all_exact_matches(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    items = read_column(sample_dir, "benchmark", "item_id", "text")
    normalized_items = [normalize_text(item) for item in items.values()]
    exact_match_ids = {
        doc_id
        for doc_id, text in zip(texts, map(normalize_text, texts.values()))
        if any(item in text for item in normalized_items)
    }
    rows = queries.benchmark_contamination(spark, sample_dir).collect()
    assert (
        {row.doc_id for row in rows if row.min_distance == 0}
        == exact_match_ids
        != set()
    )
    assert len(rows) == len(texts) and sum(
        row.contaminated for row in rows
    ) < 1.2 * len(exact_match_ids)
