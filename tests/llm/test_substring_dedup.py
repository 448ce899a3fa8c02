"""Tests for Burrows-Wheeler transform (BWT) merging and substring deduplication."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake.llm import burrows_wheeler, queries, substring_dedup
from stormlake.llm.minimizers import split_into_segments
from stormlake.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_by_doc_id,
    random_prose,
    read_column,
)

BYTE_STRING_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"abab", b"\x00", b"\xff", b"aaaaaaa"]), max_size=12
).map(b"".join)


def removed(docs, **options) -> list[tuple]:
    rows = collect_by_doc_id(
        remove_duplicate_substrings(docs, **options), "removed_spans", "kept_bytes"
    )
    return [
        ([tuple(span) for span in spans], bytes(kept_bytes))
        for spans, kept_bytes in rows
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(BYTE_STRING_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=4
    ),
    st.integers(1, 40),
)
def test_bwt_merge_sorts_all_suffixes_and_computes_lcp_array(shards, depth):
    symbols = [burrows_wheeler.encode_symbols(strings) for strings in shards]
    merged = burrows_wheeler.merge(
        [burrows_wheeler.compute_bwt(shard, depth) for shard in symbols], depth
    )
    suffixes = [
        string[offset:][:depth]
        for strings in shards
        for string in strings
        for offset in range(len(string) + 1)
    ]
    merged_suffixes = [suffixes[position] for position in merged.positions]
    assert sorted(merged.positions) == list(
        range(len(suffixes))
    ) and merged_suffixes == sorted(suffixes)
    assert merged.common.tolist() == [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(merged_suffixes, merged_suffixes[1:])
        ),
    ]
    assert np.array_equal(
        merged.preceding, np.concatenate(symbols)[merged.positions - 1]
    )


@pytest.mark.parametrize(("window", "anchor"), [(1, 1), (12, 5), (12, 12), (200, 100)])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, anchor
):
    rng = random.Random(0)
    long_text = bytes(rng.choices(b"ab", k=70_000))
    texts = [
        b"",
        b"short",
        long_text,
        b"x" * 3_000,
        b"abc" * 700,
        long_text[65_000:66_500],
        b"",
    ]
    anchor_by_window = {}
    for text, segments in zip(
        texts, split_into_segments(pa.array(texts), window, anchor).to_pylist()
    ):
        offset_ranges = [
            range(segment["start"], segment["start"] + segment["windows"])
            for segment in segments
        ]
        assert [offset for offsets in offset_ranges for offset in offsets] == list(
            range(len(text) - window + 1)
        )
        for segment, offsets in zip(segments, offset_ranges):
            windows = {text[offset : offset + window] for offset in offsets}
            assert segment["periodic"] or len(windows) == len(offsets)
            assert all(
                anchor_by_window.setdefault(substring, segment["anchor"])
                == segment["anchor"]
                for substring in windows
            )


def test_removes_duplicates_at_min_length_within_and_across_documents(spark):
    at_min_length, first, second = (random_prose(seed, 99)[:200] for seed in (1, 3, 4))
    too_short = random_prose(2, 99)[:199]
    texts = [
        *(
            f"<{at_min_length}>",
            f"[{at_min_length}]",
            f"<{too_short}>",
            f"[{too_short}]",
        ),
        *(
            "z" * 200,
            "y" * 201,
            "é€" * 3_000,
            f"{random_prose(5, 60)}#{random_prose(5, 60)}",
        ),
        *(first + second, f"{first}!", f"!{second}"),
        *(
            random_prose(6, 99)[:120],
            random_prose(6, 99)[120:240],
            random_prose(6, 99)[:240],
        ),
        *(
            random_prose(7, 30_000),
            replace_random_words(random_prose(7, 30_000), 0, 300),
        ),
        *EDGE_CASE_TEXTS,
    ]
    actual = removed(documents(spark, texts))
    assert actual == brute_force.strip_repeated_substrings(texts, 200)
    assert (
        actual[0] == ([(1, 201)], b"<>")
        and actual[2][0] == []
        and actual[8] == ([(0, 400)], b"")
    )
    assert actual[4][0] == [] and actual[5][0] == [(0, 201)]


@pytest.mark.parametrize(("shards", "max_anchor_bytes"), [(1, 1 << 20), (5, 300)])
def test_result_is_independent_of_sharding_and_anchor_splitting(
    spark, shards, max_anchor_bytes
):
    rng = random.Random(1)
    shared_passage = random_prose(0, 5)
    texts = [
        "".join(rng.choices("ab", k=60))
        + shared_passage
        + "".join(rng.choices("ab", k=60))
        for _ in range(120)
    ]
    texts += [texts[0]] * 60
    docs = documents(spark, texts).repartition(4)
    actual = removed(
        docs, min_bytes=32, shards=shards, max_anchor_bytes=max_anchor_bytes
    )
    assert actual == brute_force.strip_repeated_substrings(texts, 32)


def test_detects_duplicates_by_text_not_by_doc_id(spark):
    texts = [
        random_prose(1, 60),
        random_prose(1, 60),
        random_prose(2, 60),
        random_prose(3, 60),
        random_prose(4, 60),
        random_prose(5, 60),
    ]
    result = remove_duplicate_substrings(
        documents(spark, texts, ids=[1, 1, 1, 2, None, None])
    )
    assert sorted(row.clean_text for row in result.collect()) == sorted(
        ["", "", *texts[2:]]
    )


def test_removes_nothing_when_merge_finds_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_merge_shards", lambda *args: iter(()))
    texts = [random_prose(1, 200)] * 5 + [
        f"{random_prose(2, 50)} {random_prose(1, 200)}",
        "z" * 900,
    ]
    assert removed(documents(spark, texts)) == [([], text.encode()) for text in texts]


def test_repeated_passages_query_matches_brute_force(spark):
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = [
        text
        for _, text in sorted(
            read_column(corpus_dir, "documents", "doc_id", "text").items()
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force.strip_repeated_substrings(texts, 200)
        )
    ]
    result = queries.repeated_passages(spark, corpus_dir)
    assert (
        collect_by_doc_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
