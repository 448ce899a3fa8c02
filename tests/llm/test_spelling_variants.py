"""Tests for the letter-frequency trie and spelling variant detection. All misspellings are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake.llm import frequency_trie, spelling_variants
from stormlake.llm.frequency_trie import (
    FrequencyTrie,
    EncodedWords,
    find_one_edit_pairs,
)
from stormlake.llm.spelling_variants import group_variants, extract_words
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

CHAR_GROUPS = ["a", "bé", "c😀"]
WORD_LISTS = st.lists(
    st.text("".join(CHAR_GROUPS), min_size=1, max_size=5),
    min_size=1,
    max_size=60,
    unique=True,
)


def variants(spark, counts: dict[str, int], **options) -> list[tuple]:
    counts_df = spark.createDataFrame(
        list(counts.items()), "word string, n int"
    ).coalesce(2)
    occurrences_df = counts_df.selectExpr("word", "explode(sequence(1, n)) AS n")
    return sorted(map(tuple, group_variants(occurrences_df, **options).collect()))


@settings(max_examples=200, deadline=None)
@given(WORD_LISTS)
def test_trie_search_returns_exactly_the_leaves_within_edit_budget(words):
    counts = EncodedWords(words).counts(CHAR_GROUPS)
    word_ids = np.arange(len(words))
    trie = FrequencyTrie(counts, np.zeros_like(word_ids), word_ids)
    actual = [
        pair
        for query_ids, leaves, _ in trie.search()
        for pair in zip(query_ids, leaves)
    ]
    expected = {
        (a, trie.leaves[b])
        for a in word_ids
        for b in word_ids
        if [delta for delta in counts[:, a] - counts[:, b] if delta]
        in ([], [1], [1, -1])
    }
    assert sorted(actual) == sorted(expected)


@settings(max_examples=200, deadline=None)
@given(WORD_LISTS, st.sampled_from([4, 1 << 15]))
def test_one_edit_pairs_match_brute_force(words, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frequency_trie, "_AT_ONCE", batch_size)
        batches = find_one_edit_pairs(
            EncodedWords(words),
            np.zeros(len(words), int),
            np.ones(len(words), bool),
            CHAR_GROUPS,
        )
        actual = {
            frozenset((words[a], words[b])) for batch in batches for a, b in zip(*batch)
        }
    assert actual == {
        frozenset((a, b))
        for a in words
        for b in words
        if brute_force.one_edit_apart(a, b)
    }


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(spark, ["ÉCOLE l'École×2 naïveĀb x_y", None, "", "123"])
    assert [
        row.word for row in extract_words(docs).collect()
    ] == "École l École× naïve b x y".split()
    assert [row.word for row in extract_words(docs, min_length=6).collect()] == [
        "École×"
    ]


def test_enforces_min_ratio_breaks_ties_by_code_point_and_resolves_chains_to_root(
    spark,
):
    chain = {
        "colour": 3_125,
        "colours": 625,
        "colourz": 125,
        "kolourz": 25,
        "kolourzz": 5,
    }
    tie = {"tiered": 5, "tiéred": 25, "tiezed": 25}
    others = {"almost": 5, "almosts": 24, "lamost": 500, "color": 9_000, "colouur": 4}
    actual = variants(spark, chain | tie | others)
    assert actual == brute_force.spelling_variants(
        chain | tie | {"almost": 5, "almosts": 24, "lamost": 500}
    )
    assert ("kolourzz", "kolourz", "colour", 5, 1, 25) in actual
    assert ("tiered", "tiezed", "tiezed", 5, 2, 25) in actual
    assert ("almost", None, "almost", 5, 1, None) in actual


def test_splits_oversized_subtrees_and_anagram_leaves_without_losing_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    max_group_sizes = []
    original_map_groups = spelling_variants.map_groups

    def spy_map_groups(df, key, *args):
        max_group_sizes.append(df.groupBy(key).count().agg({"count": "max"}).first()[0])
        return original_map_groups(df, key, *args)

    anagrams = ["aaaaa" + "".join(letters) for letters in permutations("bcde😀")]
    words = anagrams + [
        word[:i] + word[i + 1 :] for word in anagrams[::7] for i in (0, 5, 9)
    ]
    words += [word.replace("c", "a") for word in anagrams[::3]]
    words += ["".join(rng.choices("ab'\\", k=rng.randint(1, 5))) for _ in range(300)]
    counts = {word: rng.choice((1, 1, 2, 5, 25)) for word in words}
    monkeypatch.setattr(spelling_variants, "map_groups", spy_map_groups)
    actual = variants(
        spark, counts, min_length=1, min_count=1, letter_groups=3, task_words=40
    )
    assert actual == brute_force.spelling_variants(counts) and max_group_sizes[0] <= 40


@pytest.mark.parametrize("tasks", [30, 100_000])
def test_subtree_count_scales_with_task_count_without_changing_result(
    spark, monkeypatch, tasks
):
    rng = random.Random(1)
    subtree_counts = []
    original_map_groups = spelling_variants.map_groups

    def spy_map_groups(df, key, *args):
        subtree_counts.append(df.select(key).distinct().count())
        return original_map_groups(df, key, *args)

    words = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(150)]
    counts = dict.fromkeys(words, 5) | {
        word[:4] + rng.choice(("", "q")) + word[5:]: 1 for word in words
    }
    monkeypatch.setattr(spelling_variants, "map_groups", spy_map_groups)
    monkeypatch.setattr(spelling_variants, "task_count", lambda df: tasks)
    assert variants(spark, counts, min_count=1) == brute_force.spelling_variants(counts)
    assert subtree_counts[0] >= min(tasks, 0.9 * len(counts))


def test_handles_edge_case_rows_long_words_and_empty_input(spark):
    long_word = "ab" * 20_000
    docs = (
        make_edge_case_documents(spark)
        .filter("n_chars IS NULL OR n_chars < 1000")
        .coalesce(2)
    )
    docs = with_conflicting_columns(
        docs.union(documents(spark, [f"{long_word} " * 10 + f"{long_word[1:]} " * 2]))
    )
    words_df = extract_words(docs).union(
        spark.createDataFrame([(1, None), (1, "")] * 2, "doc_id int, word string")
    )
    counts = {
        word: n
        for word, n in Counter(row.word for row in words_df.collect()).items()
        if word and n >= 2
    }
    variants_df = group_variants(
        words_df.selectExpr("*", "'mine' AS n", "'mine' AS form"),
        min_length=0,
        min_count=2,
    )
    expected = brute_force.spelling_variants(counts)
    assert (
        sorted(map(tuple, variants_df.collect())) == expected
        and (long_word[1:], long_word, long_word, 2, 1, 10) in expected
    )
    empty_df = group_variants(extract_words(docs.limit(0)))
    assert empty_df.dtypes == variants_df.dtypes and not empty_df.collect()


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="twice as common"):
        group_variants(extract_words(documents(spark, ["a"])), min_ratio=1)
