"""Tests for token counts, the tokenization automaton and decoding, using ``tokenizers`` as the reference."""

import hashlib
import json
import sys
import tracemalloc
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stormlake.llm import queries, tokenization
from stormlake.llm.token_automaton import NOT_FOUND, START_STATE, TokenAutomaton
from stormlake.llm.token_counts import MergeCounter, count_tokens
from stormlake.llm.vocabulary import Vocabulary, CachingPreTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    documents,
    collect_by_doc_id,
    read_column,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = Vocabulary.load(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "'s",
    "0",
    "00",
    "=",
    "-",
    ".",
    "é",
    "中",
    "<|endoftext|>",
    "\x1f",
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def naive_bpe_merge(word: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.fixture(scope="module")
def reader():
    special_tokens = {
        name: [token] for name, token in VOCABULARY.special_tokens.items()
    }
    return CachingPreTokenizer(TokenAutomaton(VOCABULARY).encode, special_tokens)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=9))
def test_automaton_matches_naive_bpe_on_small_vocabularies(index_pairs):
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    mergeable_ids = [ord("a"), ord("b")]
    for index_pair in index_pairs:
        left, right = (mergeable_ids[n % len(mergeable_ids)] for n in index_pair)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            mergeable_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
    vocabulary = Vocabulary(tokens, list(range(256)), merges, {})
    automaton = TokenAutomaton(vocabulary)
    counter = MergeCounter(vocabulary)
    for word in map(bytes, product(b"ab", repeat=7)):
        assert automaton.encode(word) == naive_bpe_merge(word, merges)
        assert counter.count(word) == len(automaton.encode(word))
    for first, second in product(mergeable_ids, repeat=2):
        accepted = (
            state := automaton.step(START_STATE, first)
        ) != NOT_FOUND and automaton.step(state, second) != NOT_FOUND
        assert accepted == (
            naive_bpe_merge(tokens[first] + tokens[second], merges) == [first, second]
        )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=30).map(
        "".join
    )
)
def test_encoding_matches_reference_tokenizer(reader, text):
    assert [
        token for word in reader.read(text.encode()) for token in word
    ] == reference_token_ids(text)


@pytest.mark.parametrize(
    "assigned",
    [
        range(0x3000),
        [
            *range(0xD800),
            *range(0xE000, 0x34000),
            *range(0xE0000, 0xE0200),
            sys.maxunicode,
        ],
    ],
)
def test_character_classes_match_reference_tokenizer(assigned):
    pre_tokenizer = CachingPreTokenizer(bytes, {})
    text = "".join(f"a{chr(code_point)}1{chr(code_point)}" for code_point in assigned)
    expected = [
        len(word)
        for word, _ in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [len(word) for word in pre_tokenizer.read(text.encode())] == expected


def test_round_trips_edge_case_texts_and_long_words(spark):
    texts = [*EDGE_CASE_TEXTS, "a" * 60_001, "ab" * 20_000, "=" * 30_000, " " * 9_000]
    docs = tokenization.encode(
        count_tokens(documents(spark, texts), VOCABULARY), VOCABULARY
    )
    actual = collect_by_doc_id(
        tokenization.decode(docs, VOCABULARY),
        "n_bytes",
        "n_tokens",
        "token_ids",
        "decoded_text",
    )
    assert actual == [
        (
            len((t or "").encode()),
            len(reference_token_ids(t)),
            reference_token_ids(t),
            t or "",
        )
        for t in texts
    ]


def test_decode_handles_null_and_invalid_ids_and_partial_characters(spark):
    partial_char_ids = reference_token_ids("😀")[:1]
    rows = list(enumerate([None, [], [None, 64, -1, 10**6, 50_256], partial_char_ids]))
    decoded_df = tokenization.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), VOCABULARY
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == [
        "",
        "",
        "a<|endoftext|>",
        REFERENCE_TOKENIZER.decode(partial_char_ids),
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(Path(TOKENIZER_PATH).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary.load(str(tmp_path / "other.json"))


def test_token_queries_match_reference_tokenizer(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [
        text
        for _, text in sorted(
            read_column(sample_dir, "documents", "doc_id", "text").items()
        )
    ]
    expected_ids = [reference_token_ids(text) for text in texts]
    counts = collect_by_doc_id(
        queries.document_token_counts(spark, sample_dir),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert counts == [
        (len(text.encode()), len(ids), len(ids) > 512)
        for text, ids in zip(texts, expected_ids)
    ]
    round_trips = collect_by_doc_id(
        queries.token_round_trips(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert round_trips == [
        (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(REFERENCE_TOKENIZER.decode(ids, False)),
        )
        for ids in expected_ids
    ]


def test_encode_setup_has_low_peak_driver_memory(spark):
    docs = documents(spark, ["a few words"])
    tracemalloc.start()
    try:
        encoded_df = tokenization.encode(docs, VOCABULARY)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 << 20 and collect_by_doc_id(encoded_df, "token_ids") == [
        REFERENCE_TOKENIZER.encode("a few words").ids
    ]
