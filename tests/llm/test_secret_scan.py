"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import base64
import hashlib
import math
import random
import re
from pathlib import Path

import pyspark
import pytest

from stormlake.llm import queries
from stormlake.llm.secret_samples import build_labelled_samples
from stormlake.llm.secret_scan import (
    ALPHABET,
    SECRET_PATTERNS,
    SecretPattern,
    scan_secrets,
    train_secret_model,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    read_column,
    write_corpus,
)

SAMPLES_SCHEMA = "sample string, is_random boolean"
IDENTIFIERS = [
    "getUserAccountName",
    "maximum_retry_count",
    "internationalization",
    "source/main/resources",
    "TEST_DATA_DIRECTORY",
    "CapturedException",
    "0000-1111-2222-3333",
    "reports/2023-08-28",
]


@pytest.fixture(scope="module")
def silent_model(spark):
    return train_secret_model(
        spark.createDataFrame(
            [("only one label", False), (None, True), ("x", None)], SAMPLES_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_secret_model(
        build_labelled_samples(queries.read_table(spark, sample_dir, "documents"))
    )


def test_pattern_matches_are_sorted_and_use_code_point_offsets(spark, silent_model):
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "AKIA",
        "ABCDEF12",
        "abcdef012345",
        "😀",
        "é",
        "\n",
        "K",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=token = abcdefg",
        f"é😀 secret='{'a' * 24}'",
        "password=hunter2 " * 20_000,
        "toKen=abcdefg",
    ]
    actual = collect_by_doc_id(
        scan_secrets(documents(spark, texts), silent_model), "secrets"
    )
    actual = [[(hit.start, hit.kind, hit.end) for hit in hits] for hits in actual]
    assert actual == [brute_force.find_pattern_secrets(text) for text in texts]
    assert actual[-4:-2] == [[], [(3, "assign", 35), (11, "hex", 35)]]


def test_assignment_span_and_digest_include_variable_name(spark, tmp_path):
    expected = {
        "é😀 Password = 'hunter2'": (1, 0, 0, "assign:3:22"),
        "token=short token=longer": (1, 0, 0, "assign:12:24"),
        f"api_key: AKIA{'Z' * 16}": (1, 1, 0, "assign:0:29,access:9:29"),
        f"token={'0' * 24}": (1, 0, 1, "assign:0:30,hex:6:30"),
        None: (0, 0, 0, ""),
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, None, 0) for n, text in enumerate(expected)],
    )
    rows = queries.document_secrets(spark, corpus_dir).orderBy("doc_id").collect()
    for row, (*counts, pattern_spans) in zip(rows, expected.values(), strict=True):
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == pattern_spans
        )


def test_reports_value_offset_and_breaks_ties_by_pattern_order(spark, silent_model):
    patterns = (*SECRET_PATTERNS, SecretPattern("a name", "secret"))
    scanned_df = scan_secrets(
        documents(spark, [f"é😀 secret='{'a' * 24}'"]), silent_model, patterns
    )
    (hits,) = collect_by_doc_id(scanned_df, "secrets")
    spans = [(hit.kind, hit.start, hit.value_start, hit.end) for hit in hits]
    assert spans == [("assign", 3, 11, 35), ("a name", 3, 3, 9), ("hex", 11, 11, 35)]


def test_score_is_mean_log_likelihood_ratio(spark):
    model = train_secret_model(
        spark.createDataFrame(
            [("ab", True), ("ab", True), ("aa", False)], SAMPLES_SCHEMA
        ),
        smoothing=1,
    )
    num_states = len(ALPHABET) + 1
    first_ratio = (3 / (2 + num_states)) / (2 / (1 + num_states))
    second_ratio = (3 / (2 + num_states)) / (1 / (1 + num_states))
    (score,) = spark.range(1).selectExpr(model.score("'ab'")).first()
    assert score == pytest.approx(math.log(first_ratio * second_ratio) / 2, abs=1e-4)


def test_detects_unseen_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        encode(rng.randbytes(30)).decode()
        for encode in (base64.b64encode, base64.b32encode)
        for _ in range(100)
    ]
    hits_per_doc = collect_by_doc_id(
        scan_secrets(
            documents(spark, [f"é {token}." for token in IDENTIFIERS + keys]), model
        ),
        "secrets",
    )
    assert not any(hits_per_doc[: len(IDENTIFIERS)])
    spans_per_key = [
        [hit[:3] for hit in hits] for hits in hits_per_doc[len(IDENTIFIERS) :]
    ]
    assert sum(
        spans == [(2, "random", 2 + len(key))]
        for spans, key in zip(spans_per_key, keys)
    ) >= 0.97 * len(keys)


def test_false_positive_rate_is_low_on_unseen_real_identifiers(spark, model):
    sources = (file.read_text() for file in Path(pyspark.__file__).parent.rglob("*.py"))
    names = sorted(
        {
            name
            for text in sources
            for name in re.findall(r"(?:def|class) (\w{16,})", text)
        }
    )
    hits_per_doc = collect_by_doc_id(
        scan_secrets(documents(spark, names), model), "secrets"
    )
    assert len(names) > 1_000 and sum(map(bool, hits_per_doc)) < 0.01 * len(names)


def test_secrets_query_matches_brute_force_and_does_not_flag_plain_words(
    spark, sample_dir, model
):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    for row in queries.document_secrets(spark, sample_dir).collect():
        expected = brute_force.find_pattern_secrets(texts[row.doc_id])
        pattern_spans = [f"{kind}:{start}:{end}" for start, kind, end in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{name}"] == sum(hit[1] == name for hit in expected)
            for name in ("assign", "access", "hex")
        )
        model_spans = [
            span.split(":")
            for span in row.spans.split(",")
            if span and span not in pattern_spans
        ]
        assert len(model_spans) == row.n_random and all(
            span in row.spans for span in pattern_spans
        )
        expected_model_spans = brute_force.find_random_tokens(
            texts[row.doc_id], ALPHABET, model.log_ratios, model.threshold
        )
        assert [
            (int(start), int(end)) for _, start, end in model_spans
        ] == expected_model_spans
        tokens = [
            texts[row.doc_id][int(start) : int(end)] for _, start, end in model_spans
        ]
        assert not any(re.fullmatch("[a-z]+|[0-9-]+", token) for token in tokens)
