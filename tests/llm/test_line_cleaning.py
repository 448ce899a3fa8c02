"""Tests for line-level quality rules, text statistics, and per-host boilerplate removal."""

import random

import pytest

from stormlake.llm import queries
from stormlake.llm.line_dedup import URL_HOST_SQL, remove_boilerplate
from stormlake.llm.quality_rules import LineRules, clean_lines, with_text_statistics
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_prose,
    read_column,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
EXPECTED_RULE_BY_LINE = {
    "A whole sentence.": None,
    "Ends with a quote.” ": None,
    "One sentence. And the start of another": None,
    "It costs $5 & up, as follows:": None,
    " \t": None,
    "no closing mark": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
    "Home | News | Sport | Contact.": "navigation",
    "Read more.": "navigation",
    f"Read more of it, she said. {random_prose(0, 9)}": None,
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    f"{random_prose(1, 60)} It was licensed under protest.": None,
    "© 2024 Acme Inc.": "boilerplate",
    "We use cookies.": "boilerplate",
    "Alle Rechte vorbehalten.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "Consulta nuestra política de privacidad.": "boilerplate",
    "Copyright lasts 70 years.": None,
    "Nächste Seite.": "navigation",
    "See https://site.example/a/long/address.": "navigation",
    f"{random_prose(2, 12)} See www.site.example.": None,
    "12.08.2023 14:05 1234 5678.": "shape",
    "THE BEST OFFER OF ÉVERY YEAR.": "shape",
    "OK.": None,
}


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "<é> ", "\t", "ab"], k=n))
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        random_prose(0, 150_000),
        "x y " * 40_000,
    ]
    actual = collect_by_doc_id(
        with_text_statistics(documents(spark, texts)), *STATISTIC_COLUMNS
    )
    assert actual == [brute_force.text_statistics(text) for text in texts]


def test_line_is_counted_under_first_violated_rule(spark):
    rules = ("boilerplate", "navigation", "punctuation", "shape")
    assert {
        line: brute_force.first_violated_rule(line, LineRules())
        for line in EXPECTED_RULE_BY_LINE
    } == EXPECTED_RULE_BY_LINE
    actual = collect_by_doc_id(
        clean_lines(documents(spark, list(EXPECTED_RULE_BY_LINE))),
        "clean_text",
        *(f"n_{rule}_lines" for rule in rules),
    )
    assert actual == [
        ("" if violated else line, *(int(violated == rule) for rule in rules))
        for line, violated in EXPECTED_RULE_BY_LINE.items()
    ]


def test_document_fails_when_over_half_of_its_characters_are_removed(spark):
    texts = ["Good one.\n\nbad lines", "Good one.\nbad lines!!x", None, "", "\n"]
    actual = collect_by_doc_id(
        clean_lines(documents(spark, texts)), "clean_text", "lost_share", "passed"
    )
    assert actual[:2] == [
        ("Good one.\n", 0.5, True),
        ("Good one.", pytest.approx(12 / 21), False),
    ]
    assert actual[2:] == [("", 0.0, False), ("", 0.0, False), ("\n", 0.0, False)]


def test_phrases_are_matched_literally(spark):
    rules = LineRules(boilerplate_phrases=(r"it's a\b (c)",), navigation_phrases=())
    cleaned_df = clean_lines(
        documents(spark, [r"It's A\B (c).", "It's a c.", "Read more."]), rules
    )
    assert collect_by_doc_id(cleaned_df, "passed") == [False, True, True]


def test_quality_verdicts_match_statistics_and_labels(spark, sample_dir):
    texts, labels = (
        read_column(sample_dir, table, "doc_id", column)
        for table, column in (("documents", "text"), ("labels", "quality"))
    )
    for row in queries.quality_verdicts(spark, sample_dir).collect():
        assert tuple(
            row[name] for name in STATISTIC_COLUMNS
        ) == brute_force.text_statistics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        passes = brute_force.passes_line_rules(texts[row.doc_id], LineRules())
        assert row.kept == (passes and not row.base_failed)
        if row.base_failed or row.doc_id in labels:
            assert row.kept == (not row.base_failed and labels[row.doc_id] == 1)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_boilerplate_is_detected_per_host(spark, configure, broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    pages = [
        (
            "big",
            f"menu\n\nown {n}" + "\n at ten percent\r" * (n < 10) + "\nover" * (n < 11),
        )
        for n in range(99)
    ]
    pages += [
        ("big", None),
        *[("small", "at ten percent\nover")] * 3,
        *[("tiny", "twice\ntwice")] * 2,
    ]
    pages += [(None, "menu")] * 5 + [
        ("long", "\n".join(f"line {n}" for n in range(k, 30_000))) for k in (0, 5, 9)
    ]
    hosts, texts = zip(*pages)
    result = remove_boilerplate(
        documents(spark, texts, sources=hosts), max_ratio=0.1, min_pages=3
    )
    actual = collect_by_doc_id(result, "clean_text", "n_lines", "n_removed_lines")
    assert [text for text, *_ in actual] == brute_force.strip_boilerplate(pages, 0.1, 3)
    assert actual[0] == ("\nown 0\n at ten percent\r", 5, 2) and actual[99:101] == [
        (None, 0, 0),
        ("", 2, 2),
    ]


def test_duplicate_pages_count_once_when_count_copies_is_false(spark):
    texts = ["menu\narticle"] * 30 + ["menu\nsecond", "menu\nthird", None, None, ""]
    pages = documents(spark, texts, sources=["site"] * len(texts))
    cleaned_df = remove_boilerplate(pages, max_ratio=0.5, count_copies=False)
    assert collect_by_doc_id(cleaned_df, "clean_text") == ["article"] * 30 + [
        "second",
        "third",
        None,
        None,
        "",
    ]
    assert (
        collect_by_doc_id(remove_boilerplate(pages, max_ratio=0.5), "clean_text")[:30]
        == [""] * 30
    )


def test_host_can_be_parsed_from_url(spark):
    urls = [
        "https://Site.example/a",
        "http://site.example:80/b",
        "https://site.example/c",
        "not a url",
        None,
    ]
    pages = spark.createDataFrame(
        [(n, url, f"menu\n{n}") for n, url in enumerate(urls)],
        "doc_id int, url string, text string",
    )
    assert collect_by_doc_id(remove_boilerplate(pages, URL_HOST_SQL), "clean_text") == [
        "0",
        "1",
        "2",
        "menu\n3",
        "menu\n4",
    ]


def test_removes_footer_but_keeps_body_of_near_duplicates(spark):
    article = "\n".join(random_prose(n, 20) for n in range(10))
    footer = "Follow our footer."
    bodies = [random_prose(100 + n, 30) for n in range(200)] + [
        f"{article}\nViewed {n} times." for n in range(100)
    ]
    pages = documents(spark, [f"{body}\n{footer}" for body in bodies])
    assert (
        collect_by_doc_id(remove_boilerplate(pages, count_copies=False), "clean_text")
        == bodies
    )


def test_boilerplate_query_matches_brute_force_on_ratio_sensitive_hosts(
    spark, sample_dir
):
    hosts, texts = (
        read_column(sample_dir, "documents", "doc_id", column)
        for column in ("source", "text")
    )
    pages = [(hosts[n], texts[n]) for n in sorted(texts)]
    at_lower_ratio, expected, at_higher_ratio = (
        brute_force.strip_boilerplate(pages, ratio, 2, count_copies=False)
        for ratio in (0.03, 0.05, 0.07)
    )
    assert (
        collect_by_doc_id(queries.texts_without_boilerplate(spark, sample_dir), "text")
        == expected
    )
    assert at_lower_ratio != expected != at_higher_ratio
