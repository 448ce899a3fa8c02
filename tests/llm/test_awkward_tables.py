"""Tests for each operator on edge-case rows, conflicting column names and empty input."""

from collections import Counter

import pytest

from stormlake.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    quality_rules,
    secret_scan,
    tokenization,
)
from stormlake.llm.language_id import identify_languages, train_language_model
from stormlake.llm.quality_classifier import score_quality, train_quality_model
from stormlake.llm.queries import SCHEMAS, load_default_vocabulary
from stormlake.llm.secret_samples import build_labelled_samples
from stormlake.llm.substring_dedup import remove_duplicate_substrings
from stormlake.llm.token_counts import count_tokens
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    get_physical_plan,
    random_prose,
    with_conflicting_columns,
)


def benchmark(docs):
    return docs.sparkSession.createDataFrame(
        [(1, random_prose(99, 30)), (None, None)], SCHEMAS["benchmark"]
    )


def languages(docs):
    labelled_df = docs.selectExpr(
        "doc_id", "text", "if(doc_id % 2 = 0, 'even', lang) AS lang"
    )
    return identify_languages(docs, train_language_model(labelled_df, steps=3))


def quality(docs):
    labelled_df = docs.selectExpr("doc_id", "text", "doc_id % 3 AS label")
    return score_quality(docs, train_quality_model(labelled_df, updates=50))


def secrets(docs):
    return secret_scan.scan_secrets(
        docs, secret_scan.train_secret_model(build_labelled_samples(docs))
    )


# Operators that preserve the input rows and columns, each with the conflicting columns it overwrites.
ANNOTATORS = {
    "languages": (languages, {"score", "lang_pred"}),
    "quality": (quality, {"score"}),
    "rules": (
        lambda docs: quality_rules.clean_lines(
            quality_rules.with_text_statistics(docs)
        ),
        {"clean_text", "n_words"},
    ),
    "boilerplate": (line_dedup.remove_boilerplate, {"clean_text"}),
    "repeats": (remove_duplicate_substrings, {"clean_text", "kept_bytes"}),
    "counts": (
        lambda docs: count_tokens(docs, load_default_vocabulary()),
        {"n_tokens"},
    ),
    "secrets": (secrets, {"secrets"}),
    "tokens": (
        lambda docs: tokenization.encode(
            docs, load_default_vocabulary(), also_decode=True
        ),
        {"token_ids"},
    ),
    "no leaks": (
        lambda docs: decontamination.drop_contaminated(docs, benchmark(docs)),
        set(),
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(make_edge_case_documents(spark)).coalesce(2)


@pytest.mark.parametrize("name", ANNOTATORS)
def test_preserves_input_rows_and_columns(docs, name):
    operator, overwritten_cols = ANNOTATORS[name]
    result_df = operator(docs)
    rows = [row.asDict() for row in result_df.collect()]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        map(tuple, docs["doc_id", "text"].collect())
    )
    assert {
        column
        for column in (*CONFLICTING_COLUMNS, "a.b")
        for row in rows
        if row[column] != "mine"
    } == overwritten_cols

    empty_df = operator(docs.limit(0))
    assert empty_df.dtypes == result_df.dtypes and not empty_df.collect()


def test_near_dedup_handles_edge_case_rows(docs):
    clusters_df = near_dedup.cluster_near_duplicates(docs)
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert count_total_and_kept(clusters_df) == (docs.count(), docs.count())
    assert deduped_df.columns == docs.columns and deduped_df.count() == docs.count() - 1
    assert not near_dedup.drop_near_duplicates(docs.limit(0)).collect()
    empty_df = near_dedup.cluster_near_duplicates(docs.limit(0))
    assert empty_df.dtypes == clusters_df.dtypes and not empty_df.collect()


def test_flag_contaminated_handles_edge_case_rows(docs):
    docs = docs.selectExpr(
        "*", "'mine' AS n_items", "'mine' AS contaminated", "'mine' AS leaks"
    )
    benchmark_df = benchmark(docs).union(
        docs.filter("doc_id = 100").limit(1).select("doc_id", "text")
    )
    flagged_df, empty_df = (
        decontamination.flag_contaminated(df, benchmark_df)
        for df in (docs, docs.limit(0))
    )
    assert tuple(
        flagged_df.selectExpr("count(*)", "count_if(contaminated)").first()
    ) == (docs.count(), 2)
    assert empty_df.dtypes == flagged_df.dtypes and not empty_df.collect()


@pytest.mark.parametrize("name", ["rules", "boilerplate", "secrets"])
def test_sql_operators_use_no_python_udfs_or_rdds(spark, sample_dir, name):
    plan = get_physical_plan(
        ANNOTATORS[name][0](spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Arrow" not in plan and "RDD" not in plan


def count_total_and_kept(clusters_df) -> tuple[int, int]:
    return tuple(clusters_df.selectExpr("count(*)", "count_if(kept)").first())
