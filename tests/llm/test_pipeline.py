"""End-to-end pipeline tests on a synthetic corpus with one case targeting each stage."""

from tokenizers import Tokenizer

import corpus_pipeline
from stormlake.sources import storage
from tests.llm.corpus import (
    TOKENIZER_PATH,
    replace_random_words,
    make_edge_case_documents,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    footer = "Follow our footer."
    question = random_prose(900, 30)
    clean_texts = {n: random_prose(n, 150) for n in range(40)}
    dirty_texts = {
        **{n: random_prose(n, 150).upper().replace(" ", "!! ") for n in range(40, 60)},
        60: footer,
        61: clean_texts[0],
        62: replace_random_words(clean_texts[1], 0, 1),
        63: f"{random_prose(63, 150)} {replace_random_words(question, 0, 1)}",
        **dict.fromkeys(range(64, 94), clean_texts[3]),
    }
    texts = {
        n: f"{text}\n{footer}" if n % 3 else text for n, text in clean_texts.items()
    } | dirty_texts
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "xx", "site", len(text)) for n, text in texts.items()],
        labels=[(n, int(n < 40), 0) for n in range(55)],
        benchmark=[(0, question)],
    )
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    assert {row.doc_id: row.token_ids for row in rows} == {
        n: tokenizer.encode(text).ids for n, text in clean_texts.items()
    }
    assert len(rows) == len(clean_texts) and all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in rows
    )


def test_keeps_one_intact_copy_of_articles_differing_only_in_view_count(
    spark, tmp_path
):
    article = "\n".join(random_prose(500 + n, 20) for n in range(10))
    bodies = [random_prose(n, 60) for n in range(20)] + [
        f"{article}\nViewed {n} times." for n in range(3)
    ]
    rows = [
        (n, f"{body}\nFollow our footer.", "xx", "site", 0)
        for n, body in enumerate(bodies)
    ]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    decoded = {row.doc_id: tokenizer.decode(row.token_ids) for row in result.collect()}
    assert decoded == dict(enumerate(bodies[:21]))


def test_stages_handle_edge_case_rows_and_preserve_document_schema(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    docs = make_edge_case_documents(spark).coalesce(2)
    schema, counts = docs.dtypes, [docs.count()]
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert docs.dtypes == schema
        stage(spark, with_conflicting_columns(docs), corpus_dir).write.parquet(
            f"{tmp_path}/{n}"
        )
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        counts.append(docs.count())
    assert [counts[0] - count for count in counts] == [0, 0, 0, 1, 1, 1]


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    scratch_root = storage.create_scratch_dir(spark, "test").rpartition("/")[0]
    paths_before = storage.glob_relative_paths(spark, scratch_root, "*/steps-*")
    assert not corpus_pipeline.run(spark, write_corpus(tmp_path)).collect()
    assert storage.glob_relative_paths(spark, scratch_root, "*/steps-*") == paths_before
