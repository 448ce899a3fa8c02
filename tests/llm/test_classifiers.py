"""Tests for the language ID and quality classifiers: gradients, inputs and held-out accuracy."""

import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
import xxhash

from stormlake.llm import quality_classifier, queries, recurrent
from stormlake.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from stormlake.llm.quality_classifier import (
    features,
    score_quality,
    train_quality_model,
)
from stormlake.llm.sampling import sample_by_hash, stratified_sample
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_prose,
    read_column,
    write_corpus,
)

TO_CYRILLIC = str.maketrans("abcdefghijklmnop", "абвгдежзиклмнопр")


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def reference_byte_probabilities(
    network: recurrent.NetworkWeights, window: bytes
) -> np.ndarray:
    """Compute per-byte class probabilities with a bidirectional GRU, one byte and direction at a time."""
    logits = np.tile(network.bias.astype(float), (len(window), 1))
    for direction, positions in enumerate(
        (range(len(window)), reversed(range(len(window))))
    ):
        state = np.zeros(network.inputs.shape[-1])
        for pos in positions:
            input_proj = network.inputs[:, 257 * direction + window[pos]]
            hidden_proj = [
                state @ network.recurrent[gate, direction] for gate in range(3)
            ]
            update_gate, reset_gate = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[pos] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def reference_features(text: str) -> Counter:
    """Count the hash buckets of words, word bigrams and character n-grams, using plain Python integers."""
    words = brute_force.WORD_PATTERN.findall(text)
    hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    buckets = Counter(value >> 46 for value in hashes)
    for first, second in zip(hashes, hashes[1:]):
        bigram_hash = (first * 0x94D049BB133111EB + second) % 2**64
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            bigram_hash = (bigram_hash ^ bigram_hash >> 31) * multiplier % 2**64
        buckets[0 if first == second else bigram_hash >> 46] += 1
    for padded in (f" {word} " for word in words):
        for ngram in (
            padded[i : i + size]
            for size in (2, 3, 4)
            for i in range(len(padded) - size + 1)
        ):
            buckets[
                reduce(
                    lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0
                )
                >> 14
            ] += 1
    return buckets


def test_backpropagation_through_time_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = recurrent.NetworkWeights(
        *(weights.astype(float) for weights in recurrent.init_network(3, 2, rng))
    )
    windows = np.array([[1, 2, 1, 3], [2, 1, recurrent.PADDING, recurrent.PADDING]])
    labels = np.array([0, 1])
    _, gradients = recurrent.loss_and_gradients(network, windows, labels)
    for weights, gradient in zip(network, gradients):
        direction = rng.normal(size=weights.shape)
        losses = []
        for delta in (1e-6, -2e-6):
            weights += delta * direction
            losses.append(recurrent.loss_and_gradients(network, windows, labels)[0])
        weights += 1e-6 * direction
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = recurrent.init_network(4, 3, np.random.default_rng(0))

    def predict_middle(*window: int) -> np.ndarray:
        return recurrent.predict_byte_probabilities(network, np.array([window]))[
            :, 1, 0
        ]

    assert np.allclose(
        predict_middle(1, 2, 3), predict_middle(1, 2, 3, recurrent.PADDING), atol=1e-6
    )
    assert not np.allclose(
        predict_middle(1, 2, 3), predict_middle(9, 2, 3)
    ) and not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))


def test_language_id_matches_reference_and_breaks_ties_by_first_language(spark):
    languages = ["de", "en", "fr"]
    network = recurrent.init_network(5, 3, np.random.default_rng(3))
    texts = [
        "a",
        "x" * 128,
        random_prose(1, 80),
        random_prose(2, 50).translate(TO_CYRILLIC),
        EDGE_CASE_TEXTS[8],
    ]
    expected = []
    for data in map(str.encode, texts):
        windows = (data[i : i + 128] for i in range(0, len(data), 128))
        pooled = np.concatenate(
            [reference_byte_probabilities(network, window) for window in windows]
        ).mean(axis=0)
        expected.append(
            (languages[pooled.argmax()], pytest.approx(pooled.max(), abs=1e-5))
        )
    docs = documents(spark, texts)
    tied_network = network._replace(outputs=0 * network.outputs)
    assert (
        collect_by_doc_id(
            identify_languages(docs, LanguageModel(languages, network)),
            "lang_pred",
            "score",
        )
        == expected
    )
    assert set(
        collect_by_doc_id(
            identify_languages(docs, LanguageModel(languages, tied_network)),
            "lang_pred",
        )
    ) == {"de"}


def test_language_id_uses_full_text(spark):
    rows = [
        (
            n,
            random_prose(n, 60).translate(TO_CYRILLIC if n % 2 else {}),
            "ru" if n % 2 else "la",
        )
        for n in range(20)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (20, "42", "digits"), (21, "x", None)],
        "doc_id int, text string, lang string",
    )
    model = train_language_model(labelled_df, steps=40)
    assert model.languages == ["la", "ru"]

    latin = random_prose(50, 3_000)
    russian = random_prose(51, 4_000).translate(TO_CYRILLIC)
    result_df = identify_languages(
        documents(spark, [latin, f"{latin} {russian}", None, "", "12 + 3!"]), model
    )
    monolingual, mixed, *undetermined = collect_by_doc_id(
        result_df, "lang_pred", "score", "lang_bytes"
    )
    assert (
        monolingual[0] == "la"
        and monolingual[1] > 0.9
        and mixed[0] == "ru"
        and 0.5 < mixed[1] < 0.8
    )
    assert dict(mixed[2]) == pytest.approx(
        {"la": len(latin), "ru": len(russian.encode())}, rel=0.02
    )
    assert undetermined == [("und", 0.0, [])] * 3


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = read_column(sample_dir, "documents", "doc_id", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: hash_bucket(doc_id, 4) == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = read_column(sample_dir, "labels", "doc_id", "quality")
    rows = queries.document_quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (hash_bucket(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 0] == 0
        and confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (n, random_prose(n, 30), "xx" if hash_bucket(n, 4) == 2 else None, None, None)
        for n in range(30)
    ]
    labels = [(n, 0, 0) for n in range(30) if hash_bucket(n, 5) == 0]
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert set(
        collect_by_doc_id(queries.document_languages(spark, corpus_dir), "lang_pred")
    ) == {"und"}
    assert set(
        collect_by_doc_id(queries.document_quality_scores(spark, corpus_dir), "score")
    ) == {0.5}


def test_features_are_words_bigrams_and_within_word_char_ngrams():
    def count_features(*texts: str) -> list[Counter]:
        batches = list(features(pa.array([text.encode() for text in texts])))
        return [
            Counter(
                b for buckets, doc_indices in batches for b in buckets[doc_indices == i]
            )
            for i in range(len(texts))
        ]

    one_word, empty, two_words, swapped = count_features("é", "", "é abc", "abc\né")
    assert (one_word.total(), empty.total(), two_words.total()) == (
        1 + 2 + 1,
        0,
        4 + (1 + 4 + 3 + 2) + 1,
    )
    assert (
        one_word <= two_words
        and (two_words - swapped).total() == 1
        and count_features("é abc") == [two_words]
    )


def test_quality_score_is_softmax_of_mean_embedding_regardless_of_partitioning(spark):
    texts = [
        (
            random_prose(n, 40)
            if n % 2
            else random_prose(n, 40).upper().replace(" ", "!! ")
        )
        for n in range(24)
    ]
    labelled_df = documents(spark, texts).selectExpr("*", "doc_id % 2 AS label")
    model = train_quality_model(labelled_df, updates=500)
    assert np.array_equal(
        train_quality_model(labelled_df.repartition(5), updates=500).embeddings,
        model.embeddings,
    )

    texts = ["Odd!! mix mix", *texts[:2], *EDGE_CASE_TEXTS]
    expected = []
    for text in texts:
        buckets = list(reference_features(text or "").elements())
        mean_embedding = model.embeddings[buckets].sum(axis=0) / max(len(buckets), 1)
        exp_logits = np.exp(model.outputs @ mean_embedding + model.bias)
        expected.append(exp_logits[1] / exp_logits.sum())
    scores = collect_by_doc_id(score_quality(documents(spark, texts), model), "score")
    assert scores == pytest.approx(expected, rel=1e-3)


def test_training_limits_example_count_without_truncating_texts(spark, monkeypatch):
    bags = []
    monkeypatch.setattr(
        quality_classifier,
        "_descend",
        lambda training_bags, *_: bags.extend(training_bags),
    )
    texts = [random_prose(n, 12_000) for n in range(7)]
    train_quality_model(
        documents(spark, texts).selectExpr("*", "1 AS label"), max_counts=1 << 18
    )
    full_text_features = [reference_features(text) for text in texts]
    assert all(
        dict(zip(buckets.tolist(), counts.tolist())) in full_text_features
        for buckets, counts in bags
    )
    assert (
        0 < len(bags) < len(texts)
        and sum(len(buckets) for buckets, _ in bags) <= 1 << 18
    )


def test_examples_are_collected_in_small_batches_preserving_order_and_duplicates(
    spark, monkeypatch
):
    texts = [random_prose(n, 400) for n in range(200)]
    unique_df = documents(spark, texts).selectExpr("*", "doc_id % 2 AS label")
    labelled_df = unique_df.union(unique_df.filter("doc_id < 20"))
    expected_rows = labelled_df.orderBy(F.xxhash64("doc_id", "text", "label")).collect()

    tables = []
    original_to_arrow = type(labelled_df).toArrow
    monkeypatch.setattr(
        type(labelled_df),
        "toArrow",
        lambda df: tables.append(original_to_arrow(df)) or tables[-1],
    )
    monkeypatch.setattr(
        quality_classifier, "_descend", lambda bags, labels, *_: (bags, labels)
    )
    bags, labels = train_quality_model(labelled_df)
    assert labels == [row.label for row in expected_rows]
    assert [dict(zip(*map(list, bag))) for bag in bags] == [
        reference_features(row.text) for row in expected_rows
    ]
    batch_sizes = [batch.nbytes for table in tables for batch in table.to_batches()]
    assert max(batch_sizes) < 1 << 20 < sum(batch_sizes)


def test_sampling_bounds_size_and_preserves_rare_labels(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 50, 'rare', 'common') AS label"
    )
    assert sample_by_hash(df, 400).count() == pytest.approx(400, rel=0.2)
    sample_df = stratified_sample(df, 400, max_labels=2)
    assert dict(sample_df.groupBy("label").count().collect()) == pytest.approx(
        {"rare": 50, "common": 200}, rel=0.2
    )
    with pytest.raises(ValueError, match="different labels"):
        stratified_sample(df, 400, max_labels=1)
