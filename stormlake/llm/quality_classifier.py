"""A fastText-style quality classifier based on supervised subword embeddings.

A document's vector is the mean of the learned embeddings of its hashed words, word bigrams and character
n-grams, and a softmax layer turns that into class probabilities (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from stormlake.llm.columns import with_arrow_columns, chunk_slices, build_list_array
from stormlake.llm.sampling import sample_by_hash
from stormlake.llm.words import combine_hashes, split_words, hash_words
from stormlake.llm.workspace import open_workspace

BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 4

_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_SHUFFLE_ORDER_SQL = "xxhash64(doc_id, text, label)"

# The Spark driver copies each task result several times, so collect examples from many small tasks.
_COUNTS_PER_TASK = 1 << 16

# Each embedding gets only a tiny fraction of a document's gradient, whereas the output layer gets all of it.
_OUTPUT_LEARNING_RATE_SCALE = 0.005


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, plus the weights and bias of the softmax over labels 0 and 1."""

    embeddings: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def train_quality_model(
    labelled_df: DataFrame,
    max_documents: int = 4_000,
    max_counts: int = 4_000_000,
    dimensions: int = 8,
    updates: int = 16_000,
    learning_rate: float = 8.0,
) -> QualityModel:
    """Fit the model to ``doc_id, text, label`` by stochastic gradient descent, with a fixed seed.

    Rows whose label is not 0 or 1 are dropped; if none remain, the model scores all texts 0.5. Each example
    holds the per-bucket feature counts of a whole text. Examples are collected in hash order until there
    are ``max_documents`` of them or the next would take the total number of counts over ``max_counts``.
    """
    if max_counts < 1 << BUCKET_BITS:
        raise ValueError("max_counts must have room for a text that fills every bucket")
    sample_df = sample_by_hash(
        labelled_df.select("doc_id", "text", "label").filter("label IN (0, 1)"),
        max_documents,
    )
    features_df = with_arrow_columns(
        sample_df, "buckets array<int>, counts array<int>", _count_features
    )
    with open_workspace(labelled_df.sparkSession, "examples") as workspace:
        examples_df = workspace.store(
            features_df.selectExpr(
                "int(label)", "buckets", "counts", f"{_SHUFFLE_ORDER_SQL} AS rank"
            )
        )
        ranked_sizes = (
            examples_df.selectExpr("rank", "size(buckets)")
            .orderBy("rank")
            .limit(max_documents)
            .collect()
        )
        num_examples = int(
            (np.cumsum([size for _, size in ranked_sizes]) <= max_counts).sum()
        )
        bags, labels = _collect_examples(examples_df, ranked_sizes[:num_examples])
    return _descend(bags, labels, dimensions, updates, learning_rate)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given all features of the whole text.

    A null text is treated as empty, and a text without words is scored by the bias alone. No shuffle is
    needed. Averaging commutes with the linear output layer, so tasks need only one scalar per bucket.
    """
    margins = model.embeddings @ (model.outputs[1] - model.outputs[0])
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> dict:
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for buckets, text_idx in features(texts):
            sums += np.bincount(text_idx, margins.take(buckets), len(texts))
            counts += np.bincount(text_idx, minlength=len(texts))
        return {"score": 0.5 + 0.5 * np.tanh((sums / np.maximum(counts, 1) + bias) / 2)}

    return with_arrow_columns(docs, "score double", score_batch)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and text index of every feature, in bounded chunks.

    All bigrams that repeat the same word share one bucket, since averaging cannot otherwise capture repetition.
    """
    words, text_idx = split_words(texts)
    hashes = hash_words(words)
    bigrams = np.where(
        hashes[:-1] == hashes[1:], np.uint64(0), combine_hashes(hashes[:-1], hashes[1:])
    )
    same_text = text_idx[:-1] == text_idx[1:]
    yield _hash_to_bucket(hashes), text_idx
    yield _hash_to_bucket(bigrams[same_text]), text_idx[1:][same_text]
    for chunk in chunk_slices(words, 1 << 17):
        padded_text = b" ".join([b"", *words[chunk].to_pylist(), b""]).decode(
            errors="replace"
        )
        chars = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        is_word_char = chars != _SPACE
        char_text_idx = text_idx[chunk][np.cumsum(~is_word_char[:-1]) - 1]
        ngrams = chars * _NGRAM_MULTIPLIER
        within_word = np.ones(len(chars), bool)
        for size in range(2, MAX_NGRAM_LENGTH + 1):
            ngrams = (ngrams[:-1] + chars[size - 1 :]) * _NGRAM_MULTIPLIER
            within_word = within_word[:-1] & (
                is_word_char[size - 2 : -1] if size > 2 else True
            )
            yield _hash_to_bucket(ngrams[within_word]), char_text_idx[: len(ngrams)][
                within_word
            ]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (8 * hashes.itemsize - BUCKET_BITS)).astype(np.int32)


def _count_features(texts: pa.Array) -> dict:
    keys = np.concatenate(
        [text_idx << BUCKET_BITS | buckets for buckets, text_idx in features(texts)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_idx, buckets = np.divmod(keys, 1 << BUCKET_BITS)
    sizes = np.bincount(text_idx, minlength=len(texts))
    return {
        "buckets": build_list_array(sizes, buckets),
        "counts": build_list_array(sizes, counts),
    }


def _collect_examples(
    examples_df: DataFrame, ranked_sizes: list[Row]
) -> tuple[list, list[int]]:
    """Collect the bag of features and label for each ``rank, size`` row. Duplicates are transferred only once."""
    if not ranked_sizes:
        return [], []
    num_partitions = sum(size for _, size in ranked_sizes) // _COUNTS_PER_TASK + 1
    selected_df = examples_df.filter(
        examples_df["rank"] <= ranked_sizes[-1].rank
    ).repartition(num_partitions, "rank")
    examples = selected_df.dropDuplicates(["rank"]).toArrow()
    row_by_rank = {rank: row for row, rank in enumerate(examples["rank"].to_pylist())}
    rows = [row_by_rank[rank] for rank, _ in ranked_sizes]
    bags = [
        [examples[name][row].values.to_numpy() for name in ("buckets", "counts")]
        for row in rows
    ]
    return bags, [examples["label"][row].as_py() for row in rows]


def _descend(
    bags: list, labels: list[int], dimensions: int, updates: int, learning_rate: float
) -> QualityModel:
    """Run SGD on one random document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(0, 1, (2, dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = [
        (buckets, (counts / max(counts.sum(), 1)).astype(np.float32))
        for buckets, counts in bags
    ]
    for step, example_idx in enumerate(
        rng.integers(len(bags), size=updates) if bags else ()
    ):
        buckets, frequencies = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = frequencies @ vectors
        logits = output_weights @ doc_vector + bias
        grad_logits = np.exp(logits - logits.max())
        grad_logits /= grad_logits.sum()
        grad_logits[labels[example_idx]] -= 1
        grad_logits *= learning_rate * (1 - step / updates)
        embeddings[buckets] = vectors - np.outer(
            frequencies, grad_logits @ output_weights
        )
        output_weights -= _OUTPUT_LEARNING_RATE_SCALE * np.outer(
            grad_logits, doc_vector
        )
        bias -= _OUTPUT_LEARNING_RATE_SCALE * grad_logits
    return QualityModel(embeddings, output_weights, bias)
