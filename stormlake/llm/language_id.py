"""Language identification with a byte-level bidirectional recurrent network."""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.llm import recurrent
from stormlake.llm.columns import (
    TEXT_BYTES,
    with_arrow_columns,
    flatten_binary,
    build_list_array,
    sizes_to_offsets,
)
from stormlake.llm.sampling import take_deterministic, stratified_sample

UNDETERMINED = "und"
WINDOW_BYTES = 128

_HAS_LETTER = r"text RLIKE r'\p{L}'"
_WINDOWS_PER_BATCH = 384


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and language labels in class order. ``network`` is None if there are no languages."""

    languages: list[str]
    network: recurrent.NetworkWeights | None


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 8_000,
    windows_per_document: int = 4,
    max_languages: int = 500,
    units: int = 12,
    steps: int = 400,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> LanguageModel:
    """Train the network on ``doc_id, text, lang``, skipping rows with a null language or no letters.

    About ``max_documents`` rows are sampled, with an equal quota per language, and windows are drawn at
    random from each text. At most ``max_documents * windows_per_document`` windows of 128 bytes are
    collected to the driver, regardless of corpus size.
    """
    rows = labelled.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "text", "lang AS label"
    )
    sample = stratified_sample(rows, max_documents, max_languages)

    def extract_windows(texts: pa.Array) -> dict:
        return {
            "windows": [
                _sample_windows(text, windows_per_document)
                for text in texts.to_pylist()
            ]
        }

    with_windows = with_arrow_columns(
        sample.filter(_HAS_LETTER), "windows array<binary>", extract_windows
    )
    limit = max_documents * windows_per_document
    examples = take_deterministic(
        with_windows.selectExpr("label", "explode(windows) AS window"), limit
    ).toArrow()
    if not examples.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    windows, _ = _split_into_windows(examples["window"].combine_chunks())
    network = recurrent.fit(
        windows, labels, len(languages), units, steps, batch_size, learning_rate
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``lang_bytes``, using only the text.

    The network processes the whole text in windows, in both directions, and outputs language probabilities
    for each byte. These are averaged per document, with ties going to the language that sorts first.
    ``lang_bytes`` lists the number of bytes classified as each language, which reveals mixed documents.

    Texts that are null or have no letters get ``und``, score 0 and an empty list, as do all texts
    if the model has no languages. No shuffle is required.
    """
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict(texts: pa.Array) -> dict:
        prob_sums, byte_counts = _pool_byte_predictions(model, texts)
        total_bytes = byte_counts.sum(axis=1)
        _, lang_ids = np.nonzero(byte_counts)
        lang_bytes = pa.StructArray.from_arrays(
            [labels.take(lang_ids), byte_counts[byte_counts > 0]], ["lang", "n_bytes"]
        )
        return {
            "lang_pred": labels.take(
                np.where(
                    total_bytes > 0, prob_sums.argmax(axis=1), len(model.languages)
                )
            ),
            "score": np.minimum(
                prob_sums.max(axis=1) / np.maximum(total_bytes, 1), 1.0
            ),
            "lang_bytes": build_list_array((byte_counts > 0).sum(axis=1), lang_bytes),
        }

    schema = "lang_pred string, score double, lang_bytes array<struct<lang: string, n_bytes: bigint>>"
    return with_arrow_columns(
        docs, schema, predict, source=f"if({_HAS_LETTER}, {TEXT_BYTES}, X'')"
    )


def _pool_byte_predictions(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed byte probabilities and the number of bytes assigned, per text and language."""
    shape = len(texts), max(len(model.languages), 1)
    prob_sums = np.zeros(shape)
    byte_counts = np.zeros(shape, np.int64)
    windows, text_ids = _split_into_windows(texts)
    for start in range(0, len(windows) if model.network else 0, _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        is_text = windows[batch].T != recurrent.PADDING
        probabilities = recurrent.predict_byte_probabilities(
            model.network, windows[batch]
        )
        np.add.at(prob_sums, text_ids[batch], (probabilities * is_text).sum(axis=1).T)
        max_probs = probabilities.max(axis=0)
        for lang_id, lang_probs in enumerate(probabilities):
            is_argmax = is_text & (lang_probs == max_probs)
            is_text &= ~is_argmax
            np.add.at(byte_counts[:, lang_id], text_ids[batch], is_argmax.sum(axis=0))
    return prob_sums, byte_counts


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-length byte windows, padding each text's last one, and the text index of each window."""
    data, offsets = flatten_binary(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    padded_offsets = sizes_to_offsets(window_counts) * WINDOW_BYTES
    symbols = np.full(padded_offsets[-1], recurrent.PADDING, np.int16)
    for dest, begin, end in zip(
        padded_offsets.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        symbols[dest : dest + end - begin] = data[begin:end]
    return symbols.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )


def _sample_windows(text: bytes, count: int) -> list[bytes]:
    starts = np.random.default_rng(zlib.crc32(text)).permutation(
        range(0, len(text), WINDOW_BYTES)
    )[:count]
    return [text[start : start + WINDOW_BYTES] for start in starts]
