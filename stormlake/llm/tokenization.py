"""Encode text to BPE token ids with a compiled automaton, and decode token ids back to text."""

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.llm.columns import (
    with_arrow_columns,
    flatten_binary,
    lengths,
    build_list_array,
    sizes_to_offsets,
)
from stormlake.llm.token_automaton import TokenAutomaton
from stormlake.llm.vocabulary import Vocabulary, CachingPreTokenizer


def encode(
    docs: DataFrame, vocabulary: Vocabulary, also_decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text, without BOS or EOS tokens.

    Null text is treated as empty, and special tokens in the text are mapped to their ids. If
    ``also_decode`` is set, the same pass adds ``decoded_text``, as ``decode`` would. No shuffle is needed;
    the automaton is shipped to each task, and its size depends only on the vocabulary.
    """
    automaton = TokenAutomaton(vocabulary)
    packed_special_ids = {
        token: array("i", [token_id]).tobytes()
        for token, token_id in vocabulary.special_tokens.items()
    }
    pre_tokenizer = CachingPreTokenizer(
        lambda word: array("i", automaton.encode(word)).tobytes(), packed_special_ids
    )
    token_bytes = pa.array(automaton.labels, pa.large_binary())

    def encode_batch(texts: pa.Array) -> dict:
        packed_ids = [b"".join(pre_tokenizer.read(text)) for text in texts.to_pylist()]
        ids = build_list_array(
            [len(buffer) // 4 for buffer in packed_ids],
            np.frombuffer(b"".join(packed_ids), np.int32),
        )
        return {
            "token_ids": ids,
            "decoded_text": (
                _decode_token_ids(ids, token_bytes) if also_decode else None
            ),
        }

    return with_arrow_columns(
        docs,
        "token_ids array<int>" + ", decoded_text string" * also_decode,
        encode_batch,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded_text`` column by concatenating the bytes of ``token_ids``, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    token_bytes = pa.array(vocabulary.tokens, pa.large_binary())
    return with_arrow_columns(
        encoded_df,
        "decoded_text string",
        lambda ids: {"decoded_text": _decode_token_ids(ids, token_bytes)},
        source="token_ids",
    )


def _decode_token_ids(token_ids: pa.Array, token_bytes: pa.Array) -> list[str]:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    ).fill_null(b"")
    data, token_offsets = flatten_binary(tokens)
    text_offsets = token_offsets[sizes_to_offsets(lengths(token_ids))]
    return [
        data[start:end].tobytes().decode(errors="replace")
        for start, end in zip(text_offsets, text_offsets[1:])
    ]
