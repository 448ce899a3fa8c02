"""Split batches of text into words, and hash words and word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stormlake.llm.columns import lengths

# Multipliers from the SplitMix64 generator.
_HASH_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(
    texts: pa.Array, lower_case: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split binary texts on ASCII whitespace, returning the words and the index of each word's source text."""
    # Copy the texts first, because Arrow's case conversion kernels misread a slice that has been cast.
    strings = pa.concat_arrays([texts]).cast(pa.large_binary()).view(pa.large_string())
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower_case else strings
    )
    words = word_lists.flatten().view(pa.large_binary())
    is_non_empty = lengths(words) > 0
    return (
        words.filter(is_non_empty),
        np.repeat(np.arange(len(texts)), lengths(word_lists))[is_non_empty],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct_hashes = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist())
    return np.fromiter(distinct_hashes, np.uint64, len(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into an order-sensitive hash with all bits mixed."""
    mixed = left * _HASH_MIX_MULTIPLIERS[1] + right
    for multiplier in _HASH_MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))
