"""Hashed word shingle sets, bottom-k sketches, and vectorized pairwise comparison of both."""

import math

import numpy as np
import pyarrow as pa

from stormlake.llm.columns import sizes_to_offsets, run_starts
from stormlake.llm.words import combine_hashes, split_words, hash_words

_MAX_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, with A-Z lowercased.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words, text_indices = split_words(texts, lower_case=True)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that a short text forms one shingle and no shingle crosses into the next text.
    starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.arange(len(words)) + text_indices * width] = hash_words(words)
    hashes = padded
    for offset in range(1, width):
        hashes = combine_hashes(hashes[:-1], padded[offset:])
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0).tolist()
    shingles_per_text = (
        np.sort(hashes.view(np.int64)[start : start + count])
        for start, count in zip(starts.tolist(), shingle_counts)
    )
    return [shingles[run_starts(shingles)] for shingles in shingles_per_text]


def min_sketch_overlap(
    sketch_size: int, similarity: float, false_negative_rate: float
) -> int:
    """Return a lower bound on how many of their union's ``sketch_size`` smallest values two sets share.

    For sets with the given ``similarity``, the binomial tail probability of a smaller overlap is at most
    ``false_negative_rate``.
    """
    tail_probability = 0.0
    for overlap in range(sketch_size):
        tail_probability += (
            math.comb(sketch_size, overlap)
            * similarity**overlap
            * (1 - similarity) ** (sketch_size - overlap)
        )
        if tail_probability > false_negative_rate:
            return overlap
    return sketch_size


def estimated_jaccard(sketches: list[np.ndarray], sketch_size: int) -> np.ndarray:
    """Estimate pairwise Jaccard similarity as the fraction of the union's sketch present in both sets.

    The union is known exactly up to the smaller of the two sketches' maximum values. A sketch with fewer
    than ``sketch_size`` values contains its entire set, so it imposes no such cutoff.
    """
    cutoffs = np.array(
        [
            sketch[-1] if len(sketch) == sketch_size else np.iinfo(np.int64).max
            for sketch in sketches
        ]
    )
    truncated_sizes = np.stack(
        [sketch.searchsorted(cutoffs, side="right") for sketch in sketches]
    )
    overlaps = intersection_sizes(sketches, len(sketches))
    return overlaps / (truncated_sizes + truncated_sizes.T - overlaps)


def intersection_sizes(sets: list[np.ndarray], num_probes: int) -> np.ndarray:
    """Return the intersection size of each of the first ``num_probes`` sets with every other set.

    Computed as a product of incidence matrices, restricted to values that occur in at least two sets.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_duplicate = np.append(False, values[order[1:]] == values[order[:-1]])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    overlaps = np.zeros((num_probes, len(sets)), np.int64)
    block_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for block_start in range(0, columns[-1] + 1 if len(columns) else 0, block_width):
        block = slice(*columns.searchsorted([block_start, block_start + block_width]))
        incidence = np.zeros(
            (len(sets), columns[block][-1] - block_start + 1), np.float32
        )
        incidence[set_indices[block], columns[block] - block_start] = 1
        overlaps += (incidence[:num_probes] @ incidence.T).astype(np.int64)
    return overlaps
