"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without a full re-sort.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (2014). As in
Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (2017), it also computes the
longest common prefix (LCP) array and skips rows that are already in their final position.

A *row* is a suffix. Symbols are byte values plus one. Each string is terminated by ``END_SYMBOL``,
and no two terminators compare equal.
"""

from typing import NamedTuple

import numpy as np

from stormlake.llm.columns import sizes_to_offsets, run_starts

END_SYMBOL = 0

_SYMBOL_BITS = 9
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
# The first pass sorts by as many symbols as fit in one 64-bit word.
_PACKED_PREFIX_LENGTH = 63 // _SYMBOL_BITS


class BurrowsWheelerTransform(NamedTuple):
    """The suffix array (``positions``), BWT symbols (``preceding``) and LCP array (``common``) of a text."""

    positions: np.ndarray
    preceding: np.ndarray
    common: np.ndarray


def encode_symbols(strings: list[bytes]) -> np.ndarray:
    """Concatenate strings into one symbol array, terminating each with ``END_SYMBOL``."""
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(1)
    symbols[sizes_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        END_SYMBOL
    )
    return symbols


def compute_bwt(symbols: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by prefix doubling, with LCP values capped at ``depth``."""
    size = len(symbols)
    prefixes = _pack_prefixes(symbols)
    positions = np.argsort(prefixes, kind="stable")
    ranks = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    is_block_start = _initial_block_starts(prefixes.take(positions))
    active_positions = positions
    prefix_length = _PACKED_PREFIX_LENGTH
    rank_levels = []
    while len(tied_indices):
        ranks[active_positions] = np.maximum.accumulate(tied_indices * is_block_start)
        if prefix_length <= depth:
            rank_levels.append((prefix_length, ranks.astype(np.int32)))
        tied_indices = tied_indices[
            ~(is_block_start & np.append(is_block_start[1:], True))
        ]
        active_positions = positions.take(tied_indices)
        sort_keys = ranks.take(active_positions) * size + ranks.take(
            active_positions + prefix_length
        )
        order = np.argsort(sort_keys, kind="stable")
        positions[tied_indices] = active_positions = active_positions.take(order)
        is_block_start = _change_mask(sort_keys.take(order))
        prefix_length = 2 * prefix_length
    lcp = np.append(
        0, _common_prefix_lengths(positions[:-1], positions[1:], rank_levels, prefixes)
    )
    return BurrowsWheelerTransform(
        positions, symbols[positions - 1], np.minimum(lcp, depth)
    )


def merge(shards: list[BurrowsWheelerTransform], depth: int) -> BurrowsWheelerTransform:
    """Merge per-shard BWTs into the BWT of the concatenated text, sorted by at least ``depth`` symbols.

    The *interleave* assigns each row an output index and preserves the order within each shard. A *block*
    contains the rows with the same n-symbol prefix, and is final once all its rows come from one shard. Each
    pass sorts the remaining blocks by the rank of the suffix n symbols later, which doubles n. The LCP of two
    adjacent rows is derived from the passes in which they share a block.
    """
    offsets = sizes_to_offsets([len(shard.positions) for shard in shards])
    shard_ids = np.repeat(np.arange(len(shards), dtype=np.int16), np.diff(offsets))
    concatenated = BurrowsWheelerTransform(*map(np.concatenate, zip(*shards)))
    # From here on, identify rows by text position, so the suffix n symbols later is at position + n.
    positions = concatenated.positions + offsets[shard_ids]
    size = len(shard_ids)
    row_by_position = np.empty(size, np.int64)
    symbols = np.empty(size, np.int64)
    row_by_position[positions], symbols[positions - 1] = (
        np.arange(size),
        concatenated.preceding,
    )

    prefixes = _pack_prefixes(symbols)
    interleave = positions.take(np.argsort(prefixes.take(positions), kind="stable"))
    is_block_start = _initial_block_starts(prefixes.take(interleave))
    ranks = np.empty(size, np.int64)
    active_indices = np.arange(size)
    active_positions = interleave
    prefix_length = _PACKED_PREFIX_LENGTH
    rank_levels = []
    while len(active_indices):
        ranks[active_positions] = np.maximum.accumulate(active_indices * is_block_start)
        rank_levels.append((prefix_length, ranks.astype(np.int32)))
        if prefix_length >= depth:
            break
        active_indices = active_indices[
            _in_multi_shard_block(shard_ids.take(active_positions), is_block_start)
        ]
        active_positions = interleave.take(active_indices)
        sort_keys = ranks.take(active_positions) * size + ranks.take(
            active_positions + prefix_length
        )
        order = np.argsort(sort_keys, kind="stable")
        interleave[active_indices] = active_positions = active_positions.take(order)
        is_block_start = _change_mask(sort_keys.take(order))
        prefix_length = 2 * prefix_length

    lcp = concatenated.common.take(row_by_position.take(interleave))
    shard_boundaries = np.flatnonzero(_change_mask(shard_ids.take(interleave)))[1:]
    lcp[shard_boundaries] = _common_prefix_lengths(
        interleave.take(shard_boundaries - 1),
        interleave.take(shard_boundaries),
        rank_levels,
        prefixes,
    )
    return BurrowsWheelerTransform(
        interleave,
        concatenated.preceding.take(row_by_position.take(interleave)),
        np.minimum(lcp, depth),
    )


def find_repeated_ranges(
    bwt: BurrowsWheelerTransform, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges of positions whose next ``depth`` symbols also occur at another position.

    These are the rows that have an LCP of at least ``depth`` with an adjacent row.
    """
    matches_previous = bwt.common >= depth
    is_repeated = np.zeros(len(matches_previous), bool)
    is_repeated[bwt.positions] = matches_previous | np.append(
        matches_previous[1:], False
    )
    starts = run_starts(is_repeated)
    return starts[is_repeated[starts]], starts[1:][is_repeated[starts[:-1]]]


def _pack_prefixes(symbols: np.ndarray) -> np.ndarray:
    """Pack the leading symbols of each suffix into one integer, zero-padded after ``END_SYMBOL``."""
    padded = np.append(symbols, [END_SYMBOL] * _PACKED_PREFIX_LENGTH)
    prefixes = np.zeros(len(symbols), np.int64)
    in_string = np.ones(len(symbols), bool)
    for offset in range(_PACKED_PREFIX_LENGTH):
        next_symbols = padded[offset : offset + len(symbols)]
        in_string &= next_symbols != END_SYMBOL
        prefixes = prefixes << _SYMBOL_BITS | next_symbols * in_string
    return prefixes


def _initial_block_starts(sorted_prefixes: np.ndarray) -> np.ndarray:
    """Return a mask of block starts. A prefix that contains ``END_SYMBOL`` always forms its own block."""
    return _change_mask(sorted_prefixes) | (
        sorted_prefixes & _SYMBOL_MASK == END_SYMBOL
    )


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, rank_levels: list, prefixes: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each suffix pair from the ranks at each doubling level, then the packed prefixes."""
    lcp = np.zeros(len(left), np.int64)
    for prefix_length, ranks in reversed(rank_levels):
        lcp += prefix_length * (ranks.take(left + lcp) == ranks.take(right + lcp))
    left_prefix = prefixes.take(left + lcp)
    is_equal = np.ones(len(left), bool)
    diff_bits = left_prefix ^ prefixes.take(right + lcp)
    for shift in range(_SYMBOL_BITS * (_PACKED_PREFIX_LENGTH - 1), -1, -_SYMBOL_BITS):
        is_equal &= (diff_bits < 1 << shift) & (
            left_prefix & _SYMBOL_MASK << shift != END_SYMBOL
        )
        lcp += is_equal
    return lcp


def _in_multi_shard_block(
    shard_ids: np.ndarray, is_block_start: np.ndarray
) -> np.ndarray:
    """Return a mask of rows whose block spans multiple shards. All other blocks are already sorted."""
    block_ids = np.cumsum(is_block_start)
    is_multi_shard = np.zeros(block_ids[-1] + 1, bool)
    is_multi_shard[block_ids[_change_mask(shard_ids) & ~is_block_start]] = True
    return is_multi_shard[block_ids]


def _change_mask(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
