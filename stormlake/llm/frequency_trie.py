"""Letter-frequency trie for finding words at edit distance 1. This code runs on the executors.

The alphabet is split into groups, and level n of the trie branches on a word's count of letters from
group n. A single edit decrements at most one group's count (a *surplus* in the query word) and increments
at most one other (a *deficit*). In any matching pair, one of the words reaches its surplus first, so a
search that allows a deficit only after a surplus still finds every pair.
"""

from collections.abc import Iterator

import numpy as np

from stormlake.llm.columns import sizes_to_offsets, run_starts, expand_segment_indices
from stormlake.llm.words import combine_hashes

UNSPENT, SURPLUS_SPENT, BOTH_SPENT = range(3)

_AT_ONCE = 1 << 15


class EncodedWords:
    """Non-empty words stored as a flat array of code points."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

    def counts(self, letter_groups: list[str]) -> np.ndarray:
        """Return the letter counts as a matrix with one row per letter group and one column per word."""
        masks = (
            np.isin(self.points, [*map(ord, letters)], kind="table")
            for letters in letter_groups
        )
        return np.stack(
            [np.add.reduceat(mask, self.starts, dtype=np.int64) for mask in masks]
        )

    def halves(self, shorter_by: int) -> np.ndarray:
        """Hash each word's prefix and suffix, sized as the halves of a word ``shorter_by`` letters shorter."""
        word_ids, positions = expand_segment_indices(self.lengths)
        target_len = (self.lengths - shorter_by)[word_ids]
        sides = (
            (positions, target_len // 2),
            (self.lengths[word_ids] - 1 - positions, target_len - target_len // 2),
        )
        letters = self.points.astype(np.uint64)
        terms = (
            combine_hashes(letters, offset.view(np.uint64)) * (offset < limit)
            for offset, limit in sides
        )
        return np.stack([np.add.reduceat(term, self.starts) for term in terms])

    def one_edit_apart(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return whether each word pair has edit distance 1. The lengths must differ by 0 or 1."""
        sizes = self.lengths[shorter]
        pair_ids, positions = expand_segment_indices(sizes)
        starts = sizes_to_offsets(sizes)[:-1]
        length_diff = self.lengths[longer] - sizes
        letters = self.points[self.starts[shorter][pair_ids] + positions]
        longer_pos = self.starts[longer][pair_ids] + positions
        prefix_len = np.minimum.reduceat(
            np.where(letters != self.points[longer_pos], positions, sizes[pair_ids]),
            starts,
        )
        is_mismatch = letters != self.points[longer_pos + length_diff[pair_ids]]
        last_mismatch = np.maximum.reduceat(
            np.where(is_mismatch, positions, -1), starts
        )
        return np.where(
            length_diff == 1, last_mismatch < prefix_len, last_mismatch == prefix_len
        )


class FrequencyTrie:
    """A forest of tries. ``roots`` assigns each word to a trie, and only ``indexed_ids`` are inserted."""

    def __init__(self, counts: np.ndarray, roots: np.ndarray, indexed_ids: np.ndarray):
        self.counts = counts
        self.roots = roots
        self.branches = []
        self.radix = int(counts.max()) + 2
        nodes = roots[indexed_ids]
        for level in counts:
            branches, nodes = np.unique(
                nodes * self.radix + level[indexed_ids], return_inverse=True
            )
            self.branches.append(branches)
        self.leaves = nodes

    def search(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``word, leaf, spent`` arrays within the edit budget, searching depth first in bounded batches."""
        words = np.lexsort((*self.counts[::-1], self.roots))
        stack = [
            (0, np.stack([words, self.roots[words], np.full(len(words), UNSPENT)]))
        ]
        while stack:
            level, paths = stack.pop()
            if paths.shape[1] > _AT_ONCE:
                stack += [(level, half) for half in np.array_split(paths, 2, axis=1)]
            elif level == len(self.branches):
                yield tuple(paths)
            elif paths.size:
                stack.append((level + 1, self._descend(level, paths)))

    def _descend(self, level: int, paths: np.ndarray) -> np.ndarray:
        branches, next_paths = self.branches[level], []
        paths_by_delta = {
            0: paths,
            -1: paths[:, paths[2] == UNSPENT],
            1: paths[:, paths[2] == SURPLUS_SPENT],
        }
        for delta, (words, nodes, spent) in paths_by_delta.items():
            child_keys = nodes * self.radix + self.counts[level].take(words) + delta
            children = branches.searchsorted(child_keys)
            matches = np.flatnonzero(branches.take(children, mode="clip") == child_keys)
            next_paths.append(
                np.stack([words, children, spent + abs(delta)]).take(matches, axis=1)
            )
        return np.concatenate(next_paths, axis=1)


def find_one_edit_pairs(
    words: EncodedWords,
    roots: np.ndarray,
    is_indexed: np.ndarray,
    letter_groups: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``query, indexed`` word indices at edit distance 1 that the search finds under each root.

    Words in a leaf have the same letter-group counts. A single edit leaves either the first or the second
    half of a word unchanged, so each leaf is indexed by both half hashes, and only words with a matching
    half are compared letter by letter.
    """
    indexed_ids = np.flatnonzero(is_indexed)
    trie = FrequencyTrie(words.counts(letter_groups), roots, indexed_ids)
    half_hashes = np.stack([words.halves(0), words.halves(1)], axis=1)
    lookup_tables = []
    for hashes in half_hashes:
        keys = _leaf_hash_key(trie.leaves, hashes[0, indexed_ids])
        lookup_tables.append((hashes, np.sort(keys), indexed_ids[np.argsort(keys)]))
    for query_ids, leaves, spent in trie.search():
        for hashes, keys, sorted_ids in lookup_tables:
            query_keys = _leaf_hash_key(
                leaves, hashes[(spent == SURPLUS_SPENT).astype(int), query_ids]
            )
            low = keys.searchsorted(query_keys)
            hits = np.flatnonzero(keys.take(low, mode="clip") == query_keys)
            hit_ids, low, sizes = (
                query_ids[hits],
                low[hits],
                keys.searchsorted(query_keys[hits], "right") - low[hits],
            )
            chunk_starts = run_starts(
                np.cumsum(sizes * words.lengths[hit_ids]) // (8 * _AT_ONCE)
            )
            for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
                hit_indices, positions = expand_segment_indices(sizes[chunk])
                longer = hit_ids[chunk][hit_indices]
                shorter = sorted_ids[low[chunk][hit_indices] + positions]
                is_match = words.one_edit_apart(longer, shorter)
                yield longer[is_match], shorter[is_match]


def _leaf_hash_key(leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return leaves << 32 | (hashes >> np.uint64(32)).view(np.int64)
