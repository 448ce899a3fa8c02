"""A compact hash index of benchmark item pieces, used for approximate substring search within tasks."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from stormlake.llm.columns import sizes_to_offsets, run_starts, expand_segment_indices
from stormlake.llm.edit_distance import min_substring_distance, iter_edit_distances

_WORD_BITS = 64
_HITS_PER_BATCH = 8_192
_POSITIONS_PER_BATCH = 1 << 16
_SEED_LENGTH = 16
_ALPHABET_SIZE = 127
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize_text(text: str) -> str:
    """Lowercase the text and collapse whitespace to single spaces between words."""
    return " ".join(text.lower().split())


class PieceIndex:
    """A sorted hash index over the pieces of non-empty items, with two-stage hit verification.

    Short pieces also match by chance, so adjacent pieces form groups of at most 64 characters and each
    hit is first verified against its group, vectorized over thousands of hits. By the pigeonhole
    principle there are no false negatives: with fewer edits than pieces overall, some group has fewer
    edits than pieces, and therefore contains a piece that matches exactly.

    Long pieces are hashed and checked by prefix only, and non-ASCII characters share symbol codes. Both
    can only add false positives, which the exact verification of the whole item removes.
    """

    def __init__(self, items: list[tuple[object, str]], max_error_percent: int):
        self.items = items
        self.lengths = np.array([len(text) for _, text in items], np.int64)
        self.pieces = self.lengths * max_error_percent // 100 + 1
        self.starts, self.first_pieces = sizes_to_offsets(
            self.lengths
        ), sizes_to_offsets(self.pieces)
        code_points = _to_code_points("".join(text for _, text in items))
        self.symbols = (code_points % _ALPHABET_SIZE).astype(np.uint8)

        item_idx, piece_idx = expand_segment_indices(self.pieces)
        piece_starts = self._cut(item_idx, piece_idx)
        seed_lengths = np.minimum(
            self._cut(item_idx, piece_idx + 1) - piece_starts, _SEED_LENGTH
        )
        hashes = np.zeros(len(item_idx), np.uint64)
        piece_starts = piece_starts + self.starts[item_idx]
        for step in range(seed_lengths.max(initial=0)):
            next_hashes = (
                hashes + code_points.take(piece_starts + step, mode="clip")
            ) * _HASH_MULTIPLIER
            np.copyto(hashes, next_hashes, where=step < seed_lengths)
        self.seed_lengths = np.unique(seed_lengths).tolist()
        self.filed = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.filed]

        # A bitmap of hash prefixes acts as a Bloom filter, so nearly all text positions skip the binary search.
        self.sieve_bits = max(len(hashes), 1).bit_length() + 5
        self.sieve, slots = np.zeros(1 << self.sieve_bits - 3, np.uint8), self._slots(
            hashes
        )
        np.bitwise_or.at(self.sieve, slots >> 3, (1 << (slots & 7)).astype(np.uint8))

    def search(self, texts: pa.Array) -> dict:
        """Return the matching item ids and their edit distances for each text."""
        normalized = [
            normalize_text(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        leaks = [[] for _ in normalized]
        for (text_idx, item_idx), starts in self._candidates(normalized).items():
            (item_id, pattern), max_edits = (
                self.items[item_idx],
                int(self.pieces[item_idx]) - 1,
            )
            if (
                distance := _min_distance_near_hits(
                    pattern, max_edits, normalized[text_idx], sorted(starts)
                )
            ) <= max_edits:
                leaks[text_idx].append((item_id, distance))
        return {"leaks": leaks}

    def _candidates(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets per (text, item), assuming no edits precede each verified hit."""
        # Normalized texts and pieces contain no newlines, so a hit cannot span two texts.
        code_points = _to_code_points("\n".join(texts))
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        symbols = (code_points % _ALPHABET_SIZE).astype(np.uint8)
        starts = defaultdict(set)
        for positions, piece_ids in self._hits(code_points):
            item_idx = self.first_pieces.searchsorted(piece_ids, side="right") - 1
            piece_idx = piece_ids - self.first_pieces[item_idx]
            text_idx = offsets.searchsorted(positions, side="right") - 1
            item_start = positions - self._cut(item_idx, piece_idx)
            is_match = self._group_fits(item_idx, piece_idx, item_start, symbols)
            for text, item, start in (
                np.stack([text_idx, item_idx, item_start - offsets[text_idx]])
                .T[is_match]
                .tolist()
            ):
                starts[text, item].add(start)
        return starts

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hit positions and the ids of the pieces that match there, in bounded batches."""
        empty = (np.empty(0, np.int64),) * 3
        positions, low, counts = map(
            np.concatenate, zip(empty, *self._seed_matches(code_points))
        )
        batch_starts = run_starts(sizes_to_offsets(counts)[:-1] // _HITS_PER_BATCH)
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            match_idx, run_offset = expand_segment_indices(counts[batch])
            yield positions[batch][match_idx], self.filed[
                low[batch][match_idx] + run_offset
            ]

    def _seed_matches(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield positions that match a seed hash, with the start and size of the matching index range."""
        max_seed_length = max(self.seed_lengths, default=0)
        for offset in range(0, len(code_points), _POSITIONS_PER_BATCH):
            chunk = code_points[
                offset : offset + _POSITIONS_PER_BATCH + max_seed_length
            ].astype(np.uint64)
            hashes = np.zeros(_POSITIONS_PER_BATCH, np.uint64)
            for length in range(1, max_seed_length + 1):
                next_chars = chunk[length - 1 :][:_POSITIONS_PER_BATCH]
                hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
                if length in self.seed_lengths:
                    slots = self._slots(hashes)
                    positions = np.flatnonzero(
                        self.sieve.take(slots >> 3) >> (slots & 7).astype(np.uint8) & 1
                    )
                    low, high = (
                        self.hashes.searchsorted(hashes[positions], side)
                        for side in ("left", "right")
                    )
                    yield (positions + offset)[low < high], low[low < high], (
                        high - low
                    )[low < high]

    def _group_fits(
        self,
        item_idx: np.ndarray,
        piece_idx: np.ndarray,
        item_start: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Check whether the text around each hit matches the piece's group with fewer edits than it has pieces."""
        num_pieces = self.pieces[item_idx]
        num_groups = _ceil_div(
            num_pieces,
            np.maximum(_WORD_BITS // _ceil_div(self.lengths[item_idx], num_pieces), 1),
        )
        first_piece, end_piece = (
            _ceil_div(
                (piece_idx * num_groups // num_pieces + n) * num_pieces, num_groups
            )
            for n in (0, 1)
        )
        group_start = self._cut(item_idx, first_piece)
        max_edits = end_piece - first_piece - 1
        group_length = np.minimum(
            self._cut(item_idx, end_piece) - group_start, _WORD_BITS
        )

        pattern_starts, rows = np.unique(
            self.starts[item_idx] + group_start, return_inverse=True
        )
        bitmasks = np.zeros(len(pattern_starts) * _ALPHABET_SIZE, np.uint64)
        row_starts = np.arange(len(pattern_starts)) * _ALPHABET_SIZE
        for position in range(group_length.max()):
            bitmasks[
                row_starts + self.symbols.take(pattern_starts + position, mode="clip")
            ] |= np.uint64(1 << position)
        window_start, rows = item_start + group_start - max_edits, row_starts[rows]
        steps = range((group_length + 2 * max_edits).max())
        match_masks = (
            bitmasks.take(rows + symbols.take(window_start + step, mode="clip"))
            for step in steps
        )
        all_bits = ~np.zeros(len(item_idx), np.uint64)
        return (
            reduce(
                np.minimum,
                iter_edit_distances(
                    match_masks, group_length.astype(np.uint64), all_bits
                ),
            )
            <= max_edits
        )

    def _cut(self, item_idx: np.ndarray, piece_idx: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece within its item."""
        return self.lengths[item_idx] * piece_idx // self.pieces[item_idx]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.sieve_bits)).view(np.int64)


def _min_distance_near_hits(
    pattern: str, max_edits: int, text: str, starts: list[int]
) -> int:
    """Return the minimum edit distance around the candidate starts, merging overlapping windows."""
    if any(start >= 0 and text.startswith(pattern, start) for start in starts):
        return 0
    windows = []
    for start in starts:
        low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
        if windows and low <= windows[-1][1]:
            low = windows.pop()[0]
        windows.append((low, high))
    return min(min_substring_distance(pattern, text[low:high]) for low, high in windows)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return -(-dividend // divisor)
