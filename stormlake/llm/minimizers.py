"""Split texts into segments by minimizer, so that equal windows always fall in segments with the same anchor.

A *window* is a fixed-length substring. Its *anchor*, or minimizer, is the smallest hash among its k-grams
for a fixed, shorter k (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). Adjacent windows usually share an anchor, and a *segment* is a run of such windows.
"""

import numpy as np
import pyarrow as pa
import xxhash

from stormlake.llm.columns import flatten_binary, build_list_array, run_starts

SEGMENT_SCHEMA = (
    "anchor bigint, digest bigint, start int, windows int, periodic boolean"
)

_CHUNK_SIZE = 1 << 16
_PERIODIC_WINDOWS = 1 << 10
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)


def split_into_segments(
    texts: pa.Array, window_size: int, anchor_size: int
) -> pa.ListArray:
    """Split each text into segments that together cover each of its windows exactly once.

    ``digest`` is a hash of the segment's bytes. A segment is ``periodic`` only if it contains its anchor
    more than once, and only periodic segments can contain duplicate windows.
    """
    data, offsets = flatten_binary(texts)
    run_offsets, run_anchors = _find_anchor_runs(data, window_size, anchor_size)
    window_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_offsets, offsets, window_limits]))
    text_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_text = boundaries[:-1] < window_limits[text_ids]
    starts, ends, text_ids = (
        boundaries[:-1][in_text],
        boundaries[1:][in_text],
        text_ids[in_text],
    )
    anchors = run_anchors[np.searchsorted(run_offsets, starts, side="right") - 1]

    first_run = run_starts(
        anchors, text_ids, (starts - offsets[text_ids]) // _PERIODIC_WINDOWS
    )
    last_run = np.append(first_run, len(starts))[1:] - 1
    starts, ends, text_ids, buffer = (
        starts[first_run],
        ends[last_run],
        text_ids[first_run],
        memoryview(data),
    )
    segment_bytes = (
        buffer[start : end + window_size - 1]
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    fields = {
        "anchor": anchors[first_run].view(np.int64),
        "digest": np.fromiter(
            map(xxhash.xxh3_64_intdigest, segment_bytes), np.uint64, len(starts)
        ).view(np.int64),
        "start": starts - offsets[text_ids],
        "windows": ends - starts,
        "periodic": last_run > first_run,
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return build_list_array(np.bincount(text_ids, minlength=len(texts)), segments)


def _find_anchor_runs(
    data: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the hash of each new anchor."""
    positions = np.arange(_CHUNK_SIZE + window_size, dtype=np.uint64)
    powers, inverse_powers = (
        np.full(len(positions), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    run_offsets, anchor_offsets, hashes = (
        [np.empty(0, dtype)] for dtype in (np.int64, np.int64, np.uint64)
    )
    for offset in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = data[offset : offset + _CHUNK_SIZE + window_size - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(_BYTE_HASHES.take(chunk) * powers[: len(chunk)], out=prefix_sums[1:])
        kgram_hashes = (
            prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
        ) * inverse_powers[: len(chunk) - anchor_size + 1]
        minima = _sliding_minimum(
            kgram_hashes & ~position_mask | positions[: len(kgram_hashes)],
            window_size - anchor_size + 1,
        )
        change_points = run_starts(minima)
        min_positions = (minima[change_points] & position_mask).astype(np.int64)
        run_offsets.append(change_points + offset)
        anchor_offsets.append(min_positions + offset)
        hashes.append(kgram_hashes[min_positions])
    change_points = run_starts(np.concatenate(anchor_offsets))
    return (
        np.concatenate(run_offsets)[change_points],
        np.concatenate(hashes)[change_points],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values
