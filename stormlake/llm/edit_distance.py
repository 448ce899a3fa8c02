"""Myers' bit-parallel edit distance between a pattern and the best-matching substring of a text.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming" (1999). Each column of the DP matrix is delta-encoded in bit vectors, one bit per pattern character.
"""

from collections.abc import Iterable, Iterator


def iter_edit_distances(
    match_masks: Iterable, pattern_length, pattern_mask
) -> Iterator:
    """For each text position, yield the minimum edit distance from the pattern to a substring ending there.

    ``match_masks`` provides, per text position, a bitmask of the pattern positions with the same character.
    Python integers support any ``pattern_length``. With ``uint64`` arrays, the computation is vectorized
    over many patterns of up to 64 characters, each matched against its own text.
    """
    vertical_pos = pattern_mask
    vertical_neg = pattern_mask & 0
    distance = pattern_length
    top_bit = pattern_length - 1
    for match_mask in match_masks:
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance = (
            distance + (horizontal_pos >> top_bit & 1) - (horizontal_neg >> top_bit & 1)
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & pattern_mask
        vertical_neg = diagonal_zero & horizontal_pos << 1 & pattern_mask
        yield distance


def build_character_bitmasks(pattern: str) -> dict[str, int]:
    """Map each character in a pattern to a bitmask of its positions."""
    bitmasks = dict.fromkeys(pattern, 0)
    for position, char in enumerate(pattern):
        bitmasks[char] |= 1 << position
    return bitmasks


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty pattern and any substring of a text."""
    bitmasks = build_character_bitmasks(pattern)
    distances = iter_edit_distances(
        (bitmasks.get(char, 0) for char in text), len(pattern), (1 << len(pattern)) - 1
    )
    return min(distances, default=len(pattern))
