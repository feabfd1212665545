"""Bounded edit distance, with a cheap signature prefilter that rejects most pairs."""

from __future__ import annotations

import numpy as np

# One edit removes at most two bigrams from a text and adds at most two.
SIGNATURE_BITS_PER_EDIT = 4


def bigram_signature(text: str) -> np.ndarray:
    """Return two 64-bit words whose bits are the parities of the text's hashed bigram counts."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    buckets = (code_points[:-1] * np.uint32(0x01000193) + code_points[1:]) * np.uint32(
        0x9E3779B1
    ) >> 25
    return np.packbits(np.bincount(buckets, minlength=128) & 1).view(np.uint64)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Uses Hyyrö's banded variant of Myers' bit-parallel algorithm. Bit vectors hold the deltas
    between the ``2 * max_edits + 1`` cells of a column nearest the diagonal, and shift down one row
    per column. Values never decrease along a diagonal, so the scan tracks the diagonal ending in
    the last cell and exits early once it exceeds ``max_edits``.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_length = _common_prefix_length(left, right)
    pattern = left[prefix_length:]
    text = right[prefix_length:]
    band_mask = (1 << 2 * max_edits + 1) - 1
    last_diagonal = 1 << max_edits + len(pattern) - len(text)
    distance = abs(len(pattern) - len(text))

    # Virtual rows above the matrix never match, and their values increase with distance from it.
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each character to its position mask in the band and the column of its last update.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(text)):
        if column + max_edits < len(pattern):
            next_char = pattern[column + max_edits]
            mask, mask_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = (
                mask >> column - mask_column | 1 << 2 * max_edits,
                column,
            )
        if column < 0:
            continue
        mask, mask_column = char_masks.get(text[column], (0, column))
        matches = mask >> column - mask_column
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & last_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
    return True


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
