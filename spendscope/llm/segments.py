"""Split lines into segments and select the substrings used to probe for other lines' segments.

Given ``k + 1`` segments and ``k`` edits, at least one segment is unchanged and has no more edits on
either side than it has segments on that side. This holds for any segment lengths and bounds how far
that segment can shift.

An *entry* is a substring's hash (its *bucket*) followed by a flag bit. The bit is set if the
substring is an indexed segment of its own line, and clear if it is only used as a probe.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Segment lengths are rounded down to a multiple of this, so that lines of similar length
# share one index and are probed together.
SEGMENT_STEP = 8


class Substring(NamedTuple):
    start: int
    end: int
    segment: int
    is_indexed: bool


def substrings(
    length: int, sizes: Sequence[int], is_own: bool = True
) -> list[Substring]:
    """Return the spans of a line that could match a near duplicate's segments of the given sizes.

    The first half of the segments is aligned to the start of the line and the rest to its end.
    Leftover characters belong to the middle segment but are excluded from its key.
    """
    spans = []
    for index, size in enumerate(sizes):
        reverse_index = len(sizes) - 1 - index
        offset = (
            sum(sizes[:index])
            if index <= reverse_index
            else length - sum(sizes[index:])
        )
        max_shift = min(index, reverse_index)
        for start in range(offset - max_shift, offset + max_shift + 1):
            spans.append(
                Substring(start, start + size, index, is_own and start == offset)
            )
    return spans


def even_substrings(length: int, max_edits: int, min_length: int) -> list[Substring]:
    """Return the spans for matching equal-sized segments of candidates no longer than this line."""

    def get_segment_size(line_length: int) -> int:
        base_size = line_length // (max_edits + 1)
        return base_size - base_size % SEGMENT_STEP or base_size

    candidate_lengths = range(max(min_length, length - max_edits), length + 1)
    return [
        substring
        for size in set(map(get_segment_size, candidate_lengths))
        for substring in substrings(
            length, [size] * (max_edits + 1), size == get_segment_size(length)
        )
    ]


def entries(line: str, spans: Iterable[Substring], seed: int = 0) -> list[int]:
    """Return one entry per bucket, so a repetitive line that hits one twice cannot match itself."""
    raw_entries = [
        xxh3_64_intdigest(line[start:end].encode(), seed + segment) >> 2 << 1
        | is_indexed
        for start, end, segment, is_indexed in spans
    ]
    return list({entry >> 1: entry for entry in sorted(raw_entries)}.values())


def fit_segment_sizes(
    sample: Sequence[str], min_length: int, segments: int
) -> list[int]:
    """Choose segment sizes with equal selectivity on the sample, totalling at most ``min_length``.

    In templated lines, an equal-sized segment may contain only boilerplate. Fitted segments extend
    into the variable parts: working from both ends inwards, each is made just long enough to meet a
    limit on colliding line pairs, and that limit is minimised subject to the total length.
    """
    reversed_lines = [line[::-1] for line in sample]

    def find_min_size(lines: Sequence[str], start: int, max_pairs: int) -> int:
        def is_selective(size: int) -> bool:
            key_counts = Counter(line[start : start + size] for line in lines)
            return sum(count * count for count in key_counts.values()) <= max_pairs

        return bisect_left(range(min_length + 1), True, lo=1, key=is_selective)

    def compute_sizes(max_pairs: int) -> list[int]:
        prefix_sizes, suffix_sizes = [], []
        for i in range(segments):
            sizes, lines = (
                (suffix_sizes, reversed_lines) if i % 2 else (prefix_sizes, sample)
            )
            sizes.append(find_min_size(lines, sum(sizes), max_pairs))
        return prefix_sizes + suffix_sizes[::-1]

    pair_limits = range(len(sample) ** 2 + 1)
    return compute_sizes(
        bisect_left(
            pair_limits, True, key=lambda limit: sum(compute_sizes(limit)) <= min_length
        )
    )
