"""Edit-distance self-join of a corpus's lines by segment partitioning (Pass-Join; Li et al., 2011).

Each distinct line is indexed by its segments, and probes the index with the few substrings that
could be a segment of a line of similar length (see ``segments``). Lines that share an index bucket
are candidate pairs, which are verified by edit distance.

A line is identified by its *position*: its document's ``order`` and ``variant``, and its ``number``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.edit_distance import (
    SIGNATURE_BITS_PER_EDIT,
    bigram_signature,
    is_within_edit_distance,
)
from spendscope.llm.frames import (
    find_hot_keys,
    map_rows,
    get_shuffle_partitions,
    with_optimizer_barrier,
    with_group_totals,
)
from spendscope.llm.segments import (
    entries,
    even_substrings,
    substrings,
    fit_segment_sizes,
)

POSITION_COLUMNS = ["order", "variant", "number"]
POSITION_SCHEMA = "order long, variant long, number int"

# Hot buckets are detected on a 1-in-64 sample of lines. This affects the plan, never the result.
SAMPLE_STEP = 64
MIN_HOT_SAMPLES = 8
MAX_HOT_BUCKETS = 100_000

MAX_PART_CHARACTERS = 2**23
# Buckets with at least this many parts (about a thousand lines) are reindexed.
CROWDED_PARTS = 4


class TileLine(NamedTuple):
    """A line from one ``part`` of a bucket, replicated for comparison with part ``other``."""

    order: int
    variant: int
    number: int
    part: int
    other: int
    is_indexed: bool
    line: str


def get_distinct_lines(texts: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return the first position, ``length`` and ``entries`` of each distinct non-blank line.

    Expects ``(order, variant, text)`` rows. Duplicates are combined map-side; no text is shuffled.
    """

    def index_lines(documents: Iterator[tuple]) -> Iterator[tuple]:
        get_substrings = cache(
            partial(even_substrings, max_edits=max_edits, min_length=min_length)
        )
        for order, variant, text in documents:
            for line_number, encoded in enumerate(text.split(b"\n")):
                if encoded.strip():
                    line = encoded.decode(errors="replace")
                    line_entries = entries(line, get_substrings(len(line)))
                    digest = blake2b(encoded, digest_size=16)
                    yield order, variant, line_number, len(
                        line
                    ), line_entries, digest.digest()

    schema = f"{POSITION_SCHEMA}, length int, entries array<long>, digest binary"
    first_occurrence = F.min(F.struct(*POSITION_COLUMNS, "length", "entries")).alias(
        "first"
    )
    return (
        map_rows(texts, index_lines, schema)
        .groupBy("digest")
        .agg(first_occurrence)
        .select("first.*")
    )


def find_candidates(lines: DataFrame) -> DataFrame:
    """Return the position, ``bucket``, ``is_indexed`` and ``parts`` of entries that share a bucket.

    Entries are shuffled once to compute bucket statistics. The few hot buckets that would overload
    a task are detected by sampling and use partial aggregation instead, which is still exact.
    """
    hot_buckets = find_hot_keys(
        _explode_entries(lines.filter(_hash_sample_filter(F.lit(SAMPLE_STEP)))),
        "bucket",
        MAX_HOT_BUCKETS,
        MIN_HOT_SAMPLES,
    )
    all_entries = _explode_entries(lines)
    regular_entries = (
        all_entries
        if hot_buckets is None
        else all_entries.join(hot_buckets, "bucket", "anti")
    )
    aggregates = [F.count("*"), F.sum("length"), F.max("is_indexed")]
    bucket_stats = (
        aggregate.over(Window.partitionBy("bucket")) for aggregate in aggregates
    )
    with_parts = regular_entries.withColumn("parts", _num_parts(*bucket_stats))
    if hot_buckets is not None:
        hot_entries = all_entries.join(hot_buckets, "bucket", "semi")
        part_counts = hot_entries.groupBy("bucket").agg(
            _num_parts(*aggregates).alias("parts")
        )
        with_parts = with_parts.unionByName(
            hot_entries.join(F.broadcast(part_counts), "bucket")
        )
    return with_parts.filter(F.isnotnull("parts")).select(
        *POSITION_COLUMNS, "bucket", "is_indexed", "parts"
    )


def find_near_duplicate_positions(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier line. Positions may repeat.

    ``candidates`` is the output of :func:`find_candidates` with a ``line`` column added. Each pair
    of parts in a bucket forms a *tile*, which is verified by a single task.
    """
    num_partitions = get_shuffle_partitions(candidates)
    lines = with_optimizer_barrier(
        _with_part(candidates).repartition(num_partitions, "bucket", "part")
    )
    is_hot = F.col("parts") >= CROWDED_PARTS
    reindexed = _with_part(_reindex_hot_buckets(lines.filter(is_hot), max_edits))
    replicated = (
        lines.filter(~is_hot)
        .unionByName(reindexed)
        .withColumn("other", _explode_parts())
    )
    tile_id = F.least("part", "other") * F.col("parts") + F.greatest("part", "other")
    tiles = (
        replicated.select("bucket", tile_id.alias("tile"), *TileLine._fields)
        .repartition(num_partitions, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", *POSITION_COLUMNS)
    )

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0, 1)):
            yield from _verify_tile(
                [TileLine(*row[2:]) for row in tile_rows], max_edits
            )

    return map_rows(tiles, verify_partition, POSITION_SCHEMA)


def _reindex_hot_buckets(hot_lines: DataFrame, max_edits: int) -> DataFrame:
    """Split hot buckets by choosing segment boundaries where each bucket's lines differ.

    Boundaries are fitted on a sample of a few hundred lines. Their choice never affects recall.
    """
    sample = F.collect_list(
        F.when(_hash_sample_filter(F.ceil(F.col("parts") ** 2 / 4)), F.col("line"))
    )
    bucket_samples = hot_lines.groupBy("bucket", "parts").agg(
        sample, F.min(F.length("line"))
    )

    def fit_segments(buckets: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, num_parts, lines, min_line_length in buckets:
            yield bucket, num_parts, fit_segment_sizes(
                lines, min_line_length, max_edits + 1
            )

    def reindex_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *position, line, bucket, sizes in rows:
            yield *position, line, len(line), entries(
                line, substrings(len(line), sizes), seed=bucket
            )

    segment_sizes = map_rows(
        bucket_samples, fit_segments, "bucket long, parts long, sizes array<int>"
    )
    with_sizes = hot_lines.join(
        segment_sizes.withColumn("part", _explode_parts()).drop("parts"),
        ["bucket", "part"],
    )
    reindexed = map_rows(
        with_sizes.select(*POSITION_COLUMNS, "line", "bucket", "sizes"),
        reindex_lines,
        f"{POSITION_SCHEMA}, line string, length int, entries array<long>",
    )
    aggregates = {
        "size": (F.sum, "one"),
        "total": (F.sum, "length"),
        "any": (F.max, "is_indexed"),
    }
    exploded = _explode_entries(reindexed).withColumn("one", F.lit(1))
    with_stats = with_group_totals(exploded, "bucket", "variant", **aggregates)
    num_parts = _num_parts(*map(F.col, aggregates)).alias("parts")
    return with_stats.select(
        *POSITION_COLUMNS, "bucket", "is_indexed", num_parts, "line"
    ).dropna(subset="parts")


def _explode_entries(lines: DataFrame) -> DataFrame:
    return lines.withColumn("entry", F.explode("entries")).withColumns(
        {"bucket": F.shiftright("entry", 1), "is_indexed": F.col("entry") % 2 == 1}
    )


def _num_parts(size: Column, total_chars: Column, has_segment: Column) -> Column:
    """Return the number of parts to split a bucket into, or null if it has no pairs to compare.

    The count grows with the square root of the bucket size, which balances line replication
    against the work per task.
    """
    num_parts = F.greatest(
        F.floor(F.sqrt(size) / 8), F.ceil(total_chars / MAX_PART_CHARACTERS)
    )
    return F.when(has_segment & (size > 1), num_parts)


def _with_part(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "part", F.pmod(F.xxhash64("variant", "number"), F.col("parts"))
    )


def _explode_parts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("parts") - 1))


def _hash_sample_filter(sample_step: Column) -> Column:
    return F.pmod(F.xxhash64("number", "variant"), sample_step) == 0


def _verify_tile(rows: list[TileLine], max_edits: int) -> Iterator[tuple]:
    """Yield positions of lines with an earlier match, short-circuiting to avoid listing all pairs."""
    lines = [row.line for row in rows]
    parts = np.array([row.part for row in rows])
    is_indexed = np.array([row.is_indexed for row in rows])
    lengths = np.array([len(line) for line in lines])
    sig_low, sig_high = np.array([bigram_signature(line) for line in lines]).T.copy()
    for i, row in enumerate(rows[1:], 1):
        hamming_distances = np.bitwise_count(
            sig_low[:i] ^ sig_low[i]
        ) + np.bitwise_count(sig_high[:i] ^ sig_high[i])
        candidates = np.flatnonzero(
            hamming_distances <= SIGNATURE_BITS_PER_EDIT * max_edits
        )
        if not len(candidates):
            continue
        candidates = candidates[
            (parts[candidates] == row.other)
            & (is_indexed[candidates] | row.is_indexed)
            & (np.abs(lengths[candidates] - lengths[i]) <= max_edits)
        ]
        ranked_candidates = candidates[
            np.argsort(hamming_distances[candidates], kind="stable")
        ]
        if any(
            is_within_edit_distance(lines[j], row.line, max_edits)
            for j in ranked_candidates
        ):
            yield row.order, row.variant, row.number
