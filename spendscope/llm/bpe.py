"""Byte-level BPE encoding and decoding.

Merges are applied per batch rather than per word. Each task deduplicates the words in a batch and
builds an inverted index of adjacent token pairs. It then applies the merge list once, in rank
order: each merge visits only the positions indexed for its pair and reindexes only their
neighbours. Each word is tokenized independently, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import scratch_name
from spendscope.llm.texts import document_text, flatten_bytes, map_texts

# Pre-tokenization pattern for the 50k rank files. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MERGE_BATCH_BYTES = 2**22
DECODE_BATCH_SIZE = 256
NO_MERGE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by ID, with their merge rules. A token's ID is also its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            fields = [line.split() for line in file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in fields}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Reconstruct the merge list from token ranks, rejecting ranks no merge list can produce."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = {np.iinfo(np.int64).max: NO_MERGE}
        for token, rank in ranks.items():
            if len(token) > 1:
                left, right = _find_merge_pair(token, ranks)
                merges[ranks[left] << 32 | ranks[right]] = rank
        pairs = sorted(merges)
        return cls(
            tokens=pa.array(
                [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=np.array(pairs, np.int64),
            merged_ids=np.array([merges[pair] for pair in pairs], np.int32),
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or ``NO_MERGE`` if there is none."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged_ids[indices], NO_MERGE
        )

    def spell(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Decode each list of token IDs to bytes, yielding the results in batches."""
        for start in range(0, len(id_lists), DECODE_BATCH_SIZE):
            batch = id_lists[start : start + DECODE_BATCH_SIZE]
            token_ids = batch.flatten()
            is_in_range = pc.and_(
                pc.greater_equal(token_ids, 0), pc.less(token_ids, len(self.tokens))
            )
            tokens = self.tokens.take(pc.if_else(is_in_range, token_ids, None))
            offsets = np.cumsum(
                [0, *pc.list_value_length(batch).fill_null(0).to_pylist()]
            )
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens, mask=batch.is_null()
            )
            yield pc.binary_join(token_lists, b"")


def encode(
    documents: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column by encoding every match of ``pattern`` in the full ``text``.

    There are no special tokens. Null or empty text produces no IDs, and invalid UTF-8 is replaced
    with U+FFFD. Rows are encoded independently, including duplicates. An existing ``token_ids``
    column is overwritten, other columns are preserved, and empty input gives empty output. Letter
    and number classes follow the Unicode version of the ``regex`` package.
    """
    token_ids = map_texts(
        _make_encoder(vocabulary, pattern),
        document_text(),
        "array<int>",
        MERGE_BATCH_BYTES,
    )
    return documents.withColumn("token_ids", token_ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may not be valid UTF-8.

    The result is null if the list is null or contains a null or unknown ID. An existing ``decoded``
    column is overwritten, other columns are preserved, and empty input gives empty output.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from vocabulary.spell(batch)

    decoded = F.arrow_udf(decode_ids, "binary")(F.col("token_ids").cast("array<int>"))
    return encoded.withColumn("decoded", decoded)


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode` in a single Python worker."""
    encoder = _make_encoder(vocabulary, pattern)
    temp_col = scratch_name("both")

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encoder(texts)
        decoded = pa.concat_arrays(list(vocabulary.spell(token_ids)))
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    return_type = "struct<token_ids: array<int>, decoded: binary>"
    results = map_texts(
        encode_and_decode, document_text(), return_type, MERGE_BATCH_BYTES
    )
    fields = {name: F.col(temp_col)[name] for name in ("token_ids", "decoded")}
    return documents.withColumn(temp_col, results).withColumns(fields).drop(temp_col)


def _make_encoder(
    vocabulary: Vocabulary, pattern: str
) -> Callable[[pa.Array], pa.Array]:
    pre_tokenizer = regex.compile(pattern)
    if pre_tokenizer.groups:
        raise ValueError("The split pattern must have no capturing groups")

    def encode_texts(texts: pa.Array) -> pa.Array:
        word_to_id: dict[str, int] = defaultdict(count().__next__)
        word_ids_by_text = []
        for text in texts:
            words = pre_tokenizer.findall(
                text.as_py().decode(errors="replace"), concurrent=False
            )
            word_ids_by_text.append(
                np.fromiter(map(word_to_id.__getitem__, words), np.int32, len(words))
            )
        distinct_words = pa.array(list(word_to_id), pa.string())
        word_to_id.clear()
        encoded_words = apply_merges(distinct_words, vocabulary).take(
            np.concatenate(word_ids_by_text)
        )
        text_offsets = np.cumsum([0, *map(len, word_ids_by_text)])
        return pa.ListArray.from_arrays(
            encoded_words.offsets.take(text_offsets), encoded_words.values
        )

    return encode_texts


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply the BPE merges and return a list of token IDs for each word.

    Words are stored contiguously as doubly linked lists of tokens, one position per byte. An extra
    ``sentinel`` position terminates both ends of every word and is never merged.
    """
    data, offsets = flatten_bytes(words)
    sentinel = len(data)
    tokens = np.append(vocabulary.byte_ids[data], np.int32(NO_MERGE))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel

    index = PairIndex(sentinel + 1)
    index.update(
        np.arange(sentinel + 1, dtype=np.int32),
        vocabulary.merge_of(tokens, tokens[next_pos]),
    )
    for merged_id, left in index.in_rank_order():
        left = _select_non_overlapping_pairs(left, next_pos)
        right = next_pos[left]
        tokens[left], tokens[right] = merged_id, NO_MERGE
        index.discard(right)
        next_pos[left] = successors = next_pos[right]
        prev_pos[successors] = left
        affected = np.concatenate([left, prev_pos[left]])
        index.update(
            affected, vocabulary.merge_of(tokens[affected], tokens[next_pos[affected]])
        )

    remaining = np.flatnonzero(tokens != NO_MERGE)
    return pa.ListArray.from_arrays(remaining.searchsorted(offsets), tokens[remaining])


class PairIndex:
    """An inverted index from merge rank to the start positions of the matching token pair."""

    def __init__(self, size: int) -> None:
        self._rank_at = np.full(size, NO_MERGE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs now starting at ``positions``, making their earlier postings stale."""
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank == NO_MERGE:
                continue
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._waiting, rank)
            self._postings[rank].append(positions[start:end])

    def discard(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = NO_MERGE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each rank with its sorted current positions, including updates during iteration."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._postings.pop(rank))
            positions.sort()
            is_current = self._rank_at[positions] == rank
            is_current[1:] &= positions[1:] != positions[:-1]
            if is_current.any():
                yield rank, positions[is_current]


def _select_non_overlapping_pairs(
    starts: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Resolve overlaps in runs such as ``aaaaa`` by keeping every other pair from the left."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return starts[(indices - run_start) % 2 == 0]


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Find the pair that merges into ``token`` by applying all lower-rank merges to its bytes."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] >= token_rank:
            raise ValueError(f"Merges of lower rank do not lead to the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]
