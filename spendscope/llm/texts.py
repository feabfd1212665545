"""Whole texts as Arrow arrays of UTF-8 bytes, and the columns that are computed from them.

A *word* is a run of anything but ASCII white space. Lower-casing touches A to Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1
CHUNK_BYTES = 2**21
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 64


class BoundedCache(dict):
    """Looks up a function of words, and remembers its results within a bounded space."""

    def __init__(self, function: Callable[[str], object]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, word: str) -> object:
        result = self.function(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result


def document_id() -> Column:
    """The ``doc_id`` column as a long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """The ``text`` column, with null as the empty text."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """A struct that identifies a document and sorts it, even if its id is null or repeated.

    Null ids come last, and different texts under one id are ordered by a hash. Its type is the one
    that it has after being stored, so a join on it leaves the rows grouped by it.
    """
    order = F.coalesce(document_id(), F.lit(MAX_ID))
    key = F.struct(order, F.xxhash64(document_id(), document_text()))
    return key.cast("struct<order: long, variant: long>")


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column,
    returns: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column that ``function`` computes from binary arrays of whole texts, one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, chunk_texts(batch, piece_bytes))

    return F.arrow_udf(apply, returns)(text.cast("binary"))


def chunk_texts(texts: pa.Array, piece_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut an array, between texts, into slices of about ``piece_bytes``."""
    starts = flatten_bytes(texts)[1][:-1]
    cuts = np.flatnonzero(np.diff(starts // piece_bytes, prepend=-1))
    for first, end in pairwise([*cuts, len(texts)]):
        yield texts[first:end]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that bound each text among them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Binary texts with A to Z in lower case."""
    return pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(pa.binary())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and for each word the index of its text."""
    split = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = split.flatten().view(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(split).filter(is_word).to_numpy(),
    )


def word_count(text: Column) -> Column:
    """The number of words in a text that is not null."""

    def count(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        may_start = np.concatenate([[True], is_space])
        may_start[offsets] = True
        starts = np.flatnonzero(may_start[:-1] & ~is_space)
        return pa.array(np.diff(np.searchsorted(starts, offsets)), pa.int64())

    return map_texts(count, text, "long")


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """An Arrow array of equally long lists as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
