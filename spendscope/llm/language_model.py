"""Language-model scoring of documents: byte-level context-tree weighting and a unigram baseline.

Both models grow with the corpus, so neither is broadcast. Instead, documents are materialized in
blocks of bounded size. Each block emits its distinct words and byte n-grams with their training
counts. The models are built from these counts, and each block is joined with only the model entries
it needs. Only block vocabularies are shuffled, never texts or a row per token or byte, and even the
most frequent word has just one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numbers import total
from spendscope.llm.context_tree import compute_ngram_probabilities
from spendscope.llm.frames import stored, materialize_bucketed
from spendscope.llm.texts import (
    document_id,
    document_text,
    flatten_bytes,
    lower_ascii,
    chunk_texts,
    split_words,
)

DEFAULT_DEPTH = 3
MAX_DEPTH = 6
SMOOTHING = 0.1
BLOCK_BYTES = 2**24
# Estimated per-row overhead, excluding the text.
ROW_BYTES = 64
NGRAMS_PER_BATCH = 2**19

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"

SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
    "score double, n_bytes long"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    depth: int = DEFAULT_DEPTH,
    smoothing: float = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document's full text.

    ASCII is lowercased first. Returns one row per input row, with ``doc_id``, ``held_out`` and:

    ``score``, ``bits_per_byte``
        the log10 probability of the text's bytes and end-of-sequence (EOS) marker under context
        trees ``depth`` bytes deep, and the corresponding code length per symbol.
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
        the token count (words plus EOS), the in-vocabulary token count, the total training token
        count, and the log10 probability under a unigram model with additive ``smoothing``.

    A null or empty text is scored as EOS alone. Without training data, a byte costs eight bits. A
    null ``held_out`` is treated as false. Duplicate rows are all counted, and identical texts get
    identical scores. Extra columns are ignored; empty input gives empty output.
    """
    if not 0 <= depth <= MAX_DEPTH or smoothing <= 0:
        raise ValueError(
            f"depth must lie in 0..{MAX_DEPTH} and smoothing must be positive"
        )
    texts = documents.select(
        document_id(),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        document_text().cast("binary").alias("text"),
    )
    blocks = materialize_bucketed(
        texts.withColumn("block", _block(block_bytes)), "blocks", "block"
    )
    term_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_terms(block, depth),
        "block long, word binary, gram long, count long",
    )
    term_counts = stored(term_counts, "block-vocabularies")

    word_counts = stored(_lookup_word_counts(term_counts), "word-counts")
    eos_count = blocks.filter(~F.col("held_out")).count()
    num_words, vocab_size = (
        word_counts.filter("is_first").agg(total("count"), F.count("*")).first()
    )
    train_tokens = num_words + eos_count
    normalizer = train_tokens + smoothing * (vocab_size + (eos_count > 0) + 1)
    model_entries = word_counts.drop("is_first").unionByName(
        _lookup_ngram_probabilities(term_counts, depth), allowMissingColumns=True
    )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        lowered = lower_ascii(block["text"].combine_chunks())
        known_words = entries.select(["word", "count"]).drop_null()
        known_ngrams = entries.select(["gram", "log10"]).drop_null()
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                **_unigram_scores(
                    lowered, known_words, eos_count, smoothing, normalizer
                ),
                "score": _byte_scores(lowered, known_ngrams, depth),
                "n_bytes": pc.binary_length(lowered).cast(pa.int64()),
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(model_entries.groupBy("block"))
    return cogrouped.applyInArrow(score_block, SCORE_SCHEMA).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def _block(block_bytes: int) -> Column:
    """Assign rows to blocks of about ``block_bytes`` within each partition, without a shuffle."""

    def assign_block_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_seen = 0
        for lengths in batches:
            end_offsets = bytes_seen + np.cumsum(lengths.to_numpy(), dtype=np.int64)
            bytes_seen = end_offsets.max(initial=bytes_seen)
            yield pa.array(end_offsets // block_bytes)

    block_index = F.arrow_udf(assign_block_indices, "long").asNondeterministic()(
        F.length("text") + ROW_BYTES
    )
    return F.shiftleft(F.spark_partition_id().cast("long"), 32) + block_index


def _lookup_word_counts(term_counts: DataFrame) -> DataFrame:
    """Return global training counts of each block's known words; ``is_first`` flags one row per word."""
    word_window = Window.partitionBy("word")
    word_counts = term_counts.filter(F.isnotnull("word")).select(
        "block",
        "word",
        F.sum("count").over(word_window).alias("count"),
        (F.col("block") == F.min("block").over(word_window)).alias("is_first"),
    )
    return word_counts.filter(F.col("count") > 0)


def _lookup_ngram_probabilities(term_counts: DataFrame, depth: int) -> DataFrame:
    block_ngrams = term_counts.filter(F.isnotnull("gram"))
    counts = stored(
        block_ngrams.groupBy("gram").agg(F.sum("count").alias("count")), "gram-counts"
    )
    return block_ngrams.select("block", "gram").join(
        compute_ngram_probabilities(counts, depth), "gram"
    )


def _count_block_terms(block: pa.Table, depth: int) -> pa.Table:
    """Return a block's distinct words and n-grams with their counts in its training texts."""
    partial_counts = {"word": [], "gram": []}
    for is_training in (True, False):
        texts = block["text"].filter(pc.not_equal(block["held_out"], is_training))
        for chunk in chunk_texts(lower_ascii(texts.combine_chunks())):
            partial_counts["word"].append(
                _count_keys(split_words(chunk)[0], is_training)
            )
            partial_counts["gram"] += [
                _count_keys(ngrams, is_training)
                for ngrams, _ in _iter_ngrams(chunk, depth)
            ]
    merged = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns({"key": name, "count_sum": "count"})
        for name, tables in partial_counts.items()
    )
    term_counts = pa.concat_tables(merged, promote_options="default")
    return term_counts.append_column(
        "block", pa.repeat(block["block"][0], len(term_counts))
    )


def _count_keys(keys: pa.Array | np.ndarray, is_training: bool) -> pa.Table:
    values, counts = pc.value_counts(keys).flatten()
    return pa.table({"key": values, "count": pc.multiply(counts, int(is_training))})


def _iter_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of ``(ngrams, text_indices)``, with one n-gram per byte and EOS."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(BOUNDARY * depth, texts, BOUNDARY, b"")
    )
    is_target = np.ones(len(data), bool)
    is_target[offsets[:-1, None] + np.arange(depth)] = False
    for start in range(depth, len(data), NGRAMS_PER_BATCH):
        end = min(start + NGRAMS_PER_BATCH, len(data))
        ngrams = np.zeros(end - start, np.int64)
        for lag in range(depth, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, end))
        )
        yield ngrams[is_target[start:end]], text_indices[is_target[start:end]]


def _byte_scores(texts: pa.Array, ngram_probs: pa.Table, depth: int) -> np.ndarray:
    vocab = ngram_probs["gram"].combine_chunks()
    log_probs = ngram_probs["log10"].to_numpy()
    scores = np.zeros(len(texts))
    for ngrams, text_indices in _iter_ngrams(texts, depth):
        np.add.at(
            scores, text_indices, log_probs[pc.index_in(ngrams, vocab).to_numpy()]
        )
    return scores


def _unigram_scores(
    texts: pa.Array,
    word_counts: pa.Table,
    eos_count: int,
    smoothing: float,
    normalizer: float,
) -> dict[str, np.ndarray]:
    vocab = word_counts["word"].combine_chunks()
    counts = np.append(word_counts["count"].to_numpy(), 0)
    log_probs = np.log10((counts + smoothing) / normalizer)
    eos_log_prob = math.log10((eos_count + smoothing) / normalizer)
    totals = []
    for chunk in chunk_texts(texts):
        words, text_indices = split_words(chunk)
        word_ids = pc.index_in(words, vocab).fill_null(len(vocab)).to_numpy()
        totals.append(
            [
                np.bincount(text_indices, minlength=len(chunk)) + 1,
                np.bincount(text_indices[counts[word_ids] > 0], minlength=len(chunk))
                + (eos_count > 0),
                np.bincount(text_indices, log_probs[word_ids], minlength=len(chunk))
                + eos_log_prob,
            ]
        )
    return dict(
        zip(("n_tokens", "n_known", "base_score"), map(np.concatenate, zip(*totals)))
    )
