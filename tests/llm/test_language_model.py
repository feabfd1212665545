import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import queries
from spendscope.llm.context_tree import compute_ngram_probabilities
from spendscope.llm.language_model import BOUNDARY, NGRAMS_PER_BATCH, score_documents
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_by_key, rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_lowercase_bytes,
    create_edge_case_documents_df,
    read_table_rows,
)

UNIGRAM_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def compute_expected_unigram_rows(input_rows: list[tuple]) -> list[tuple]:
    """Compute the expected unigram baseline columns for ``(doc_id, text, held_out)`` rows."""
    tokenized_docs = [
        [*to_lowercase_bytes(text).split(), None] for _, text, _ in input_rows
    ]
    counts = Counter(
        token
        for tokens, row in zip(tokenized_docs, input_rows)
        if not row[2]
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for tokens, (doc_id, _, held_out) in zip(tokenized_docs, input_rows)
    ]


def iter_bit_contexts(text: str, depth: int):
    padded = BOUNDARY * depth + to_lowercase_bytes(text) + BOUNDARY
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        yield from (
            (bits[:n], padded[offset - depth : offset], bits[n]) for n in range(8)
        )


def weighted(seen: list[tuple[bytes, str]]) -> Fraction:
    """Compute the reference context tree weighting (CTW) probability of ``(context, bit)`` pairs."""
    kt_estimate, counts = Fraction(1), Counter()
    for _, bit in seen:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
    if not seen or not seen[0][0]:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in seen:
        children[context[-1]].append((context[:-1], bit))
    return (kt_estimate + math.prod(map(weighted, children.values()))) / 2


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_reference_ctw_conditional_probabilities(spread_spark, depth):
    train_texts = ["abab abab", "Abba é", "", "abab abab", "b" * 30]
    held_out_texts = ["abab", "zeb", ""]
    observations = defaultdict(list)
    for prefix, context, bit in (
        item for text in train_texts for item in iter_bit_contexts(text, depth)
    ):
        observations[prefix].append((context, bit))

    def compute_expected_score(text):
        return sum(
            math.log10(
                weighted([*observations[prefix], (context, bit)])
                / weighted(observations[prefix])
            )
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )

    texts = dict(enumerate([*train_texts, *held_out_texts]))
    input_df = create_documents_df(spread_spark, texts.items())
    result_df = score_documents(
        input_df, F.col("doc_id") >= len(train_texts), depth, block_bytes=70
    )
    expected = {doc_id: compute_expected_score(text) for doc_id, text in texts.items()}
    assert collect_by_key(result_df, "doc_id", "score") == pytest.approx(
        expected, rel=1e-9
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    ngram_counts = {0x0161: 10**12, 0x0162: 3, 0x0261: 1, 0x0263: 10**9}
    counts_df = make_df(
        spark,
        "gram long, count long",
        [(n, ngram_counts.get(n, 0)) for n in range(3 * 256)],
    )
    log10_probs = values(
        compute_ngram_probabilities(counts_df, 1).orderBy("gram"), "log10"
    )
    assert (10 ** np.reshape(log10_probs, (3, 256))).sum(axis=1) == pytest.approx(
        [1, 1, 1]
    )


def test_sample_matches_unigram_baseline_and_has_low_bits_per_byte(spark, sample_dir):
    result_rows = queries.language_model_scores(spark, sample_dir).collect()
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    input_rows = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 10 == 0)
        for doc_id, text in documents
    ]
    assert_same_rows(
        [row[:6] for row in result_rows], compute_expected_unigram_rows(input_rows)
    )
    assert np.median([row.bits_per_byte for row in result_rows if row.held_out]) < 2.6


def test_handles_edge_case_rows(spark):
    multi_batch_rows = [(n, "ab " * (NGRAMS_PER_BATCH // 3 + n)) for n in (20, 21, 22)]
    result_rows = score_documents(
        create_edge_case_documents_df(spark, multi_batch_rows), F.col("doc_id") < 2
    ).collect()
    input_rows = [
        (doc_id, text, doc_id is not None and doc_id < 2)
        for doc_id, text, *_ in [*EDGE_CASE_ROWS, *multi_batch_rows]
    ]
    assert_same_rows(
        [row[:6] for row in result_rows], compute_expected_unigram_rows(input_rows)
    )
    scores = {row.doc_id: row.score for row in result_rows}
    assert scores[1] == scores[2] > scores[4] == scores[5] > -math.inf
    assert scores[20] - scores[21] == pytest.approx(scores[21] - scores[22], rel=1e-3)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result_df = score_documents(
        create_documents_df(spark, [(1, "abc d")]), F.lit(True), depth=1
    )
    assert_same_rows(
        rows(result_df, *UNIGRAM_COLUMNS, "bits_per_byte"),
        [(1, True, 3, 0, 0, 0.0, 8.0)],
    )


def test_handles_empty_input(spark):
    assert (
        score_documents(create_documents_df(spark, []), F.lit(False), depth=1).collect()
        == []
    )
