"""Toxicity scoring on deobfuscated text.

Leetspeak, spacing and repetition are normalized first (see ``deobfuscation``). A few words can
make a document of any length toxic, so scoring uses the highest-scoring words rather than an
average. Word scores come from a lexicon of words and stems learned from the labels, and a
logistic regression converts the top scores into a probability.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.execution import broadcast_if_small
from spendscope.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    fit_character_model,
    deobfuscate_text,
)
from spendscope.llm.frames import (
    ROWS_PER_BATCH,
    map_rows,
    stored,
    get_shuffle_partitions,
)
from spendscope.llm.labels import binary_labels
from spendscope.llm.texts import (
    BoundedCache,
    document_id,
    document_text,
    map_texts,
    split_words,
)

MAX_TRAINING_DOCUMENTS = 30_000
MAX_LEXICON_TERMS = 20_000

STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 64
TOP_WORD_COUNT = 3
NUM_FEATURES = TOP_WORD_COUNT + 3
# Discount a term's toxic rate by this many standard errors, as rare terms can score high by chance.
WILSON_Z_SCORE = 3.0
L2_PENALTY = 0.001
DOCUMENTS_PER_BATCH = 2000
# The empty stem matches every word.
ANY_WORD = ""


class Lexicon:
    """Words and stems associated with toxic documents.

    A term has one occurrence per distinct matching word in a document. ``counts`` maps each term
    to its ``(toxic, total)`` occurrences, and ``base_rate`` is the overall fraction of occurrences
    that are in toxic documents.
    """

    def __init__(self, counts: dict[str, tuple[int, int]], base_rate: float) -> None:
        self.counts, self.base_rate = counts, base_rate
        self._listed = pa.array(list(counts), pa.string())
        self._listed_terms = BoundedCache(
            lambda word: tuple(filter(counts.__contains__, _extract_terms(word)))
        )

    def evidence(
        self, deobfuscated_texts: pa.Array, training_labels: Iterable[int] | None = None
    ) -> np.ndarray:
        """Return features per text: top word scores, scaled score sum, log length and a bias of 1.

        For training texts, pass ``training_labels`` to exclude each text's own occurrences from
        the counts (leave-one-out). Otherwise target leakage would make every rare word in a toxic
        text look predictive.
        """
        words, text_indices = split_words(deobfuscated_texts)
        words = words.view(pa.string())
        is_match = self._have_listed_terms(words)
        matched_words = words.filter(is_match).to_pylist()
        offsets = text_indices[is_match].searchsorted(
            np.arange(len(deobfuscated_texts) + 1)
        )
        matches_by_text = (matched_words[start:end] for start, end in pairwise(offsets))
        word_counts = np.bincount(text_indices, minlength=len(deobfuscated_texts))
        return np.array(
            list(
                map(
                    self._weigh,
                    matches_by_text,
                    word_counts,
                    training_labels or repeat(None),
                )
            )
        )

    def _have_listed_terms(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        terms = [
            pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
            for length in STEM_LENGTHS
        ]
        terms.append(pc.binary_join_element_wise(encoded.dictionary, " ", ""))
        in_lexicon = pc.is_in(pa.concat_arrays(terms), self._listed).to_numpy(
            zero_copy_only=False
        )
        return in_lexicon.reshape(len(terms), -1).any(axis=0)[
            encoded.indices.to_numpy()
        ]

    def _weigh(
        self, matched_words: list[str], num_words: int, training_label: int | None
    ) -> list[float]:
        term_counts = Counter(
            term for word in set(matched_words) for term in self._listed_terms[word]
        )
        lifts = {}
        for term, count in term_counts.items():
            toxic, total = self.counts[term]
            if training_label is not None:
                toxic = toxic - count * training_label
                total = max(total - count, 1)
            lifts[term] = max(_wilson_lower_bound(toxic, total) - self.base_rate, 0.0)
        word_scores = [
            max(map(lifts.get, self._listed_terms[word])) for word in matched_words
        ]
        top_scores = heapq.nlargest(
            TOP_WORD_COUNT, word_scores + [0.0] * TOP_WORD_COUNT
        )
        return [
            *top_scores,
            sum(word_scores) / math.sqrt(num_words + 1),
            math.log1p(num_words),
            1.0,
        ]


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray

    def score_text(self, text: Column) -> Column:
        """Return the probability that a text is toxic. The text must not be null."""
        deobfuscator = Deobfuscator(self.characters)
        lexicon = self.lexicon
        weights = self.weights

        def score(texts: pa.Array) -> pa.Array:
            features = lexicon.evidence(deobfuscator.restore_all(texts))
            return pa.array(_sigmoid((features * weights).sum(axis=1)))

        return map_texts(score, text, "double")


def score_toxicity(
    documents: DataFrame, labels: DataFrame, label_col: str = "toxic"
) -> DataFrame:
    """Train on the labelled documents and return ``(doc_id, score)`` for every input row.

    The score estimates the probability of label 1 and depends only on the full text, so identical
    texts get the same score. Null text is treated as empty. If there are no usable labels, every
    score is 0. Extra columns are ignored, and empty input produces empty output.
    """
    model = fit_toxicity(documents, labels, label_col)
    return documents.select(
        document_id(), model.score_text(document_text()).alias("score")
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_LEXICON_TERMS,
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on a labelled sample.

    Up to ``max_training_documents`` documents are sampled by ID hash. The lexicon keeps the
    ``max_terms`` highest-scoring terms.
    """
    character_model = fit_character_model(documents)
    training_df = _sample_training_texts(
        documents, binary_labels(labels, label_col), max_training_documents
    )
    deobfuscated_df = training_df.select(
        deobfuscate_text(F.col("text"), character_model).alias("text"), "label"
    )
    deobfuscated_df = stored(deobfuscated_df, "toxicity-training")
    lexicon = _learn_lexicon(deobfuscated_df, max_terms)

    def build_leave_one_out_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        while batch := list(islice(rows, ROWS_PER_BATCH)):
            texts, batch_labels = zip(*batch)
            yield from zip(
                np.column_stack(
                    [lexicon.evidence(pa.array(texts), batch_labels), batch_labels]
                ).tolist()
            )

    examples = map_rows(
        deobfuscated_df, build_leave_one_out_examples, "example array<double>"
    ).toArrow()
    matrix = np.array(sorted(examples["example"].to_pylist())).reshape(
        -1, NUM_FEATURES + 1
    )
    return ToxicityModel(
        character_model, lexicon, _fit_logistic(matrix[:, :-1], matrix[:, -1])
    )


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``limit`` IDs, deduplicated by text."""
    sample = broadcast_if_small(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = documents.select(document_id(), document_text().alias("text")).join(
        sample, "doc_id"
    )
    text_per_id = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    distinct_texts = text_per_id.groupBy("text").agg(
        F.round(F.avg("label")).cast("int").alias("label")
    )
    return distinct_texts.repartition(get_shuffle_partitions(documents), "text")


def _learn_lexicon(deobfuscated_df: DataFrame, max_terms: int) -> Lexicon:
    def count_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        while batch := list(islice(rows, DOCUMENTS_PER_BATCH)):
            counts_by_label = [Counter(), Counter()]
            for text, label in batch:
                counts_by_label[label].update(set(text.split()))
            for label, word_counts in enumerate(counts_by_label):
                term_counts = Counter({ANY_WORD: word_counts.total()})
                for word, count in word_counts.items():
                    for term in _extract_terms(word):
                        term_counts[term] += count
                yield from (
                    (term, count * label, count) for term, count in term_counts.items()
                )

    partial_counts = map_rows(
        deobfuscated_df, count_terms, "term string, toxic long, total long"
    )
    total_counts = (
        partial_counts.groupBy("term")
        .sum("toxic", "total")
        .toDF(*partial_counts.columns)
    )
    terms = stored(total_counts.filter("toxic > 1"), "toxic-terms")
    overall = terms.filter(F.col("term") == ANY_WORD).first()
    base_rate = overall.toxic / overall.total if overall else 0.0
    # Keep terms whose lower bound exceeds the base rate with one non-toxic occurrence left out.
    lower_bound = _wilson_lower_bound(
        F.col("toxic"), F.greatest(F.col("total") - 1, "toxic")
    )
    top_terms = (
        terms.filter(lower_bound > base_rate)
        .orderBy(lower_bound.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return Lexicon(
        {term: (toxic, total) for term, toxic, total in top_terms}, base_rate
    )


def _extract_terms(word: str) -> list[str]:
    """Return the word, marked by a trailing space, and its stems (only stems if it is too long)."""
    stems = [word[:length] for length in STEM_LENGTHS if length <= len(word)]
    return [word + " ", *stems] if len(word) <= MAX_WORD_LENGTH else stems


def _wilson_lower_bound(toxic: float | Column, total: float | Column) -> float | Column:
    """Return the lower bound of the Wilson score interval for ``toxic / total``."""
    spread = (toxic / total * (total - toxic) + WILSON_Z_SCORE**2 / 4) ** 0.5
    return (toxic + WILSON_Z_SCORE**2 / 2 - WILSON_Z_SCORE * spread) / (
        total + WILSON_Z_SCORE**2
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression on a small feature matrix using Newton's method."""
    weights = np.zeros(features.shape[1])
    if not labels.any():
        return np.append(weights[:-1], -np.inf)
    for _ in range(50):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + L2_PENALTY * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        weights -= np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights
