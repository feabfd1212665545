"""Queries that run the operators with production settings on the tables in a source directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.errors import ConfigurationError
from spendscope.llm import bpe
from spendscope.llm.chat import format_conversations, turns_to_events
from spendscope.llm.exact_dedup import find_exact_duplicates
from spendscope.llm.labels import in_fold
from spendscope.llm.language_model import score_documents
from spendscope.llm.line_dedup import dedup_lines
from spendscope.llm.mixing import plan_mix
from spendscope.llm.neighbours import nearest_neighbours
from spendscope.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from spendscope.llm.simhash import find_near_duplicates
from spendscope.llm.toxicity import score_toxicity

RANK_FILE = "byte_bpe_50k.tiktoken"

# Each model's hold-out fold, as (remainder, divisor).
QUALITY_HOLD_OUT = (1, 3)
TOXICITY_HOLD_OUT = (2, 4)
LANGUAGE_MODEL_HOLD_OUT = (0, 10)
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2

QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5

# DuckDB SQL equivalent of :func:`exact_dedup`.
EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(source_dir, f"{name}.parquet"))


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, or else ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    return bpe.Vocabulary.from_file(os.path.join(vocab_dir, RANK_FILE))


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return dedup_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    documents = read_table(spark, source_dir, "documents")
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(documents, load_vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth embedding."""
    embeddings = read_table(spark, source_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents")).drop(
        "identity"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    is_held_out = in_fold(*QUALITY_HOLD_OUT)
    labels = read_table(spark, source_dir, "labels").filter(~is_held_out)
    scores = score_quality(read_table(spark, source_dir, "documents"), labels)
    return _scores_to_predictions(scores, is_held_out, QUALITY_THRESHOLD)


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Train the model used by :func:`quality_scores` so it can be applied to other documents."""
    labels = read_table(spark, source_dir, "labels").filter(~in_fold(*QUALITY_HOLD_OUT))
    return fit_quality_model(
        compute_text_statistics(read_table(spark, source_dir, "documents")), labels
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    documents = read_table(spark, source_dir, "documents")
    plan = plan_mix(documents, MIX_WEIGHTS, MIX_BUDGET, MIX_MAX_COPIES)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter of the labels."""
    is_held_out = in_fold(*TOXICITY_HOLD_OUT)
    labels = read_table(spark, source_dir, "labels").filter(~is_held_out)
    scores = score_toxicity(read_table(spark, source_dir, "documents"), labels)
    return _scores_to_predictions(scores, is_held_out, TOXICITY_THRESHOLD)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 90% of the corpus."""
    documents = read_table(spark, source_dir, "documents")
    return score_documents(documents, in_fold(*LANGUAGE_MODEL_HOLD_OUT))


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render each conversation for training, along with its loss mask spans."""
    return format_conversations(
        turns_to_events(read_table(spark, source_dir, "conversations"))
    )


def _scores_to_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
