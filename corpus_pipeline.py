"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. See
the operators' docstrings for the handling of nulls, empty texts, ties and duplicate rows. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import bpe, queries
from spendscope.llm.frames import stored
from spendscope.llm.line_dedup import drop_repeated_lines
from spendscope.llm.mixing import mix_documents
from spendscope.llm.quality import filter_by_quality_score
from spendscope.llm.simhash import drop_near_duplicates
from spendscope.llm.texts import document_text


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    model = queries.train_quality_model(spark, sf_dir)
    return filter_by_quality_score(docs, model, queries.QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, dropping documents left with no lines."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the lowest id in each connected component."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep the original id."""
    return mix_documents(
        docs, queries.MIX_WEIGHTS, queries.MIX_BUDGET, queries.MIX_MAX_COPIES
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check."""
    decoded_df = bpe.round_trip(docs, queries.load_vocabulary())
    check_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == document_text().cast("binary"),
    }
    return decoded_df.withColumns(check_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
