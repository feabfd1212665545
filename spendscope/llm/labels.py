"""Label preparation and holdout fold assignment for the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.texts import document_id


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    assigned_fold = F.crc32(document_id().cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per labelled document.

    Rows with a null id or a label other than 0 or 1 are dropped. Multiple labels for the same
    document are averaged.
    """
    raw_labels = labels.select(
        document_id(), F.col(label_col).cast("double").alias("label")
    )
    valid_labels = raw_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0)
    )
    return valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
