"""Helpers for building small literal DataFrames and filling in missing report labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendscope.schemas import TEXT, struct


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so downstream jobs don't need a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_labels(
    report: DataFrame,
    label_column: str,
    labels: Sequence[str],
    zero_columns: Sequence[str],
) -> DataFrame:
    """Add a row for each missing label, with 0 in ``zero_columns`` and null in the others."""
    rows = [{label_column: label} for label in labels]
    all_labels = create_small_dataframe(
        report.sparkSession, rows, struct(**{label_column: TEXT})
    )
    return all_labels.join(report, label_column, "left").fillna(0, list(zero_columns))
