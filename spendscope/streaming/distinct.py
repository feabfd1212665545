"""Exact distinct counts for streaming aggregations, which do not support ``count_distinct``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DISTINCT_MARKER = "_first_sighting"


def with_distinct_markers(
    stream_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add a marker row for the first occurrence of each non-null value in a group.

    Markers are null in all other columns, so other aggregates ignore them, while
    :func:`count_distinct_markers` counts them. Each (group, value) pair is a separate state key,
    so a group's full set of values is never materialized.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by([group_col, value_col], use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    pairs_df = stream_df.select(group_col, value_col).dropna()
    # Streaming deduplication shuffles every input row. Deduplicating map-side first prevents a
    # hot customer key from skewing one partition.
    distinct_df = pairs_df.mapInArrow(
        deduplicate_batches, pairs_df.schema
    ).dropDuplicates()
    return stream_df.unionByName(
        distinct_df.withColumn(_DISTINCT_MARKER, F.lit(True)), allowMissingColumns=True
    )


def count_distinct_markers() -> Column:
    """Count distinct values per group using the markers from :func:`with_distinct_markers`."""
    return F.count(_DISTINCT_MARKER)
