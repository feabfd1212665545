"""Caching and aggregation helpers shared by the iterative training algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from spendscope.functions.columns import ColumnOrName, as_column

# Partial sums up to this total size are reduced on the driver, avoiding a shuffle on each pass.
MAX_FETCHED_BYTES = 64 * 2**20


def cache_uncompressed(rdd: RDD) -> RDD:
    """Persist an RDD of arrays uncompressed to avoid decompressing it on every pass."""
    return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def cache_partition_arrays(rows: DataFrame, columns: Sequence[ColumnOrName]) -> RDD:
    """Cache the columns as one 2D array of doubles per partition.

    The columns must not contain nulls. The caller is responsible for unpersisting the result.
    """
    num_cols = len(columns)

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(
                [col.to_numpy(zero_copy_only=False) for col in batch.columns]
            )
            yield pa.record_batch([pa.array([matrix.tobytes()])], ["packed"])

    def deserialize_partition(partition: Iterable[Row]) -> Iterator[np.ndarray]:
        yield np.frombuffer(b"".join(row.packed for row in partition)).reshape(
            -1, num_cols
        )

    numeric_df = rows.select(*(as_column(column).cast("double") for column in columns))
    packed_df = numeric_df.toDF(*map(str, range(num_cols))).mapInArrow(
        serialize_batches, "packed binary"
    )
    return cache_uncompressed(packed_df.rdd.mapPartitions(deserialize_partition))


def sum_arrays(arrays: RDD, size: int) -> np.ndarray:
    """Return the element-wise sum of an RDD with one array of ``size`` doubles per partition."""
    if arrays.getNumPartitions() * size * np.dtype(float).itemsize <= MAX_FETCHED_BYTES:
        return arrays.reduce(np.add)
    return arrays.treeReduce(np.add)
