"""Shared DataFrame utilities for materialization, skew handling and per-partition row mapping."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendscope.execution import unique_work_dir

ROWS_PER_BATCH = 256
MAX_BUCKETS = 100_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared work directory and read it back.

    Like a checkpoint, it survives executor loss, but it is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = unique_work_dir(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, purpose: str, key: str) -> DataFrame:
    """Materialize like :func:`stored`, bucketed so grouping or joining on ``key`` needs no shuffle."""
    spark = df.sparkSession
    table_name = scratch_name("bucketed")
    writer = df.write.bucketBy(min(get_shuffle_partitions(df), MAX_BUCKETS), key)
    writer.saveAsTable(
        table_name, "parquet", path=unique_work_dir(spark, purpose), compression="zstd"
    )
    table = spark.table(table_name)
    # The catalog entry is no longer needed. The table is external, so dropping it keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return table


def scratch_name(purpose: str) -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown and column pruning so downstream branches can reuse one shuffle.

    Spark would otherwise plan a narrower shuffle per branch, but it never optimizes past ``observe``.
    """
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return df.observe(scratch_name("unpruned"), *map(F.count, quoted_columns))


def find_hot_keys(
    rows: DataFrame, key: str, max_keys: int, min_rows: int
) -> DataFrame | None:
    """Return keys whose row count exceeds both ``min_rows`` and ``total / max_keys``, or None.

    There are always fewer than ``max_keys`` such keys, so the result carries a broadcast hint.
    """
    counts = rows.groupBy(key).count()
    threshold = counts.agg(F.sum("count") / max_keys).scalar()
    hot_keys = counts.where(
        F.col("count") > F.greatest(threshold, F.lit(min_rows))
    ).select(key)
    collected = hot_keys.toArrow()
    return (
        F.broadcast(rows.sparkSession.createDataFrame(collected))
        if len(collected)
        else None
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to avoid skew.

    Each aggregate is ``(function, column)``, where the function (sum, min or max) can merge its own
    partial results. Rows are salted by ``salt_by``, and only one partial row per key and salt
    reaches the final aggregation. The key must not be null.
    """
    salt_col = scratch_name("salt")
    salted = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows)))
    )
    partials = salted.groupBy(key, salt_col).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    window = Window.partitionBy(key)
    totals = partials.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(totals, [key, salt_col]).drop(salt_col)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, streaming its rows in order as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, len(batch), ROWS_PER_BATCH):
                columns = batch.slice(offset, ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while rows := [row for _, row in zip(range(ROWS_PER_BATCH), results)]:
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, output_schema)
