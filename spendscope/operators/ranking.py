"""Exact distributed ranking and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.execution import broadcast_if_small, checkpoint
from spendscope.functions.columns import ColumnOrName


def rank_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, and ``group_size``.

    A ``row_number`` window would shuffle a whole group to one task. Instead, rows are
    range-partitioned, numbered within each partition, and offset by the group's row count in the
    preceding partitions.

    ``group_col`` must not contain nulls. End ``order_by`` with a unique key: it makes the ranks
    deterministic and lets Spark split a large number of ties across partitions.
    """
    sort_keys = [group_col, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return rank_presorted(sorted_df, group_col, run=F.spark_partition_id())


def rank_presorted(df: DataFrame, group_col: str, run: Column) -> DataFrame:
    """Add ``rank`` and ``group_size`` to presorted rows without shuffling them.

    Within a group, rows with the same ``run`` value must be contiguous in a single partition, and
    ``run`` values must increase in row order. The rows are checkpointed so that a task retry
    cannot change their order.
    """
    row_id = F.monotonically_increasing_id()
    indexed = checkpoint(df.withColumns({"_run": run, "_slot": row_id}))
    group_window = Window.partitionBy(group_col)
    cumulative_count = F.sum("_rows").over(group_window.orderBy("_run"))
    offsets = (
        indexed.groupBy(group_col, "_run")
        .agg(F.count("*").alias("_rows"), F.max("_slot").alias("_last_slot"))
        .select(
            group_col,
            "_run",
            (cumulative_count - F.col("_last_slot")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return indexed.join(broadcast_if_small(offsets), [group_col, "_run"]).select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias("rank"), "group_size"
    )


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank as the first column.

    Each task emits at most ``k`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")
