"""Posting deduplication and change data capture (CDC) operators.

The latest record per key is selected by aggregation rather than a window function, so each task
deduplicates its own partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.execution import checkpoint, fits_broadcast
from spendscope.functions.numbers import money_sum
from spendscope.operators.key_sets import KeySet, join_sides

DELETE = "DELETE"


def is_deletion() -> Column:
    """Return whether a change log entry is a delete. All other entries are upserts."""
    return F.col("update_kind").eqNullSafe(DELETE)


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the row with the highest sequence number for each key."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), sequence_col).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def latest_postings(transactions: DataFrame) -> DataFrame:
    """Return the latest posting for each transaction, with its posting count in ``postings``.

    Timestamp ties are broken by the remaining columns, so the result is independent of row order.
    Rows with a null ID cannot be matched and are all retained.
    """
    return deduplicate_postings(transactions).drop("posted_total")


def deduplicate_postings(
    transactions: DataFrame, null_id_df: DataFrame | None = None
) -> DataFrame:
    """Return :func:`latest_postings` plus ``posted_total``, the sum of a transaction's postings.

    Pass the transactions with a null ID as ``null_id_df`` to avoid a second scan.
    """
    key = "transaction_id"
    timestamp_col = "created_timestamp"
    if null_id_df is None:
        null_id_df = transactions.filter(F.isnull(key))
    value_cols = [
        column for column in transactions.columns if column not in (key, timestamp_col)
    ]
    latest_df = (
        transactions.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.max(F.struct(timestamp_col, *value_cols)).alias("latest"),
            F.count("*").alias("postings"),
            money_sum("transaction_amount").alias("posted_total"),
        )
        .select(key, "latest.*", "postings", "posted_total")
    )
    single_posting_cols = {
        "postings": F.lit(1),
        "posted_total": F.col("transaction_amount"),
    }
    return null_id_df.withColumns(single_posting_cols).unionByName(latest_df)


def apply_updates(table: DataFrame, change_log: DataFrame, key: str) -> DataFrame:
    """Merge a change log into a table, applying the latest upsert or delete for each key.

    Rows whose key is null or absent from the log are unchanged.
    """
    unchanged_df = KeySet(change_log, key).drop(table)
    return unchanged_df.unionByName(
        current_rows(change_log, key).select(*table.columns)
    )


def current_rows(change_log: DataFrame, key: str) -> DataFrame:
    """Return the latest log entry per key, excluding keys whose latest entry is a delete."""
    return latest_per_key(change_log, [key], "update_id").filter(~is_deletion())


def build_scd2_history(table: DataFrame, change_log: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history of end-of-day states, valid over ``[valid_from, valid_to)``.

    ``table`` has one row per key and supplies the initial versions, whose ``valid_from`` is null.
    Current versions have a null ``valid_to`` and match :func:`apply_updates`. The highest
    ``update_id`` so far determines each end-of-day state. A key has no version while deleted.
    """
    dated_changes = change_log.withColumn("valid_from", F.to_date("updated_at"))
    history_window = Window.partitionBy(key).orderBy("valid_from")
    return (
        latest_per_key(dated_changes, [key, "valid_from"], "update_id")
        .unionByName(table, allowMissingColumns=True)
        .withColumn("newest_so_far", F.max("update_id").over(history_window))
        .filter(F.col("update_id").eqNullSafe(F.col("newest_so_far")))
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .filter(~is_deletion())
        .select(*table.columns, "valid_from", "valid_to")
    )


def join_version_as_of(
    df: DataFrame, as_of: Column, versions: DataFrame, key: str
) -> DataFrame:
    """Add ``version``: the key's :func:`build_scd2_history` record valid on ``as_of``, or null.

    A key has at most one version per day, so its history is collected into a single array and the
    join never duplicates rows.
    """
    version_struct = F.struct(*versions.drop(key).columns)
    histories = checkpoint(
        versions.groupBy(key).agg(F.collect_list(version_struct).alias("_history"))
    )
    left, right, join_keys = join_sides(df, histories, key, fits_broadcast(versions))

    def is_effective(version: Column) -> Column:
        has_started = F.coalesce(version["valid_from"], as_of) <= as_of
        return has_started & (
            version["valid_to"].isNull() | (version["valid_to"] > as_of)
        )

    version = F.get(F.filter("_history", is_effective), 0)
    return left.join(right, join_keys, "left").select(
        *df.columns, version.alias("version")
    )


class LogFingerprint(NamedTuple):
    """Identifies a change log segment by its entry count, update ID range and ID checksum."""

    entries: int
    first: int | None
    last: int | None
    checksum: int | None

    def __str__(self) -> str:
        return (
            f"{self.entries} entries from {self.first} to {self.last} ({self.checksum})"
        )


def compute_log_fingerprint(change_log: DataFrame) -> LogFingerprint:
    update_id = F.col("update_id")
    stats = change_log.agg(
        F.count("*"), F.min(update_id), F.max(update_id), F.sum(F.hash(update_id))
    )
    return LogFingerprint(*stats.first())


def split_log_into_batches(
    change_log: DataFrame, num_batches: int
) -> dict[str, DataFrame]:
    """Split an entire change log into at most ``num_batches`` contiguous ``update_id`` ranges.

    Batch names are stable as long as the log is unchanged.
    """
    fingerprint = compute_log_fingerprint(change_log)
    if not fingerprint.entries:
        return {}
    id_span = fingerprint.last + 1 - fingerprint.first
    boundaries = sorted(
        {fingerprint.first + id_span * i // num_batches for i in range(num_batches + 1)}
    )
    return {
        f"{start}-{stop - 1} of {fingerprint}": change_log.filter(
            F.col("update_id").between(start, stop - 1)
        )
        for start, stop in pairwise(boundaries)
    }
