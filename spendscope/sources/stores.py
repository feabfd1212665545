"""Persistent tables updated incrementally from change logs and daily files."""

from __future__ import annotations

import logging
import posixpath
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.execution import checkpoint, observe_metrics
from spendscope.functions.dates import month_label
from spendscope.operators.changes import (
    apply_updates,
    is_deletion,
    latest_per_key,
    compute_log_fingerprint,
)
from spendscope.operators.extracts import approved_transactions
from spendscope.operators.file_lines import parse_transaction_lines
from spendscope.operators.key_sets import KeySet
from spendscope.periods import Period, month_starts
from spendscope.sources.versioned import (
    COMPACTION_THRESHOLD,
    UpsertTable,
    VersionedTable,
)

log = logging.getLogger(__name__)


class TransactionStore:
    """Merge-on-read transaction table: base rows partitioned by month, plus pending log entries.

    A few corrections can affect every partition, so copy-on-write would rewrite the whole table.
    Instead, a merge of any size only appends its entries, and readers filter out superseded rows.
    :meth:`compact` is a separate step that rewrites heavily modified partitions.

    The log position of each compacted entry is retained, so logs can be merged in any order: a
    late-arriving older entry cannot revert a correction or restore a deleted transaction.
    """

    KEY = "transaction_id"

    def __init__(self, spark: SparkSession, output_dir: str):
        path = posixpath.join(output_dir, schemas.CARD_TRANSACTIONS.name)
        self.settled = VersionedTable(
            spark, posixpath.join(path, "settled"), partition_by="month"
        )
        self.pending = VersionedTable(spark, posixpath.join(path, "pending"))
        self.positions = VersionedTable(spark, posixpath.join(path, "positions"))

    def create_if_missing(self, transactions: DataFrame) -> None:
        if not self.settled.exists():
            self.settled.overwrite(_with_month(transactions))

    def merge(self, updates: DataFrame) -> None:
        """Apply a full or partial change log in a single commit."""
        fingerprint = compute_log_fingerprint(updates)
        if not fingerprint.entries:
            return
        if self.pending.notes().get("merged") != str(fingerprint):
            self.pending.append(
                self._not_superseded(updates, fingerprint.first),
                merged=str(fingerprint),
            )
            log.info("Merged the log of %s", fingerprint)

    def compact(self, threshold: float = COMPACTION_THRESHOLD) -> list[str]:
        """Compact and return the months whose changed-row ratio is at least ``threshold``.

        A transaction moved between months counts as a change to both partitions. Its entry stays
        pending until both are compacted. An interruption between commits is safe.
        """
        if not self.pending.exists():
            return []
        entries = checkpoint(
            latest_per_key(self.pending.read(), [self.KEY], "update_id")
        )
        base = self.settled.read()
        changed_keys = KeySet(entries, self.KEY)
        upserts = _with_month(entries.filter(~is_deletion())).select(*base.columns)
        # A correction may change the transaction date, so existing rows must be matched by ID.
        superseded = changed_keys.keep(base)
        key_months = checkpoint(
            superseded.union(upserts).select(self.KEY, "month").distinct()
        )
        row_counts = _rows_by_month(base)
        change_counts = _rows_by_month(key_months)
        months_to_compact = sorted(
            month
            for month in change_counts
            if change_counts[month] >= threshold * row_counts.get(month, 0)
        )

        deferred_keys = key_months.filter(
            ~F.col("month").isin(months_to_compact)
        ).select(self.KEY)
        if months_to_compact:
            unchanged = changed_keys.drop(
                base.filter(F.col("month").isin(months_to_compact))
            )
            compacted = unchanged.unionByName(
                upserts.join(deferred_keys, self.KEY, "anti")
            )
            # The joins spread each month across all tasks; rebalance to avoid small files.
            self.settled.replace_partitions(
                compacted.hint("rebalance", "month"), months_to_compact
            )
        self.positions.append(
            entries.join(deferred_keys, self.KEY, "anti").select(self.KEY, "update_id")
        )
        self.pending.overwrite(
            entries.join(deferred_keys, self.KEY, "semi").select(*entries.columns)
        )
        log.info(
            "Folded the pending changes into %d of %d changed months",
            len(months_to_compact),
            len(change_counts),
        )
        return months_to_compact

    def read(self) -> DataFrame:
        # Read pending entries first: if they are compacted concurrently, reapplying is idempotent.
        pending = self.pending.read() if self.pending.exists() else None
        base = self.settled.read().drop("month")
        return base if pending is None else apply_updates(base, pending, self.KEY)

    def _not_superseded(self, updates: DataFrame, first_position: int) -> DataFrame:
        """Filter out entries whose key was already compacted at the same or a later position."""
        if not self.positions.exists():
            return updates
        # For in-order logs, predicate pushdown skips all stored positions.
        overlapping = self.positions.read().filter(F.col("update_id") >= first_position)
        compacted = overlapping.toDF("settled_id", "settled_at")
        is_superseded = (compacted.settled_id == F.col(self.KEY)) & (
            compacted.settled_at >= F.col("update_id")
        )
        return latest_per_key(updates, [self.KEY], "update_id").join(
            compacted, is_superseded, "anti"
        )


class CustomerStore:
    """Customer master table that accepts change log batches in any order."""

    # Sorts before every log position.
    _INITIAL_LOAD = -(2**63)

    def __init__(self, spark: SparkSession, output_dir: str):
        path = posixpath.join(output_dir, schemas.CUSTOMER_MASTER.name)
        self.table = UpsertTable(spark, path, ["customer_id"])

    def create_if_missing(self, customer_master: DataFrame) -> None:
        if not self.table.versions.exists():
            self.table.upsert(customer_master, F.lit(self._INITIAL_LOAD), applied=[])

    def merge(self, updates: DataFrame, **metadata: Any) -> None:
        """Apply a full or partial change log idempotently in a single commit."""
        columns = schemas.CUSTOMER_MASTER.columns
        self.table.upsert(
            updates, F.col("update_id"), is_deletion(), columns, **metadata
        )

    def merge_once(self, batch_name: str, batch: DataFrame) -> None:
        """Call :meth:`merge` unless a batch with this name has already been applied."""
        applied = self.table.versions.notes()["applied"]
        if batch_name in applied:
            log.info("Batch %s is already applied", batch_name)
        else:
            self.merge(batch, applied=[*applied, batch_name])

    def read(self) -> DataFrame:
        return self.table.read()


class ExtractStore:
    """Approved transactions partitioned by month, with support for overwriting any date range."""

    def __init__(self, spark: SparkSession, output_dir: str):
        path = posixpath.join(output_dir, "approved_transactions")
        self.table = VersionedTable(spark, path, partition_by="month")

    def load(self, transactions: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite a date range with the source's approved transactions in a single commit.

        Only partitions overlapping the range are written, and only its boundary months are read.
        """
        if end_date < start_date:
            raise ValueError(f"A range cannot run from {start_date} back to {end_date}")
        period = Period(start_date, end_date)
        months = [day.isoformat()[:7] for day in month_starts(period)]
        in_range = period.covers("transaction_date")
        df = _with_month(approved_transactions(transactions, period))
        df, observation = observe_metrics(df, F.count("*").alias("row_count"))
        if self.table.exists():
            boundary_rows = self.table.read([months[0], months[-1]])
            df = df.unionByName(boundary_rows.filter(~in_range))
        self.table.replace_partitions(df, months)
        log.info("Extracted %d rows for %s", observation.get["row_count"], period)

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


class FileStore:
    """A typed table of accepted records and a quarantine table of rejected lines."""

    _LINE = ["line_id", "file_name"]

    def __init__(self, spark: SparkSession, output_dir: str):
        self.accepted = VersionedTable(spark, posixpath.join(output_dir, "accepted"))
        self.quarantine = VersionedTable(
            spark, posixpath.join(output_dir, "quarantine")
        )

    def load(self, lines: DataFrame) -> None:
        """Route each line to the accepted or quarantine table, skipping lines already loaded."""
        is_rejected = F.isnotnull("reject_reason")
        rejected_text = F.when(is_rejected, F.col("line_text"))
        parsed = checkpoint(
            parse_transaction_lines(lines).withColumn("line_text", rejected_text)
        )
        accepted = parsed.filter(~is_rejected)
        rejected = parsed.filter(is_rejected)
        self._add(
            self.accepted,
            accepted.select(*self._LINE, *schemas.CARD_TRANSACTIONS.columns),
        )
        self._add(
            self.quarantine, rejected.select(*self._LINE, "reject_reason", "line_text")
        )

    def outcomes(self) -> DataFrame:
        """Return every loaded line with either its reject reason or its parsed values."""
        rejected = self.quarantine.read().drop("line_text")
        return rejected.unionByName(self.accepted.read(), allowMissingColumns=True)

    def _add(self, table: VersionedTable, df: DataFrame) -> None:
        if table.exists():
            # Duplicates can only come from the same files, so avoid shuffling the whole table.
            existing_keys = KeySet(df, "file_name").keep(
                table.read().select(*self._LINE)
            )
            df = df.join(existing_keys, self._LINE, "left_anti")
        table.append(df)


def _with_month(transactions: DataFrame) -> DataFrame:
    month = F.coalesce(month_label("transaction_date"), F.lit("undated"))
    return transactions.withColumn("month", month)


def _rows_by_month(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("month").count().collect())
