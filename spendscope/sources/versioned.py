"""Versioned tables with atomic commits, so readers never see a partial write.

Each write goes to a new directory. A numbered JSON manifest then lists the directories that make
up the table, and the highest number is the current version. A job that fails before committing
its manifest leaves the table unchanged. Each table supports a single writer. Concurrent writes
are rejected on file systems where a rename cannot overwrite a file, such as HDFS; on an object
store the scheduler must serialize writers.

Superseded directories are not deleted, since readers may still be using them;
:meth:`VersionedTable.unused_folders` lists them for external cleanup.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from operator import ge, gt
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendscope.errors import ConcurrentWriteError, MissingTableError
from spendscope.execution import checkpoint, fits_broadcast
from spendscope.operators.changes import latest_per_key
from spendscope.operators.key_filter import KeyFilter
from spendscope.sources.files import Folder

Document = dict[str, Any]

# Compact once the ratio of change rows to base rows exceeds this. It bounds write amplification
# at about five rows per change, regardless of table size.
COMPACTION_THRESHOLD = 0.25
# Above this many directories, compact the change layer without rewriting the base.
MAX_CHANGE_FOLDERS = 16


class VersionLog:
    """A commit log stored as numbered JSON documents under ``path/name``."""

    def __init__(self, spark: SparkSession, path: str, name: str = "_versions"):
        self.path = posixpath.join(path, name)
        self._folder = Folder(spark, self.path)

    def latest(self) -> tuple[int, Document]:
        """Return the latest version number and document, or ``(0, {})`` if the log is empty."""
        name = self._folder.last_name("*.json")
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), json.loads(self._folder.read_text(name))

    def append(self, document: Document) -> None:
        """Commit a new version that does not depend on the previous one."""
        self.commit(self.latest()[0] + 1, document)

    def commit(self, version: int, document: Document) -> None:
        """Commit a version, raising ``ConcurrentWriteError`` if it already exists."""
        if not self._folder.create_text(
            f"{version:012d}.json", json.dumps(document, indent=1)
        ):
            raise ConcurrentWriteError(
                f"Version {version} already exists in {self.path}"
            )


class VersionedTable:
    """A Parquet table with atomic overwrite, append and partition replacement.

    Each commit can include metadata as ``notes``, such as the last batch ID. Notes are committed
    atomically with the data and persist until overwritten, so jobs can use them to track progress.

    ``partition_by`` names a column of non-null dates or plain labels such as ``2024-11``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._log = VersionLog(spark, path)

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._log.latest()[0]

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> Document:
        return self._log.latest()[1].get("notes", {})

    def folders(self) -> list[str]:
        """Return the current version's directories, relative to the table path."""
        return self._log.latest()[1].get("folders", [])

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions or failed jobs. Do not call during a write."""
        write_dirs = Folder(self.spark, self.path).names("write=*")
        existing = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return sorted(existing - set(self.folders()))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later commits.

        If ``partitions`` is given, all others are pruned: their files are neither listed nor read.
        """
        version, manifest = self._log.latest()
        if not version:
            raise MissingTableError(f"No table is stored at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        paths = [posixpath.join(self.path, folder) for folder in manifest["folders"]]
        if partitions is not None:
            partition_dirs = self._folder_names(partitions)
            paths = [
                path for path in paths if posixpath.basename(path) in partition_dirs
            ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, notes, keep=lambda folder: False)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self._commit(rows, notes, keep=lambda folder: True)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, **notes: Any
    ) -> None:
        """Drop the given partitions and append ``rows``, leaving all other files untouched."""
        dropped = self._folder_names(partitions)
        self._commit(
            rows, notes, keep=lambda folder: posixpath.basename(folder) not in dropped
        )

    def _commit(
        self, rows: DataFrame, notes: Document, keep: Callable[[str], bool]
    ) -> None:
        version, previous = self._log.latest()
        write_dir = f"write=v{version + 1}-{uuid.uuid4().hex}"
        rows.write.parquet(
            posixpath.join(self.path, write_dir), partitionBy=self._partition_by
        )
        manifest = {
            "schema": rows.schema.jsonValue(),
            "folders": [
                *filter(keep, previous.get("folders", [])),
                *self._folders_of(write_dir),
            ],
            "notes": {**previous.get("notes", {}), **notes},
        }
        self._log.commit(version + 1, manifest)

    def _folder_names(self, partitions: Iterable) -> set[str]:
        return {f"{self._partition_by}={value}" for value in partitions}

    def _folders_of(self, write_dir: str) -> list[str]:
        if self._partition_by is None:
            return [write_dir]
        folder = Folder(self.spark, posixpath.join(self.path, write_dir))
        return [
            posixpath.join(write_dir, name)
            for name in folder.names(f"{self._partition_by}=*")
        ]


class UpsertTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the batch size.

    It consists of a deduplicated *base* layer and an appended *changes* layer. Readers see the row
    with the highest sequence number per key, so out-of-order and duplicate changes are safe.
    Deletes are stored as tombstones so that an older change cannot restore a deleted key. The table
    is compacted once the change row count exceeds ``compact_at`` times the base row count.
    """

    _LAYER, _BASE, _CHANGES = "table_layer", "base", "changes"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_at: float = COMPACTION_THRESHOLD,
    ):
        self.versions = VersionedTable(spark, path, partition_by=self._LAYER)
        self._keys = keys
        self._compact_at = compact_at

    def upsert(
        self,
        rows: DataFrame,
        sequence: Column,
        deleted: Column | bool = False,
        columns: Sequence[str] = ("*",),
        **notes: Any,
    ) -> None:
        """Upsert the given ``columns`` of ``rows``, deleting keys where ``deleted`` is true."""
        batch_df = rows.select(
            *columns,
            sequence.cast("bigint").alias("_sequence"),
            F.lit(deleted).alias("_deleted"),
        )
        if not self.versions.exists():
            self.versions.overwrite(self._reduced(batch_df, self._BASE), **notes)
            return
        base_count = (
            self.versions.notes().get("base_rows") or self._layer(self._BASE).count()
        )
        batch_df = batch_df.withColumn(self._LAYER, F.lit(self._CHANGES))
        self.versions.append(batch_df, base_rows=base_count, **notes)

        changes_df = self._layer(self._CHANGES)
        if changes_df.count() > self._compact_at * base_count:
            self.compact()
        elif len(self.versions.folders()) > MAX_CHANGE_FOLDERS:
            self.versions.replace_partitions(
                self._reduced(changes_df, self._CHANGES), [self._CHANGES]
            )

    def compact(self) -> None:
        """Merge the changes into the base layer so that reads become a plain scan."""
        self.versions.overwrite(
            self._reduced(self.versions.read(), self._BASE), base_rows=None
        )

    def read(self) -> DataFrame:
        """Return the current rows. Only the changes are deduplicated; the base is anti-joined."""
        snapshot_df = self.versions.read()
        is_base = F.col(self._LAYER) == self._BASE
        base_df = snapshot_df.filter(is_base)
        changes_df = snapshot_df.filter(~is_base)
        min_change_sequence = changes_df.agg(F.min("_sequence")).first()[0]
        if min_change_sequence is not None:
            # When changes arrive in order, this predicate lets the scan skip the entire base.
            newer_base_df = base_df.filter(F.col("_sequence") >= min_change_sequence)
            latest_df = self._unless_outdone(
                self._reduced(changes_df, self._CHANGES), newer_base_df, ge
            )
            base_df = self._unless_outdone(base_df, changes_df, gt).unionByName(
                latest_df
            )
        return base_df.filter(~F.col("_deleted")).drop(
            "_sequence", "_deleted", self._LAYER
        )

    def _layer(self, name: str) -> DataFrame:
        return self.versions.read().filter(F.col(self._LAYER) == name)

    def _reduced(self, rows: DataFrame, layer: str) -> DataFrame:
        return latest_per_key(rows, self._keys, "_sequence").withColumn(
            self._LAYER, F.lit(layer)
        )

    def _unless_outdone(
        self,
        rows: DataFrame,
        other_df: DataFrame,
        supersedes: Callable[[Column, Column], Column],
    ) -> DataFrame:
        other_keys = [F.col(key).alias(f"_rival_{key}") for key in self._keys]
        max_seq_df = checkpoint(
            other_df.groupBy(*other_keys).agg(F.max("_sequence").alias("_rival"))
        )
        keys_match = [
            F.col(key).eqNullSafe(F.col(f"_rival_{key}")) for key in self._keys
        ]
        is_superseded = [*keys_match, supersedes(F.col("_rival"), F.col("_sequence"))]
        if fits_broadcast(max_seq_df):
            return rows.join(F.broadcast(max_seq_df), is_superseded, "anti")
        unmatched_df, candidate_df = KeyFilter(
            max_seq_df.drop("_rival").toDF(*self._keys)
        ).split(rows)
        return unmatched_df.union(candidate_df.join(max_seq_df, is_superseded, "anti"))
