"""Base classes for starting and resuming streaming jobs and persisting their results."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendscope.errors import ConfigurationError
from spendscope.execution import clone_session
from spendscope.periods import ALL_TIME, Period, trailing_year
from spendscope.schemas import Table
from spendscope.sources.files import Folder
from spendscope.sources.parquet import read_landing_stream
from spendscope.sources.versioned import UpsertTable, VersionedTable


class StreamJob(ABC):
    """Incrementally updates ``output_dir/table`` from a stream of :attr:`source` rows.

    Offsets and state are stored in ``output_dir/checkpoint``. A job restarted with the same
    directory and period resumes from that checkpoint. Only rows dated within the period are
    processed; the default period is unbounded.

    Attributes:
        fixed_tables: static tables, each passed to the constructor under its table name.
        report_period: returns the period that the job's batch report covers for an as-of date.
    """

    source: ClassVar[Table]
    fixed_tables: ClassVar[tuple[Table, ...]] = ()
    report_period: ClassVar[Callable[[date], Period]] = staticmethod(trailing_year)

    def __init__(self, spark: SparkSession, output_dir: str, period: Period = ALL_TIME):
        self.spark = spark
        self.period = period
        self.output_dir = output_dir
        self.table_dir = posixpath.join(output_dir, "table")
        self.checkpoint_dir = posixpath.join(output_dir, "checkpoint")

    def arrivals(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Read Parquet files from the landing directory as a stream with the source schema.

        ``partitions`` overrides ``spark.sql.shuffle.partitions`` for this stream. Unlike a batch
        job, a stateful stream incurs overhead for every partition in every micro-batch, even empty
        ones, and its partition count is fixed on the first run.
        """
        session = clone_session(self.spark) if partitions else self.spark
        if partitions:
            session.conf.set("spark.sql.shuffle.partitions", str(partitions))
        return read_landing_stream(session, landing_dir, self.source, files_per_batch)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or ``availableNow``."""
        self._pin_period()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.checkpoint_dir
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def _pin_period(self) -> None:
        """Record the period and reject changes to it, since earlier batches were filtered by it."""
        folder = Folder(self.spark, self.output_dir)
        if not folder.exists("period"):
            folder.create_text("period", str(self.period))
        elif (stored_period := folder.read_text("period")) != str(self.period):
            raise ConfigurationError(
                f"The stream in {self.output_dir} covers {stored_period}; use a new folder for "
                f"{self.period}"
            )


class AggregationJob(StreamJob):
    """A streaming aggregation that upserts updated rows into a table after each micro-batch.

    Spark's state store holds the running aggregates, so processing cost scales with the batch
    size. The upsert is idempotent, so replaying a batch after a restart is safe.
    """

    keys: ClassVar[list[str]]

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per combination of :attr:`keys`."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table().upsert(batch_df, sequence=F.lit(batch_id))

        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.table_dir, self.keys)


def make_idempotent_sink(
    table: VersionedTable, write_batch: Callable[..., None]
) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` sink so that it skips batches that are already committed.

    ``write_batch(batch_df, **notes)`` must make exactly one commit to the table and forward
    ``notes`` to it. This records the batch ID atomically with the data, so replays can be detected.
    """

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("batch_id", -1):
            write_batch(batch_df, batch_id=batch_id)

    return write_if_new
