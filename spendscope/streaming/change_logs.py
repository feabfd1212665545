"""Change data capture (CDC) jobs that replicate a source table from its change log.

The stores resolve conflicts by log position, so late, out-of-order and duplicate entries are safe,
and replaying a batch after a restart is idempotent. No streaming state is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendscope import schemas
from spendscope.sources.stores import CustomerStore, TransactionStore
from spendscope.streaming.base import StreamJob

BATCHES_PER_COMPACTION = 50


class ChangeLogJob(StreamJob):
    """Loads an initial snapshot into a store on the first run, then merges each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        store_type: type[TransactionStore | CustomerStore],
        initial_rows: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self.store = store_type(spark, self.table_dir)
        self._initial_rows = initial_rows

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.store.create_if_missing(self._initial_rows)
        return stream_df.writeStream.foreachBatch(self.take_batch)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df)

    def result(self) -> DataFrame:
        return self.store.read()


class MergedTransactions(ChangeLogJob):
    """Applies inserts, late records, corrections and deletes to the transaction table."""

    source = schemas.TRANSACTION_UPDATES
    fixed_tables = (schemas.CARD_TRANSACTIONS,)

    def __init__(
        self, spark: SparkSession, output_dir: str, card_transactions: DataFrame
    ):
        super().__init__(spark, output_dir, TransactionStore, card_transactions)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().take_batch(batch_df, batch_id)
        # A running stream is the table's only writer, so it must also run compaction.
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.store.compact()


class CurrentCustomers(ChangeLogJob):
    """Applies account inserts, updates and deletes to the customer master."""

    source = schemas.CUSTOMER_UPDATES
    fixed_tables = (schemas.CUSTOMER_MASTER,)

    def __init__(
        self, spark: SparkSession, output_dir: str, customer_master: DataFrame
    ):
        super().__init__(spark, output_dir, CustomerStore, customer_master)
