"""Card portfolio source tables and derived analysis tables for a given as-of date."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendscope import __version__, schemas
from spendscope.execution import get_work_dir
from spendscope.operators.campaigns import summarize_campaigns
from spendscope.operators.customers import enhance_customers, spend_statistics
from spendscope.operators.extracts import (
    active_customers,
    approved_transactions,
    recent_contacts,
)
from spendscope.operators.transactions import enrich_transactions
from spendscope.periods import ALL_TIME, DEFAULT_AS_OF, Period, trailing_year
from spendscope.sources.files import Folder
from spendscope.sources.parquet import read_table, table_path


@dataclass(frozen=True)
class Portfolio:
    """Lazy views over a source directory. Each table is loaded and validated on first access."""

    spark: SparkSession
    source_dir: str
    as_of: date = DEFAULT_AS_OF

    def read(self, table: schemas.Table) -> DataFrame:
        return read_table(self.spark, self.source_dir, table)

    @cached_property
    def card_transactions(self) -> DataFrame:
        return self.read(schemas.CARD_TRANSACTIONS)

    @cached_property
    def customer_master(self) -> DataFrame:
        return self.read(schemas.CUSTOMER_MASTER)

    @cached_property
    def marketing_campaigns(self) -> DataFrame:
        return self.read(schemas.MARKETING_CAMPAIGNS)

    def approved(self, period: Period = ALL_TIME) -> DataFrame:
        return approved_transactions(self.card_transactions, period)

    def recent_transactions(self) -> DataFrame:
        """Return approved transactions for the trailing year."""
        return self.approved(trailing_year(self.as_of))

    def active_customers(self) -> DataFrame:
        return active_customers(self.customer_master)

    def recent_contacts(self) -> DataFrame:
        return recent_contacts(self.marketing_campaigns, self.as_of)

    def transactions_processed(self) -> DataFrame:
        return enrich_transactions(self.recent_transactions())

    def customers_enhanced(self) -> DataFrame:
        statistics = spend_statistics(self.recent_transactions())
        return enhance_customers(self.active_customers(), statistics, self.as_of)

    def campaigns_summary(self) -> DataFrame:
        return summarize_campaigns(self.recent_contacts())

    def folder_for(self, purpose: str, *inputs: schemas.Table) -> str:
        """Return the default directory for output derived from the inputs and shared across jobs.

        The path includes the inputs' :meth:`fingerprint`, so a job never reuses output built from
        different data or logic.
        """
        return get_work_dir(self.spark, f"{purpose}-{self.fingerprint(*inputs)}")

    def fingerprint(self, *inputs: schemas.Table) -> str:
        """Return a hash of the as-of date, input file metadata and library version."""
        folders = [
            Folder(self.spark, table_path(self.source_dir, table)) for table in inputs
        ]
        hash_input = "\n".join(
            [__version__, str(self.as_of), *map(Folder.fingerprint, folders)]
        )
        return hashlib.sha256(hash_input.encode()).hexdigest()[:16]
