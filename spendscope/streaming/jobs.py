"""Streaming jobs. Each reuses the operators of its corresponding batch report."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendscope.churn.model import ChurnModel
from spendscope.execution import checkpoint
from spendscope.functions.dates import month_label
from spendscope.operators import campaigns, customers, profiles, rollups, spells
from spendscope.operators.extracts import (
    CAMPAIGN_MONTHS,
    active_customers,
    approved_transactions,
)
from spendscope.operators.transactions import enrich_transactions
from spendscope.periods import ALL_TIME, Period, since_months_before, trailing_year
from spendscope.schemas import (
    CARD_TRANSACTIONS,
    CUSTOMER_MASTER,
    MARKETING_CAMPAIGNS,
    TRANSACTIONS_PROCESSED,
)
from spendscope.sources.versioned import VersionedTable
from spendscope.streaming.base import AggregationJob, StreamJob, make_idempotent_sink
from spendscope.streaming.distinct import count_distinct_markers, with_distinct_markers


class ProcessedTransactions(StreamJob):
    """Filters and enriches transactions, and appends each exactly once."""

    source = CARD_TRANSACTIONS

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        processed_df = enrich_transactions(
            _filter_valid_transactions(stream_df, self.period)
        )
        file_writer = processed_df.writeStream.format("parquet").option(
            "path", self.table_dir
        )
        return file_writer.partitionBy("transaction_month")

    def result(self) -> DataFrame:
        stored_df = self.spark.read.schema(TRANSACTIONS_PROCESSED.schema).parquet(
            self.table_dir
        )
        return stored_df.select(*TRANSACTIONS_PROCESSED.columns)


class MonthlyPerformance(AggregationJob):
    """Computes monthly spend and exact distinct customers. Late rows update their event month."""

    source = CARD_TRANSACTIONS
    keys = ["transaction_month"]

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_transactions(stream_df, self.period).select(
            month_label("transaction_date").alias("transaction_month"),
            "customer_id",
            "transaction_amount",
        )
        return (
            with_distinct_markers(valid_df, "transaction_month", "customer_id")
            .groupBy(*self.keys)
            .agg(
                *profiles.ticket_aggregates(valid_df),
                count_distinct_markers().alias("active_customers"),
            )
        )

    def result(self) -> DataFrame:
        return super().result().orderBy(*self.keys)


class CustomerStatistics(AggregationJob):
    """Computes spend statistics and activity rates for each customer with transactions.

    Recency is computed relative to ``as_of`` at read time, so that date may differ between runs.
    """

    source = CARD_TRANSACTIONS
    keys = ["customer_id"]

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        as_of: date,
        period: Period = ALL_TIME,
    ):
        super().__init__(spark, output_dir, period)
        self.as_of = as_of

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_transactions(stream_df, self.period)
        return (
            with_distinct_markers(
                valid_df.dropna(subset=self.keys), *self.keys, "merchant_category"
            )
            .groupBy(*self.keys)
            .agg(
                *customers.spend_aggregates(),
                count_distinct_markers().alias("unique_categories"),
            )
        )

    def result(self) -> DataFrame:
        return customers.with_activity_rates(super().result(), self.as_of)


class CampaignsSummary(AggregationJob):
    """Computes campaign response, conversion and return metrics from a stream of contacts."""

    source = MARKETING_CAMPAIGNS
    keys = campaigns.CAMPAIGN_KEYS
    report_period = staticmethod(partial(since_months_before, months=CAMPAIGN_MONTHS))

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return campaigns.summarize_campaigns(
            stream_df.filter(self.period.covers("start_date"))
        )


class ActivitySpells(AggregationJob):
    """Tracks when customers lapse and reactivate.

    The table stores activity blocks, which are merged into spells at read time. A late row that
    connects two spells therefore needs no retraction, and ``as_of`` may differ between runs.
    """

    source = CARD_TRANSACTIONS
    keys = spells.BLOCK_KEYS
    report_period = staticmethod(lambda as_of: Period(last=as_of))

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        as_of: date,
        period: Period = ALL_TIME,
    ):
        super().__init__(spark, output_dir, period)
        self.as_of = as_of

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return spells.activity_blocks(
            _filter_valid_transactions(stream_df, self.period)
        )

    def result(self) -> DataFrame:
        return spells.merge_blocks_into_spells(super().result(), self.as_of)


class SegmentDailySpend(StreamJob):
    """Computes daily spend by segment and region by joining to a static customer master.

    A stream cannot be joined after an aggregation, and joining raw rows would skew on hot
    customer keys. Each micro-batch is therefore aggregated and joined in ``foreachBatch``, then
    merged into the stored totals, which have one row per day, segment and region.
    """

    source = CARD_TRANSACTIONS
    fixed_tables = (CUSTOMER_MASTER,)
    report_period = staticmethod(partial(since_months_before, months=12))

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        customer_master: DataFrame,
        period: Period = ALL_TIME,
    ):
        super().__init__(spark, output_dir, period)
        self._customers = active_customers(customer_master)
        self._totals = VersionedTable(spark, self.table_dir)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, **notes) -> None:
            totals_df = rollups.daily_totals(self._customers, batch_df)
            if self._totals.exists():
                totals_df = rollups.merge_daily_totals(
                    totals_df.unionByName(self._totals.read())
                )
            self._totals.overwrite(totals_df, **notes)

        valid_df = _filter_valid_transactions(stream_df, self.period)
        spend_df = valid_df.select(
            "customer_id", "transaction_date", "transaction_amount"
        )
        return spend_df.writeStream.foreachBatch(
            make_idempotent_sink(self._totals, merge_batch)
        )

    def result(self) -> DataFrame:
        return rollups.daily_spend(self._totals.read())


class ChurnScores(StreamJob):
    """Scores each incoming customer record at ``as_of`` using a static transaction table."""

    source = CUSTOMER_MASTER
    fixed_tables = (CARD_TRANSACTIONS,)
    columns = [
        "customer_id",
        "total_spend",
        "recency_days",
        "churn_probability",
        "churn_risk",
    ]

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: ChurnModel,
        card_transactions: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, output_dir)
        self.as_of = as_of
        self._model = model
        self._transactions = approved_transactions(
            card_transactions, trailing_year(as_of)
        )
        self._scores = VersionedTable(spark, self.table_dir)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Aggregate once at query start rather than in every micro-batch.
        stats_df = checkpoint(customers.spend_statistics(self._transactions))

        def append_scores(batch_df: DataFrame, **notes) -> None:
            scores_df = self._model.score(
                customers.enhance_customers(batch_df, stats_df, self.as_of)
            )
            self._scores.append(scores_df.select(*self.columns), **notes)

        sink = make_idempotent_sink(self._scores, append_scores)
        return active_customers(stream_df).writeStream.foreachBatch(sink)

    def result(self) -> DataFrame:
        return self._scores.read()


def _filter_valid_transactions(stream_df: DataFrame, period: Period) -> DataFrame:
    return approved_transactions(stream_df, period).dropna(subset="transaction_date")
