"""Sessionize each customer's transactions into activity spells, split at gaps that count as churn.

Dates are bucketed into fixed-width blocks short enough that a customer's transactions in one block
always belong to the same spell. Summarizing blocks is then a plain aggregation, which handles
skewed customer keys and supports streaming. Spells are merged from the resulting rows, about six
per customer per year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.dates import days_before
from spendscope.functions.numbers import money_sum_or_zero
from spendscope.operators.lifecycle import CHURN_DAYS

BLOCK_KEYS = ["customer_id", "block"]


def activity_blocks(
    transactions: DataFrame, max_gap_days: int = CHURN_DAYS
) -> DataFrame:
    """Aggregate first date, last date, transaction count and spend per customer and date block."""
    block = F.floor(F.unix_date("transaction_date") / (max_gap_days + 1))
    return (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", block.alias("block"))
        .agg(
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
            F.count("*").alias("transaction_count"),
            money_sum_or_zero("transaction_amount").alias("total_spend"),
        )
    )


def merge_blocks_into_spells(
    blocks: DataFrame, as_of: date, max_gap_days: int = CHURN_DAYS
) -> DataFrame:
    """Merge the output of :func:`activity_blocks` into spells.

    ``lapsed`` flags spells that ended more than ``max_gap_days`` before ``as_of``.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("block")
    gap_days = F.datediff("first_day", F.lag("last_day").over(customer_window))
    return (
        blocks.withColumn("resumes", gap_days > max_gap_days)
        .withColumn("spell", F.count_if("resumes").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_day").alias("spell_start"),
            F.max("last_day").alias("spell_end"),
            F.sum("transaction_count").alias("transaction_count"),
            money_sum_or_zero("total_spend").alias("total_spend"),
            (days_before(as_of, F.max("last_day")) > max_gap_days).alias("lapsed"),
        )
        .drop("spell")
    )
