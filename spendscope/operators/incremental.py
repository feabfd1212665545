"""Incremental refresh of spend statistics without re-aggregating the whole year.

The trailing year is stored as partial aggregates, one per customer and month. Merging them gives
exactly the same statistics as aggregating the underlying transactions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.execution import checkpoint
from spendscope.functions.dates import month_start
from spendscope.functions.numbers import (
    stddev_from_sums,
    money_sum,
    money_sum_or_zero,
    safe_divide,
    round_half_even,
)
from spendscope.operators.changes import current_rows
from spendscope.operators.extracts import approved_transactions
from spendscope.operators.key_sets import KeySet
from spendscope.periods import Period, month_end, trailing_year

_READ_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_amount",
    "merchant_category",
]


def build_monthly_aggregates(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions to one row per customer and month."""
    amount = F.col("transaction_amount")
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(
            F.count(amount).alias("amounts"),
            money_sum(amount).alias("spend"),
            F.try_sum(amount * amount).alias("squares"),
            F.var_pop(amount).alias("variance"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
            F.collect_set("merchant_category").alias("categories"),
        )
    )


def merge_monthly_aggregates(monthly_aggregates: DataFrame) -> DataFrame:
    """Merge monthly aggregates into per-customer results matching ``customers.spend_statistics``."""
    count = F.sum("amounts")
    spend = money_sum("spend")
    has_amounts = F.col("amounts") > 0
    overflowed = F.bool_or(has_amounts & F.isnull("squares"))
    exact_stddev = stddev_from_sums(
        count, spend, F.when(~overflowed, F.try_sum("squares"))
    )

    def add_squared_deviations(acc: Column, month_stats: Column) -> Column:
        mean_diff = safe_divide(month_stats["spend"], month_stats["amounts"]) - F.col(
            "mean"
        )
        return acc + month_stats["amounts"] * (
            month_stats["variance"] + mean_diff * mean_diff
        )

    sum_squared_deviations = F.aggregate("parts", F.lit(0.0), add_squared_deviations)
    degrees_of_freedom = F.col("transaction_count") - 1
    fallback_stddev = F.when(
        degrees_of_freedom > 0, F.sqrt(sum_squared_deviations / degrees_of_freedom)
    )
    categories = F.array_distinct(F.flatten(F.collect_list("categories")))
    moments = F.struct("amounts", "spend", "variance")
    merged = monthly_aggregates.groupBy("customer_id").agg(
        money_sum_or_zero("spend").alias("total_spend"),
        round_half_even(safe_divide(spend, count)).alias("avg_transaction_amount"),
        count.alias("transaction_count"),
        exact_stddev.alias("spend_volatility"),
        F.min("first_day").alias("first_transaction"),
        F.max("last_day").alias("last_transaction"),
        F.size(categories).cast("bigint").alias("unique_categories"),
        safe_divide(spend, count).alias("mean"),
        F.collect_list(F.when(has_amounts, moments)).alias("parts"),
    )
    volatility = round_half_even(F.coalesce("spend_volatility", fallback_stddev))
    return merged.withColumn("spend_volatility", volatility).drop("mean", "parts")


def refresh_monthly_aggregates(
    stored_aggregates: DataFrame,
    stored_as_of: date,
    transactions: DataFrame,
    transaction_log: DataFrame,
    as_of: date,
) -> DataFrame:
    """Refresh the monthly aggregates for the trailing year through ``as_of``.

    The result equals a full rebuild with the change log applied. Only two groups are recomputed:
    months affected by the shift in the year's boundaries, and customer-months that a logged
    transaction was added to or removed from. All other aggregates are reused.

    Args:
        stored_aggregates: the monthly aggregates for the year through ``stored_as_of``.
        transactions: the raw transactions, without the change log applied.
        transaction_log: every change to those transactions, whether or not it is already
            reflected in ``stored_aggregates``.
    """
    if as_of < stored_as_of:
        raise ValueError(
            f"Cannot move the customers back from {stored_as_of} to {as_of}"
        )
    year = trailing_year(as_of)
    one_day = timedelta(days=1)
    overlap = Period(
        month_end(year.first) + one_day, stored_as_of.replace(day=1) - one_day
    )
    in_overlap = overlap.covers("transaction_date")

    def select_approved(df: DataFrame) -> DataFrame:
        aggregate_key = _customer_month_key("transaction_date")
        return approved_transactions(df, year).select(*_READ_COLUMNS, aggregate_key)

    overlap_rows, boundary_rows = (
        select_approved(transactions).filter(condition)
        for condition in (in_overlap, ~in_overlap)
    )
    changed_ids = KeySet(transaction_log, "transaction_id")
    affected_keys = KeySet(
        changed_ids.keep(overlap_rows).unionByName(select_approved(transaction_log)),
        "cell",
    )

    rows_to_recompute = (
        affected_keys.keep(overlap_rows).unionByName(boundary_rows).drop("cell")
    )
    # Dropping a large key set reads its input three times, so checkpoint to avoid repeated scans.
    unchanged_rows = changed_ids.drop(
        rows_to_recompute if changed_ids.is_small else checkpoint(rows_to_recompute)
    )
    changed_rows = select_approved(
        current_rows(transaction_log, "transaction_id")
    ).drop("cell")
    overlap_aggregates = stored_aggregates.filter(overlap.covers("month")).select(
        "*", _customer_month_key("month")
    )
    reused_aggregates = affected_keys.drop(overlap_aggregates).drop("cell")
    return reused_aggregates.unionByName(
        build_monthly_aggregates(unchanged_rows.unionByName(changed_rows))
    )


def _customer_month_key(date_column: str) -> Column:
    """Hash the customer and month into a key. Collisions only cause extra recomputation."""
    return F.xxhash64("customer_id", month_start(date_column)).alias("cell")
