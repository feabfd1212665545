"""Customer lifecycle reports: churn, cohorts, growth attribution and inactivity tier transitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.dates import (
    days_before,
    month_label,
    month_start,
    calendar_months_between,
)
from spendscope.functions.numbers import (
    as_money_total,
    money_sum_or_zero,
    percent,
    percent_of_total,
)
from spendscope.operators.management import INACTIVITY_TIERS
from spendscope.periods import add_months

# A customer has churned once more than this many days have passed without a transaction.
CHURN_DAYS = 60


def is_churned(recency_column: str = "recency_days") -> Column:
    """Return 1 for churned customers and 0 otherwise, including when recency is null."""
    return F.when(F.col(recency_column) > CHURN_DAYS, 1).otherwise(0)


def cohort_activity(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return active customers and spend by signup month and months since joining.

    Include closed accounts in ``customers``, or retention will be overstated.
    """
    cohort_members = customers.filter(F.col("customer_since_date").isNotNull()).select(
        "customer_id", month_start("customer_since_date").alias("cohort")
    )
    sizes = cohort_members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return (
        transactions.groupBy(
            "customer_id", month_start("transaction_date").alias("month")
        )
        .agg(F.sum("transaction_amount").alias("spend"))
        .join(cohort_members, "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum_or_zero("spend").alias("total_spend"),
        )
        .join(sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort_month"),
            calendar_months_between("month", "cohort").alias("months_since_joining"),
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("active_rate"),
            "total_spend",
        )
    )


def spend_bridge(
    customers: DataFrame, transactions: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Break down each segment's period-over-period spend growth by customer movement.

    Compares the ``months`` up to the as-of date with the preceding period of the same length.
    A customer absent from the prior period is ``returned`` if they transacted before it, and
    ``new`` otherwise. A segment's ``growth_points`` sum to its percentage growth.
    Include closed accounts in ``customers``, or lost spend will be understated.
    """
    txn_date = F.col("transaction_date")
    amount = F.col("transaction_amount")
    is_current = txn_date > add_months(as_of, -months)
    is_older = txn_date <= add_months(as_of, -2 * months)
    is_prior = ~is_current & ~is_older
    prior_spend = money_sum_or_zero(F.when(is_prior, amount))
    current_spend = money_sum_or_zero(F.when(is_current, amount))
    direction = (
        F.when(current_spend > prior_spend, "grown")
        .when(current_spend < prior_spend, "shrunk")
        .otherwise("unchanged")
    )
    movement = (
        F.when(F.bool_or(is_prior) & F.bool_or(is_current), direction)
        .when(F.bool_or(is_prior), "lost")
        .when(F.bool_or(is_current) & F.bool_or(is_older), "returned")
        .when(F.bool_or(is_current), "new")
    )
    spend_change = as_money_total(F.col("spend_now") - F.col("spend_before"))
    segment_prior_spend = F.sum("spend_before").over(
        Window.partitionBy("customer_segment")
    )
    return (
        transactions.filter(txn_date <= as_of)
        .groupBy("customer_id")
        .agg(
            movement.alias("movement"),
            prior_spend.alias("before"),
            current_spend.alias("now"),
        )
        .dropna(subset="movement")
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
        .groupBy("customer_segment", "movement")
        .agg(
            F.count("*").alias("customer_count"),
            money_sum_or_zero("before").alias("spend_before"),
            money_sum_or_zero("now").alias("spend_now"),
        )
        .withColumns(
            {
                "spend_change": spend_change,
                "growth_points": percent(spend_change, segment_prior_spend),
            }
        )
        .orderBy("customer_segment", "movement")
    )


def tier_moves(
    customers: DataFrame, transactions: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Count customers by segment and inactivity tier transition between consecutive month ends.

    Columns: ``customer_segment``, ``month_end``, ``from_tier``, ``to_tier``, ``customer_count``.
    ``from_tier`` is null for customers whose first transaction falls in that month.
    """
    txn_date = F.col("transaction_date")
    recency_days = [
        days_before(month_end, F.max(F.when(txn_date <= month_end, txn_date)))
        for month_end in month_ends
    ]
    month_index = F.col("step")
    return (
        transactions.filter(txn_date <= month_ends[-1])
        .groupBy("customer_id")
        .agg(F.array(*recency_days).alias("idle_days"))
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(month_ends) - 1))))
        .filter(F.get("idle_days", month_index).isNotNull())
        .groupBy(
            "customer_segment",
            F.get(F.lit(list(month_ends)), month_index).alias("month_end"),
            _inactivity_tier(F.get("idle_days", month_index - 1)).alias("from_tier"),
            _inactivity_tier(F.get("idle_days", month_index)).alias("to_tier"),
        )
        .agg(F.count("*").alias("customer_count"))
    )


def roll_rates(transitions: DataFrame) -> DataFrame:
    """Return the percentage of each tier's customers in each destination tier, per month end."""
    return (
        transitions.filter(F.col("from_tier").isNotNull())
        .groupBy("month_end", "from_tier", "to_tier")
        .agg(F.sum("customer_count").alias("customer_count"))
        .withColumn(
            "roll_rate", percent_of_total("customer_count", "month_end", "from_tier")
        )
    )


def tier_projection(
    transitions: DataFrame, latest_month_end: date, months: int = 12
) -> DataFrame:
    """Forecast each segment's customer count per tier, assuming historical roll rates hold.

    A segment's pooled :func:`tier_moves` define a Markov chain whose initial state is the tier
    sizes at the latest month end. A tier with no observed outgoing transitions is absorbing.
    """
    tiers = INACTIVITY_TIERS.labels

    def count_by_destination(condition: Column) -> Column:
        customer_count = F.when(condition, F.col("customer_count").cast("double"))
        counts = [
            F.sum(F.when(F.col("to_tier") == tier, customer_count)) for tier in tiers
        ]
        return F.transform(
            F.array(*counts), lambda count: F.coalesce(count, F.lit(0.0))
        )

    transition_counts = [
        count_by_destination(F.col("from_tier") == tier) for tier in tiers
    ]
    markov_chains = transitions.groupBy("customer_segment").agg(
        count_by_destination(F.col("month_end") == latest_month_end).alias("start"),
        F.transform(F.array(*transition_counts), _transition_probabilities).alias(
            "transitions"
        ),
    )
    projected_sizes = F.aggregate(
        F.array_repeat(F.lit(0), months),
        F.array("start").cast("array<array<double>>"),
        lambda acc, _: F.array_append(
            acc, _apply_transition_matrix(F.element_at(acc, -1), len(tiers))
        ),
    )
    return (
        markov_chains.select(
            "customer_segment",
            F.posexplode(projected_sizes).alias("months_ahead", "sizes"),
        )
        .select("*", F.posexplode("sizes").alias("position", "expected_customers"))
        .select(
            "customer_segment",
            "months_ahead",
            F.get(F.lit(tiers), F.col("position")).alias("tier"),
            "expected_customers",
        )
    )


def _inactivity_tier(recency_days: Column) -> Column:
    return F.when(recency_days.isNotNull(), INACTIVITY_TIERS.label(recency_days))


def _transition_probabilities(counts: Column, own_position: Column) -> Column:
    total_count = _array_sum(counts)
    return F.transform(
        counts,
        lambda count, position: F.coalesce(
            F.try_divide(count, total_count), (position == own_position).cast("double")
        ),
    )


def _apply_transition_matrix(sizes: Column, tier_count: int) -> Column:
    """Multiply the ``sizes`` vector by the ``transitions`` matrix to get next month's tier sizes."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(tier_count - 1)),
        lambda to_index: _array_sum(
            F.zip_with(sizes, "transitions", lambda size, row: size * row[to_index])
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
