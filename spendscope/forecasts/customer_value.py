"""Customer value forecast: predict the next twelve months of spend from the previous twelve."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.churn.dataset import TRAIN, with_stratified_split
from spendscope.execution import checkpoint
from spendscope.functions.numbers import finite_or_zero, money_sum_or_zero, safe_divide
from spendscope.functions.text import equals_exactly
from spendscope.operators.extracts import ACTIVE
from spendscope.operators.vectors import as_vector
from spendscope.periods import Period, add_months

FORECAST = "forecast"
HORIZON_MONTHS = 12

REG_PARAM = 1e-3
# Caps predictions so that features far outside the training range cannot overflow money totals.
MAX_LOG_SPEND = 59.0


def forecast_spend(
    customer_master: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute twelve-month ``predicted_spend`` at ``as_of`` and, as a backtest, one year earlier.

    Each cutoff includes customers who transacted in the twelve months ending on it; at ``as_of``
    they must also be active. A Poisson regression, which gives non-negative predictions and
    preserves the total, is trained on 80% of the backtest customers. If none of them has positive
    spend after the cutoff, the forecast falls back to the past year's spend, floored at 0.
    """
    backtest_cutoff = add_months(as_of, -HORIZON_MONTHS)
    is_backtest = F.col("cutoff_date") == backtest_cutoff
    history_df = _aggregate_customer_history(
        transactions, [backtest_cutoff, as_of]
    ).join(customer_master, "customer_id")
    features_df = checkpoint(
        history_df.filter(is_backtest | equals_exactly("status", ACTIVE)).select(
            "cutoff_date",
            "customer_id",
            "past_spend",
            F.when(is_backtest, F.col("next_spend")).alias("next_spend"),
            as_vector(_features()).alias("features"),
        )
    )
    backtest_df = with_stratified_split(
        features_df.filter(is_backtest), label="cutoff_date"
    ).drop("fold")
    scoring_df = backtest_df.unionByName(
        features_df.filter(~is_backtest).withColumn("split", F.lit(FORECAST))
    )
    predictions = _predict(backtest_df.filter(F.col("split") == TRAIN), scoring_df)
    return predictions.select(
        "cutoff_date",
        "customer_id",
        "split",
        "past_spend",
        "next_spend",
        "predicted_spend",
    )


def _aggregate_customer_history(
    transactions: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Aggregate each customer's transactions before and after each cutoff in a single pass."""
    txn_date, amount, cutoff = map(
        F.col, ("transaction_date", "transaction_amount", "cutoff_date")
    )

    def in_lookback(months: int) -> Column:
        return (txn_date > F.add_months(cutoff, -months)) & (txn_date <= cutoff)

    start_date = add_months(min(cutoffs), -2 * HORIZON_MONTHS) + timedelta(days=1)
    in_past_year = in_lookback(HORIZON_MONTHS)
    in_past_two_years = in_lookback(2 * HORIZON_MONTHS)
    return (
        transactions.filter(Period(start_date, max(cutoffs)).covers("transaction_date"))
        .withColumn("cutoff_date", F.explode(F.lit(cutoffs)))
        .groupBy("customer_id", "cutoff_date")
        .agg(
            money_sum_or_zero(F.when(in_past_year, amount)).alias("past_spend"),
            money_sum_or_zero(F.when(txn_date > cutoff, amount)).alias("next_spend"),
            F.sum(F.when(in_lookback(3), amount)).alias("quarter_spend"),
            *(
                F.count_if(in_lookback(months)).alias(f"count_{months}m")
                for months in (3, 6, 12, 24)
            ),
            F.avg(F.when(in_past_two_years, F.log(amount))).alias("log_ticket"),
            F.datediff(cutoff, F.max(F.when(in_past_year, txn_date))).alias(
                "idle_days"
            ),
            F.datediff(cutoff, F.min(F.when(in_past_year, txn_date))).alias(
                "observed_days"
            ),
        )
        .filter(F.col("count_12m") > 0)
    )


def _features() -> list[Column]:
    daily_txn_rate = safe_divide("count_12m", F.col("observed_days") + 30)
    skewed_cols = [
        *(
            "past_spend",
            "quarter_spend",
            "count_3m",
            "count_6m",
            "count_12m",
            "count_24m",
        ),
        *(
            "idle_days",
            "observed_days",
            daily_txn_rate * 365,
            daily_txn_rate * F.col("idle_days"),
        ),
        F.datediff("cutoff_date", "customer_since_date"),
    ]
    linear_cols = [F.col("idle_days") / 100, "log_ticket", F.isnull("log_ticket")]
    return [
        *(F.log1p(_positive_part(c)) for c in skewed_cols),
        *map(finite_or_zero, linear_cols),
    ]


def _predict(train_df: DataFrame, df: DataFrame) -> DataFrame:
    labeled_df = checkpoint(
        train_df.select("features", _positive_part("next_spend").alias("label"))
    )
    if labeled_df.filter("label > 0").isEmpty():
        return df.withColumn("predicted_spend", _positive_part("past_spend"))
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=REG_PARAM, linkPredictionCol="log_spend"
    )
    capped_spend = F.exp(F.least("log_spend", F.lit(MAX_LOG_SPEND)))
    return (
        regression.fit(labeled_df)
        .transform(df)
        .withColumn("predicted_spend", capped_spend)
    )


def _positive_part(value: Column | str) -> Column:
    return F.greatest(finite_or_zero(value), F.lit(0.0))
