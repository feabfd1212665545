"""Churn early warning: backtests on the last two months and a forecast for the next two."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.churn import early_warning
from spendscope.operators.evaluation import gains_table
from spendscope.periods import DEFAULT_AS_OF
from spendscope.plans.portfolio import Portfolio


def churn_rule_report(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the 'inactive for over 30 days' rule as a predictor of churn two months later."""
    return early_warning.evaluate_inactivity_rule(
        _load_churn_outcomes(Portfolio(spark, source_dir, as_of))
    )


def churn_early_warning(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict churn from features as of two months earlier, avoiding target leakage."""
    return early_warning.predict_outcomes(
        _load_churn_outcomes(Portfolio(spark, source_dir, as_of))
    )


def churn_warning_gains(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of future churners per early-warning score decile, to size outreach."""
    predictions = churn_early_warning(spark, source_dir, as_of)
    gains = gains_table(
        predictions, "churn_probability", early_warning.OUTCOME, "split"
    )
    return gains.withColumnsRenamed(
        {"row_count": "customer_count", "positives": "churned_count"}
    )


def churn_forecast(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each spending customer's two-month churn probability and spend at risk."""
    portfolio = Portfolio(spark, source_dir, as_of)
    return early_warning.forecast_churn(
        _load_churn_outcomes(portfolio), portfolio.customers_enhanced()
    )


def _load_churn_outcomes(portfolio: Portfolio) -> DataFrame:
    customers = portfolio.active_customers()
    transactions = portfolio.approved()
    return early_warning.with_outcomes(customers, transactions, portfolio.as_of)
