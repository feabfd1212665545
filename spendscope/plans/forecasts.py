"""Customer spend and campaign response forecasts, each with a backtest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.forecasts.campaign_response import score_campaign_responses
from spendscope.forecasts.customer_value import forecast_spend
from spendscope.periods import DEFAULT_AS_OF
from spendscope.plans.portfolio import Portfolio


def customer_value_forecast(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast 12-month spend for each active spender, with a backtest as of one year earlier."""
    portfolio = Portfolio(spark, source_dir)
    return forecast_spend(portfolio.customer_master, portfolio.approved(), as_of)


def campaign_response_model(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the response probability for each contact in past and planned campaigns."""
    portfolio = Portfolio(spark, source_dir)
    contacts = portfolio.marketing_campaigns
    customers = portfolio.customer_master
    return score_campaign_responses(contacts, customers, portfolio.approved(), as_of)
