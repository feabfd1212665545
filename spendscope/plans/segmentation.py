"""Recency, frequency and monetary value (RFM) segmentation of active customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import rfm
from spendscope.periods import DEFAULT_AS_OF, add_months
from spendscope.plans.portfolio import Portfolio


def frequency_rank(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Assign each active customer a unique global rank by transaction frequency."""
    frequencies = _load_rfm_measures(spark, source_dir, as_of).select(
        "customer_id", "transaction_frequency"
    )
    return rfm.with_frequency_rank(frequencies).drop("ranked_customers")


def rfm_scores(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 using exact quintiles."""
    return rfm.with_rfm_scores(_load_rfm_measures(spark, source_dir, as_of)).drop(
        *rfm.MEASURES
    )


def approx_rfm_scores(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, avoiding a global sort."""
    return rfm.with_approximate_scores(_load_rfm_measures(spark, source_dir, as_of))


def rfm_segments(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active customer's RFM code and marketing category."""
    return rfm.rfm_segments(_load_rfm_measures(spark, source_dir, as_of))


def rfm_summary(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return customer count, spend and mean monthly spend by marketing category."""
    return rfm.rfm_summary(Portfolio(spark, source_dir, as_of).customers_enhanced())


def rfm_migration(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Return customer and spend migration between marketing categories over the last ``months``."""
    previous = _load_rfm_measures(spark, source_dir, add_months(as_of, -months))
    return rfm.rfm_migration(previous, _load_rfm_measures(spark, source_dir, as_of))


def rfm_clusters(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit eight customer clusters as an alternative to the eight rule-based categories."""
    return rfm.rfm_clusters(_load_rfm_measures(spark, source_dir, as_of))


def _load_rfm_measures(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    customers = Portfolio(spark, source_dir, as_of).customers_enhanced()
    return customers.select("customer_id", *rfm.MEASURES)
