"""Batch scoring and reporting with the saved churn model.

Reports that take a source directory train the model first if none is saved.
:func:`score_published` never trains and fails if the model is missing.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.churn import diagnostics, risk, training
from spendscope.churn.model import ChurnModel, ModelStore
from spendscope.execution import unique_work_dir, run_concurrently
from spendscope.periods import DEFAULT_AS_OF
from spendscope.plans.churn_training import churn_model_training, default_model_dir
from spendscope.plans.maintenance import customers_enhanced_incremental
from spendscope.plans.portfolio import Portfolio
from spendscope.plans.refresh import read_published
from spendscope.schemas import CUSTOMERS_ENHANCED
from spendscope.sources.files import Folder


def ensure_model(
    portfolio: Portfolio, model_dir: str | None = None, **train_kwargs
) -> ModelStore:
    """Return the portfolio's model store, running the full training job first if it is empty.

    ``train_kwargs`` are forwarded to :func:`churn_model_training`.
    """
    spark = portfolio.spark
    source_dir = portfolio.source_dir
    store = ModelStore(spark, model_dir or default_model_dir(portfolio))
    if not store.has_model():
        churn_model_training(
            spark, source_dir, store.path, portfolio.as_of, **train_kwargs
        )
    return store


def churn_scoring(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the churn probability and risk band for each active customer."""
    model, customers = _load_model_and_customers(
        Portfolio(spark, source_dir, as_of), model_dir
    )
    return model.score(customers).select(*risk.SCORE_COLUMNS)


def score_published(
    spark: SparkSession, published_dir: str, model_dir: str
) -> DataFrame:
    """Score the customers published by a portfolio refresh. Fails if no model is saved."""
    model = ModelStore(spark, model_dir).load()
    customers = read_published(spark, published_dir).customers
    return model.score(customers).select(*risk.SCORE_COLUMNS)


def churn_rescoring(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Rescore customers after applying the change logs, flagging values unseen during training.

    Uses the model for ``as_of`` without retraining; ``until`` defaults to one month later.
    """
    model, customers = run_concurrently(
        spark,
        lambda: ensure_model(Portfolio(spark, source_dir, as_of), model_dir).load(),
        lambda: customers_enhanced_incremental(
            spark, source_dir, as_of=as_of, until=until
        ),
    )
    return model.score(customers).select(
        "customer_id",
        "recency_days",
        "has_unseen_value",
        "churn_probability",
        "churn_risk",
    )


def churn_feature_drift(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Measure each feature's drift after applying the change logs, to decide when to retrain."""
    (model, baseline_customers), current_customers = run_concurrently(
        spark,
        lambda: _load_model_and_customers(
            Portfolio(spark, source_dir, as_of), model_dir
        ),
        lambda: customers_enhanced_incremental(
            spark, source_dir, as_of=as_of, until=until
        ),
    )
    baseline, current = map(
        model.encoder.encode, (baseline_customers, current_customers)
    )
    return diagnostics.compute_feature_drift(baseline, current, model.encoder.features)


def churn_band_distribution(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count active customers in each churn risk band."""
    return risk.band_distribution(churn_scoring(spark, source_dir, model_dir, as_of))


def high_risk_by_segment(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count the customers scored as high risk in each segment."""
    return risk.high_risk_by_segment(churn_scoring(spark, source_dir, model_dir, as_of))


def high_risk_watchlist(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the top 20 high-risk customers by spend, for retention outreach."""
    return risk.build_watchlist(churn_scoring(spark, source_dir, model_dir, as_of))


def churn_feature_importance(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank the saved model's features by importance and flag the top ten."""
    return (
        ensure_model(Portfolio(spark, source_dir, as_of), model_dir)
        .load()
        .feature_importance()
    )


def churn_classification_report(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Report precision, recall and F1 for each candidate classifier on the hold-out set."""
    model = ensure_model(Portfolio(spark, source_dir, as_of), model_dir).load()
    return training.hold_out_reports(spark, model)


def _load_model_and_customers(
    portfolio: Portfolio, model_dir: str | None
) -> tuple[ChurnModel, DataFrame]:
    """Load the model and enhanced customers, reusing the table written by training if it ran."""
    spark = portfolio.spark
    table_name = CUSTOMERS_ENHANCED.name
    output_dir = unique_work_dir(spark, "tables")
    model = ensure_model(portfolio, model_dir, output_dir=output_dir).load()
    if Folder(spark, output_dir).exists(table_name):
        return model, spark.read.parquet(posixpath.join(output_dir, table_name))
    return model, portfolio.customers_enhanced()
