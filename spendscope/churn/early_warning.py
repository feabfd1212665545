"""Predict future churn from point-in-time features computed at an earlier cutoff date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.churn.classifiers import LOGISTIC, fit_candidate, fit_logistic
from spendscope.churn.dataset import Dataset
from spendscope.churn.features import CANDIDATE_FEATURES, FeatureEncoder
from spendscope.churn.model import ChurnModel
from spendscope.churn.risk import SCORE_COLUMNS
from spendscope.execution import checkpoint
from spendscope.functions.numbers import safe_divide
from spendscope.operators.customers import enhance_customers, spend_statistics
from spendscope.operators.evaluation import classification_report
from spendscope.operators.lifecycle import CHURN_DAYS
from spendscope.operators.management import ACTIVE_DAYS
from spendscope.operators.vectors import repartition_for_training
from spendscope.periods import TRAILING_DAYS, Period, trailing_year

OUTCOME = "will_churn"

# Days of inactivity after which even a customer who transacted today counts as churned.
HORIZON_DAYS = CHURN_DAYS + 1


def with_outcomes(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return enhanced customers as of the cutoff, labelled with whether they later churned.

    The cutoff is the latest possible last-transaction date for a customer who has churned by
    ``as_of``. Only customers who transacted in the year before the cutoff are included.
    """
    cutoff = as_of - timedelta(days=HORIZON_DAYS)
    history_df = transactions.filter(trailing_year(cutoff).covers("transaction_date"))
    retained_customers = (
        transactions.filter(
            Period(cutoff + timedelta(days=1), as_of).covers("transaction_date")
        )
        .select("customer_id", F.lit(0).alias(OUTCOME))
        .distinct()
    )
    return (
        enhance_customers(customers, spend_statistics(history_df), cutoff)
        .filter(F.col("recency_days").isNotNull())
        .join(retained_customers, "customer_id", "left")
        .fillna({OUTCOME: 1})
    )


def evaluate_inactivity_rule(
    outcomes: DataFrame, inactive_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Evaluate a rule that predicts churn when recency at the cutoff exceeds ``inactive_days``."""
    predictions = outcomes.withColumn(
        "predicted", (F.col("recency_days") > inactive_days).cast("int")
    )
    return classification_report(predictions, "predicted", OUTCOME)


def predict_outcomes(outcomes: DataFrame) -> DataFrame:
    """Fit a logistic regression on a stratified 80% training split and score all customers."""
    dataset = Dataset.build(
        outcomes.withColumns(_activity_decline_features()), OUTCOME, _feature_names()
    )
    return (
        fit_candidate(LOGISTIC, dataset)
        .predict(dataset.rows)
        .select(
            "customer_id",
            "split",
            F.col("recency_days").cast("int"),
            OUTCOME,
            "churn_probability",
        )
    )


def forecast_churn(outcomes: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on past outcomes and score current enhanced customers for the next two months.

    Uses the model type that :func:`predict_outcomes` backtests, fitted on all outcomes, so only
    customers who transacted in the trailing year are scored.
    """
    labelled_df = checkpoint(outcomes.withColumns(_activity_decline_features()))
    encoder = FeatureEncoder.fit(labelled_df, _feature_names())
    train_df = repartition_for_training(
        encoder.encode(labelled_df, "customer_id", OUTCOME), labelled_df.count()
    )
    model = ChurnModel(encoder, fit_logistic(train_df, encoder.features, OUTCOME))
    scoring_df = customers.filter(F.col("recency_days").isNotNull()).withColumns(
        _activity_decline_features()
    )
    return with_spend_at_risk(model.score(scoring_df).select(*SCORE_COLUMNS))


def with_spend_at_risk(scores: DataFrame) -> DataFrame:
    """Add ``spend_at_risk``: expected spend over the horizon times the churn probability.

    Expected spend uses the trailing year's daily average, floored at zero for net refunds.
    """
    daily_spend = F.greatest(
        safe_divide("total_spend", F.lit(TRAILING_DAYS + 1)), F.lit(0.0)
    )
    return scores.withColumn(
        "spend_at_risk", daily_spend * HORIZON_DAYS * F.col("churn_probability")
    )


def _feature_names() -> list[str]:
    return [*CANDIDATE_FEATURES, *_activity_decline_features()]


def _activity_decline_features() -> dict[str, Column]:
    """Return activity features, log-transformed so a linear model can use long-tailed counts."""
    recency = F.col("recency_days")
    txn_count = F.col("transaction_count")
    days_observed = F.col("days_active") + recency
    return {
        "log_recency": F.log1p(recency),
        "log_transactions": F.log1p(txn_count),
        "log_days_observed": F.log(days_observed),
        # Transactions expected during the inactive period at the customer's average rate.
        "log_missed_transactions": F.log1p(
            recency * safe_divide(txn_count, days_observed)
        ),
    }
