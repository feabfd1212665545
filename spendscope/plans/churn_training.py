"""Churn model training pipeline, with reports for inspecting each intermediate step."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.churn import diagnostics, features, training
from spendscope.churn.classifiers import (
    BOOSTED_TREES,
    BOOSTING_ROUNDS,
    LOGISTIC,
    RANDOM_FOREST,
    fit_candidate,
)
from spendscope.churn.dataset import SEED, TEST_FRACTION, Dataset, with_stratified_split
from spendscope.churn.features import CANDIDATE_FEATURES, LABEL, FeatureEncoder
from spendscope.churn.model import ModelStore
from spendscope.execution import checkpoint, unique_work_dir
from spendscope.operators.vectors import ScalingStats
from spendscope.periods import DEFAULT_AS_OF
from spendscope.plans import tables
from spendscope.plans.portfolio import Portfolio
from spendscope.plans.refresh import read_published
from spendscope.schemas import CARD_TRANSACTIONS, CUSTOMER_MASTER

log = logging.getLogger(__name__)


def churn_model_training(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    exclude: tuple[str, ...] = (),
    rounds: int = BOOSTING_ROUNDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and validate three churn classifiers, save the best, and return the leaderboard.

    The enhanced customers table is written first, to ``output_dir`` if given, and read back for
    training. ``rounds`` is the number of trees in the boosted model.
    """
    model_dir = model_dir or default_model_dir(Portfolio(spark, source_dir, as_of))
    customers = tables.customers_enhanced(spark, source_dir, output_dir, as_of)
    dataset = _training_data(customers, test_share, seed, exclude)
    return _train_and_store(dataset, ModelStore(spark, model_dir), rounds)


def train_on_published(
    spark: SparkSession,
    published_dir: str,
    model_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    exclude: tuple[str, ...] = (),
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Train the churn model on the customers published by a portfolio refresh."""
    dataset = _training_data(
        read_published(spark, published_dir).customers, test_share, seed, exclude
    )
    return _train_and_store(dataset, ModelStore(spark, model_dir), rounds)


def default_model_dir(portfolio: Portfolio) -> str:
    return portfolio.folder_for("churn-model", CUSTOMER_MASTER, CARD_TRANSACTIONS)


def churn_labels(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active customer's churn label, utilization category and spend quintile."""
    input_cols = ["credit_utilization", "total_spend"]
    labelled = _labelled_customers(spark, source_dir, as_of)
    customers = checkpoint(labelled.select("customer_id", LABEL, *input_cols))
    edges = features.spend_quintile_edges(customers)
    return features.with_derived_columns(customers, edges).drop(*input_cols)


def category_codes(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the category-to-code mapping for the churn model's seven categorical features."""
    input_cols = [*features.ACCOUNT_CATEGORIES, "credit_utilization", "total_spend"]
    customers = Portfolio(spark, source_dir, as_of).customers_enhanced()
    return FeatureEncoder.fit(checkpoint(customers.select(*input_cols))).code_book


def churn_features(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the churn model input: the label and 20 numeric features per active customer."""
    customers = checkpoint(_labelled_customers(spark, source_dir, as_of))
    return FeatureEncoder.fit(customers).encode(customers, "customer_id", LABEL)


def stratified_split(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, seed: int = SEED
) -> DataFrame:
    """Reproducibly hold out 20% of each churn class and split the rest into five folds."""
    labels = _labelled_customers(spark, source_dir, as_of).select("customer_id", LABEL)
    return with_stratified_split(labels, seed=seed)


def scaled_features(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's features, both raw and standardized with training set statistics."""
    dataset = Dataset.build(_labelled_customers(spark, source_dir, as_of))
    scaling = ScalingStats.fit(dataset.fitting_rows(), dataset.encoder.features)
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            "split",
            F.col(name).alias("raw_value"),
            scaling.standardize(name).alias("scaled_value"),
        )
        for name in dataset.encoder.features
    ]
    return dataset.rows.select("customer_id", F.inline(F.array(*feature_structs)))


def churn_boosted_trees(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit gradient-boosted trees and predict churn for training and hold-out customers."""
    return _fit_and_predict(
        BOOSTED_TREES, _labelled_customers(spark, source_dir, as_of)
    )


def churn_random_forest(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a random forest and predict churn for training and hold-out customers."""
    return _fit_and_predict(
        RANDOM_FOREST, _labelled_customers(spark, source_dir, as_of)
    )


def churn_logistic(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a logistic regression and predict churn for training and hold-out customers."""
    return _fit_and_predict(LOGISTIC, _labelled_customers(spark, source_dir, as_of))


def churn_cross_validation(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate the stability of the three classifiers with stratified 5-fold cross-validation."""
    return training.cross_validate(
        Dataset.build(_labelled_customers(spark, source_dir, as_of))
    )


def churn_model_roundtrip(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a logistic model's scores before and after a save/load round trip."""
    customers = checkpoint(_labelled_customers(spark, source_dir, as_of))
    model = training.train_model(LOGISTIC, Dataset.build(customers))
    store = ModelStore(spark, model_dir or unique_work_dir(spark, "churn-model"))
    store.save(model)

    probability = F.col("churn_probability")
    scores_before = model.score(customers).select(
        *customers.columns, probability.alias("probability_before")
    )
    scores_after = store.load().score(scores_before)
    return scores_after.select(
        "customer_id",
        LABEL,
        "probability_before",
        probability.alias("probability_after"),
    )


def churn_feature_auc(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute exact univariate AUCs to detect target leakage and uninformative features."""
    return diagnostics.compute_feature_auc(
        churn_features(spark, source_dir, as_of), CANDIDATE_FEATURES
    )


def churn_feature_weights(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute logistic regression weights for churn, excluding recency as it leaks the label."""
    non_leaking = [
        name for name in CANDIDATE_FEATURES if name != diagnostics.LEAKING_FEATURE
    ]
    return diagnostics.compute_logistic_weights(
        churn_features(spark, source_dir, as_of), non_leaking
    )


def _labelled_customers(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    return features.with_label(Portfolio(spark, source_dir, as_of).customers_enhanced())


def _fit_and_predict(classifier_name: str, customers: DataFrame) -> DataFrame:
    dataset = Dataset.build(customers)
    predictions = fit_candidate(classifier_name, dataset).predict(dataset.rows)
    return predictions.select(
        "customer_id", "split", LABEL, "churn_probability", "predicted"
    )


def _training_data(
    customers: DataFrame, test_share: float, seed: int, exclude: tuple[str, ...]
) -> Dataset:
    if unknown := sorted(set(exclude) - set(CANDIDATE_FEATURES)):
        raise ValueError(f"Cannot exclude unknown features: {', '.join(unknown)}")
    candidates = [name for name in CANDIDATE_FEATURES if name not in exclude]
    return Dataset.build(
        features.with_label(customers), LABEL, candidates, test_share, seed
    )


def _train_and_store(dataset: Dataset, store: ModelStore, rounds: int) -> DataFrame:
    model = training.train_best_model(dataset, rounds)
    store.save(model)
    for row in model.feature_importance().filter("in_top_ten").collect():
        log.info(
            "Feature %d: %s (%.4f)", row.importance_rank, row.feature, row.importance
        )
    return training.leaderboard(store.spark, model)
