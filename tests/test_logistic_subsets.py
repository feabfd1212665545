"""Logistic regressions trained in shared data passes each converge to their subset's optimum."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from spendscope.churn import classifiers, training
from spendscope.churn.dataset import NUM_FOLDS, Dataset
from spendscope.churn.features import FeatureEncoder
from spendscope.operators.vectors import repartition_for_training

FEATURES = ["days", "spend", "monthly_spend", "constant"]


@pytest.fixture(scope="module")
def made_up(spark):
    days_rand, spend_rand, noise = (
        F.xxhash64("id", F.lit(salt)) / 2.0**63 for salt in "abc"
    )
    days = F.round(F.abs(days_rand) * 200)
    spend = F.exp(spend_rand * 9)
    df = spark.range(3_000).select(
        F.col("id").alias("customer_id"),
        days.alias("days"),
        spend.alias("spend"),
        (spend / 12 + noise).alias("monthly_spend"),
        F.lit(0.0).alias("constant"),
        (days > 60).cast("int").alias("lapsed"),
        F.lit("train").alias("split"),
        (F.col("id") % NUM_FOLDS).cast("int").alias("fold"),
    )
    return repartition_for_training(df, 3_000)


def test_subsets_are_scaled_and_optimized_independently(made_up, tmp_path):
    subsets = [F.lit(True), F.col("fold") != 2, F.col("lapsed") == 1]
    df_with_empty_partitions = made_up.repartition(4, "lapsed")
    *two_class_fits, single_class_fit = classifiers.fit_logistic_subsets(
        df_with_empty_partitions, FEATURES, "lapsed", subsets
    )
    for classifier, subset in zip(two_class_fits, subsets):
        predictions_pdf = classifier.predict(made_up.where(subset)).toPandas()
        features = predictions_pdf[FEATURES]
        scaled = (
            ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
        )
        errors = (predictions_pdf.churn_probability - predictions_pdf.lapsed).to_numpy()
        gradient = [
            errors.sum(),
            *(errors @ scaled + classifier.model.coefficients.toArray()),
        ]
        assert gradient == pytest.approx(np.zeros(5), abs=1e-6)
    assert single_class_fit.model.intercept == math.inf

    model = two_class_fits[0].model
    path = str(tmp_path / "model")
    model.save(path)
    loaded = LogisticRegressionModel.load(path)
    assert (loaded.intercept, loaded.coefficients) == (
        model.intercept,
        model.coefficients,
    )


def test_logistic_folds_train_within_spark_job_limit(spark, made_up):
    dataset = Dataset(made_up, FeatureEncoder(FEATURES, [], None), "lapsed", seed=42)
    sc = spark.sparkContext
    trials = list(product(["logistic"], [None, *range(NUM_FOLDS)]))
    sc.setLocalProperty("spark.jobGroup.id", "logistic folds")
    try:
        fitted = training.fit_trials(dataset, trials)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [fitted[trial].scaling.row_count for trial in trials] == [3_000] + [
        2_400
    ] * NUM_FOLDS
    assert len(sc.statusTracker().getJobIdsForGroup("logistic folds")) < 100
