"""A common interface for the three candidate classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.churn.boosted_model import as_spark_model
from spendscope.churn.boosting import boost
from spendscope.churn.dataset import Dataset
from spendscope.churn.newton import fit_subset_weights
from spendscope.churn.saved_models import as_logistic_model
from spendscope.errors import ModelNotTrainedError, TrainingDataError
from spendscope.execution import map_concurrently
from spendscope.functions.columns import with_pushdown_barrier
from spendscope.operators.vectors import ScalingStats, as_vector

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"
LOGISTIC = "logistic"

# Candidate models in order of preference, mapped to the Spark class that loads each.
MODEL_TYPES = {
    BOOSTED_TREES: GBTClassificationModel,
    RANDOM_FOREST: RandomForestClassificationModel,
    LOGISTIC: LogisticRegressionModel,
}
CANDIDATE_MODELS = list(MODEL_TYPES)

DECISION_THRESHOLD = 0.5

BOOSTING_ROUNDS = 100

# Tells Spark ML that there are two classes, even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark model with its feature columns and optional scaling statistics."""

    name: str
    model: Model
    features: list[str]
    scaling: ScalingStats | None = None

    def __post_init__(self):
        if not isinstance(self.model, Model):
            raise ModelNotTrainedError(
                f"The {self.name} classifier has not been trained"
            )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``churn_probability`` (the probability of label 1) and ``predicted`` (0 or 1)."""
        features_df = rows.withColumn(
            "features", _feature_vector(self.features, self.scaling)
        )
        probability = with_pushdown_barrier(vector_to_array(F.col("probability"))[1])
        return (
            self.model.transform(features_df)
            .select(*rows.columns, probability.alias("churn_probability"))
            .withColumn(
                "predicted",
                (F.col("churn_probability") > DECISION_THRESHOLD).cast("int"),
            )
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances: normalized gain or absolute standardized coefficients."""
        values = (
            self.model.coefficients
            if self.name == LOGISTIC
            else self.model.featureImportances
        )
        return dict(zip(self.features, map(abs, values.toArray().tolist())))


def fit_candidate(
    name: str,
    dataset: Dataset,
    validation_fold: int | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> Classifier:
    """Fit one of :data:`CANDIDATE_MODELS` on the training set. Only boosting uses ``rounds``."""
    train_df = dataset.fitting_rows(validation_fold)
    features = dataset.encoder.features
    if train_df.isEmpty():
        raise TrainingDataError("There are no customers to train on")
    trainers = {
        BOOSTED_TREES: partial(fit_boosted_trees, seed=dataset.seed, rounds=rounds),
        RANDOM_FOREST: partial(fit_random_forest, seed=dataset.seed),
        LOGISTIC: fit_logistic,
    }
    return trainers[name](train_df, features, dataset.label)


def fit_boosted_trees(
    rows: DataFrame,
    features: list[str],
    label: str,
    seed: int,
    rounds: int = BOOSTING_ROUNDS,
) -> Classifier:
    """Fit gradient-boosted trees with log loss on unscaled features, one tree per round."""
    return fit_boosted_subsets(rows, features, label, [F.lit(True)], seed, rounds)[0]


def fit_boosted_subsets(
    rows: DataFrame,
    features: list[str],
    label: str,
    subsets: Sequence[Column],
    seed: int,
    rounds: int = BOOSTING_ROUNDS,
) -> list[Classifier]:
    """Fit one :func:`fit_boosted_trees` model per subset filter, sharing passes over the data."""
    spark = rows.sparkSession
    ensembles = boost(rows, features, label, subsets, seed, rounds)
    convert = partial(as_spark_model, spark, feature_count=len(features), seed=seed)
    models = map_concurrently(spark, convert, ensembles)
    return [Classifier(BOOSTED_TREES, model, features) for model in models]


def fit_random_forest(
    rows: DataFrame, features: list[str], label: str, seed: int
) -> Classifier:
    """Fit a random forest of 100 trees on unscaled features.

    Node ids are cached per row to avoid traversing each tree from its root at every level.
    """
    forest = RandomForestClassifier(
        numTrees=100,
        maxDepth=8,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    return Classifier(
        RANDOM_FOREST,
        forest.fit(_prepare_training_data(rows, features, label)),
        features,
    )


def fit_logistic(rows: DataFrame, features: list[str], label: str) -> Classifier:
    """Fit an L2-regularized logistic regression on features standardized over ``rows``.

    The objective is the summed log loss plus half the sum of squared weights. Spark averages the
    loss instead, so ``regParam`` is set to ``1 / row_count``.
    """
    scaling = ScalingStats.fit(rows, features)
    if not scaling.row_count:
        raise TrainingDataError("There are no customers to train on")
    estimator = LogisticRegression(**_logistic_params(scaling))
    model = estimator.fit(_prepare_training_data(rows, features, label, scaling))
    return Classifier(LOGISTIC, model, features, scaling)


def fit_logistic_subsets(
    rows: DataFrame, features: list[str], label: str, subsets: Sequence[Column]
) -> list[Classifier]:
    """Fit one model per subset filter, with the same objective as :func:`fit_logistic`.

    All subsets share a few passes of Newton's method. A subset missing a class has no finite
    optimum and falls back to :func:`fit_logistic`, which handles that case without iterating.
    """
    spark = rows.sparkSession
    label_columns = [F.when(subset, F.col(label)) for subset in subsets]
    has_both_classes = rows.agg(
        *(F.min(col) < F.max(col) for col in label_columns)
    ).first()
    two_class_subsets = {
        i: subset for i, subset in enumerate(subsets) if has_both_classes[i]
    }
    solutions = {}
    if two_class_subsets:
        subset_dfs = map(rows.where, two_class_subsets.values())
        scalings = map_concurrently(
            spark, partial(ScalingStats.fit, columns=features), subset_dfs
        )
        subset_weights = fit_subset_weights(
            rows, features, label, [*two_class_subsets.values()], scalings
        )
        solutions = dict(zip(two_class_subsets, zip(subset_weights, scalings)))

    def build_classifier(subset_idx: int) -> Classifier:
        if subset_idx not in solutions:
            return fit_logistic(rows.filter(subsets[subset_idx]), features, label)
        weights, scaling = solutions[subset_idx]
        model = as_logistic_model(spark, weights, _logistic_params(scaling))
        return Classifier(LOGISTIC, model, features, scaling)

    return map_concurrently(spark, build_classifier, range(len(subsets)))


def _logistic_params(scaling: ScalingStats) -> dict[str, Any]:
    return {
        "maxIter": 1000,
        "regParam": 1 / scaling.row_count,
        "standardization": False,
    }


def _feature_vector(features: list[str], scaling: ScalingStats | None) -> Column:
    return as_vector(scaling.columns() if scaling else features)


def _prepare_training_data(
    rows: DataFrame,
    features: list[str],
    label: str,
    scaling: ScalingStats | None = None,
) -> DataFrame:
    vector_metadata = {"ml_attr": {"num_attrs": len(features)}}
    return rows.select(
        _feature_vector(features, scaling).alias("features", metadata=vector_metadata),
        F.col(label).cast("double").alias("label", metadata=BINARY_LABEL_METADATA),
    )
