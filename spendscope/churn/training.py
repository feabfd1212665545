"""Train candidate models, evaluate them on held-out data, and select the best."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.churn.classifiers import (
    BOOSTED_TREES,
    BOOSTING_ROUNDS,
    CANDIDATE_MODELS,
    LOGISTIC,
    RANDOM_FOREST,
    Classifier,
    fit_boosted_subsets,
    fit_candidate,
    fit_logistic_subsets,
)
from spendscope.churn.dataset import NUM_FOLDS, Dataset
from spendscope.churn.model import ChurnModel
from spendscope.errors import TrainingDataError
from spendscope.execution import checkpoint, map_concurrently, run_concurrently
from spendscope.functions.numbers import total
from spendscope.operators.evaluation import classification_report, roc_auc
from spendscope.operators.labels import create_small_dataframe, union_all
from spendscope.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TEXT, struct

log = logging.getLogger(__name__)

# (candidate model name, held-out fold). The fold is None for a fit on the full training set.
Trial = tuple[str, int | None]

# Minimum ratio of idle cores to tasks per tree level that justifies a second forest's cache usage.
MIN_IDLE_FRACTION = 0.1

_LEADERBOARD_SCHEMA = struct(
    model=TEXT,
    customer_count=BIGINT,
    churned_count=BIGINT,
    auc_score=DOUBLE,
    cv_mean=DOUBLE,
    cv_std=DOUBLE,
    is_best=BOOLEAN,
)
_FOLD_METRICS_SCHEMA = struct(
    model=TEXT, fold=INT, validation_rows=BIGINT, validation_churned=BIGINT, auc=DOUBLE
)
_REPORT_SCHEMA = struct(
    model=TEXT,
    row_name=TEXT,
    precision=DOUBLE,
    recall=DOUBLE,
    f1=DOUBLE,
    support=BIGINT,
)


def train_best_model(data: Dataset, rounds: int = BOOSTING_ROUNDS) -> ChurnModel:
    """Fit all candidates and return the one with the best hold-out AUC; ties go to the first.

    For each candidate, the model's ``metrics`` contain its :func:`hold_out_metrics`, the total and
    churned customer counts, and ``cv_mean`` and ``cv_std`` from :func:`cross_validate`.
    Cross-validation scores do not affect model selection. Each boosted fit runs ``rounds`` rounds.

    Raises:
        TrainingDataError: if the data does not contain both classes.
    """
    num_customers, num_churned = label_counts(data.rows, data.label)
    if num_churned in (0, num_customers):
        raise TrainingDataError(
            f"Training needs both labels, but {num_churned} of {num_customers} customers have churned"
        )
    held_out_folds = [None, *_evaluable_folds(_fold_counts(data))]
    fitted = fit_trials(data, list(product(CANDIDATE_MODELS, held_out_folds)), rounds)
    classifiers = [fitted[name, None] for name in CANDIDATE_MODELS]
    metrics, cv_rows = run_concurrently(
        data.rows.sparkSession,
        lambda: hold_out_metrics(classifiers, data),
        lambda: cross_validate(data, fitted=fitted).collect(),
    )
    for model_metrics in metrics.values():
        model_metrics.update(customer_count=num_customers, churned_count=num_churned)
    for row in cv_rows:
        metrics[row.model].update(cv_mean=row.cv_mean, cv_std=row.cv_std)
    best = max(
        classifiers, key=lambda classifier: metrics[classifier.name]["auc_score"] or 0.0
    )
    log.info(
        "Best model: %s, hold-out AUC %s", best.name, metrics[best.name]["auc_score"]
    )
    return ChurnModel(data.encoder, best, metrics)


def train_model(name: str, data: Dataset, rounds: int = BOOSTING_ROUNDS) -> ChurnModel:
    """Fit a single candidate and evaluate it on the hold-out set."""
    classifier = fit_candidate(name, data, rounds=rounds)
    return ChurnModel(data.encoder, classifier, hold_out_metrics([classifier], data))


def fit_trials(
    data: Dataset, trials: Sequence[Trial], rounds: int = BOOSTING_ROUNDS
) -> dict[Trial, Classifier]:
    """Fit one classifier per trial, scheduled for high core utilization and low cache usage.

    A random forest caches hundreds of values per row, so forest concurrency is capped at what is
    needed to saturate the cluster. The other models train concurrently, so their many short passes
    use the cores left idle at the end of each tree level. All boosted fits share passes over the
    data, as do all logistic fits.
    """
    spark = data.rows.sparkSession

    def fit_trial(trial: Trial) -> Classifier:
        name, fold = trial
        return fit_candidate(name, data, fold, rounds)

    def fit_batch(name: str) -> dict[Trial, Classifier]:
        batch = [trial for trial in trials if trial[0] == name]
        subsets = [
            F.lit(True) if fold is None else F.col("fold") != fold for _, fold in batch
        ]
        fit_fns = {
            BOOSTED_TREES: partial(fit_boosted_subsets, seed=data.seed, rounds=rounds),
            LOGISTIC: fit_logistic_subsets,
        }
        train_df = (data.in_larger_tasks() if name == LOGISTIC else data).fitting_rows()
        return dict(
            zip(
                batch,
                fit_fns[name](train_df, data.encoder.features, data.label, subsets),
            )
        )

    def fit_forests() -> dict[Trial, Classifier]:
        rf_trials = [(name, fold) for name, fold in trials if name == RANDOM_FOREST]
        forests = []
        for start in range(0, len(rf_trials), concurrency):
            forests += map_concurrently(
                spark, fit_trial, rf_trials[start : start + concurrency]
            )
        return dict(zip(rf_trials, forests))

    concurrency = _max_concurrent_forests(data)
    batch_jobs = [
        partial(fit_batch, name)
        for name in {name for name, _ in trials} - {RANDOM_FOREST}
    ]
    fitted = {}
    for result in run_concurrently(spark, fit_forests, *batch_jobs):
        fitted |= result
    return fitted


def label_counts(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the total and positive (label 1) row counts."""
    return tuple(rows.agg(F.count("*"), total(label)).first())


def hold_out_metrics(
    classifiers: Sequence[Classifier], data: Dataset
) -> dict[str, dict[str, Any]]:
    """Compute each classifier's ``auc_score`` and ``classification_report`` on the test set."""
    predictions = checkpoint(
        union_all(_predict_held_out(clf, data) for clf in classifiers)
    )
    metrics = {
        clf.name: {"auc_score": None, "classification_report": []}
        for clf in classifiers
    }
    for row in roc_auc(
        predictions, "churn_probability", data.label, ["model"]
    ).collect():
        metrics[row.model]["auc_score"] = row.auc
    for row in classification_report(
        predictions, "predicted", data.label, ["model"]
    ).collect():
        metrics[row.model]["classification_report"].append(row.asDict())
    return metrics


def cross_validate(
    data: Dataset,
    candidates: Sequence[str] = CANDIDATE_MODELS,
    rounds: int = BOOSTING_ROUNDS,
    fitted: Mapping[Trial, Classifier] | None = None,
) -> DataFrame:
    """Return each candidate's validation AUC per fold, with the mean and standard deviation.

    AUC is null for a fold that is missing a class or contains the entire training set. Pass the
    result of :func:`fit_trials` as ``fitted`` to avoid refitting.
    """
    spark = data.rows.sparkSession
    counts = _fold_counts(data)
    aucs = {}
    if trials := list(product(candidates, _evaluable_folds(counts))):
        aucs = _compute_fold_aucs(
            data, trials, fitted or fit_trials(data, trials, rounds)
        )

    fold_metrics = []
    for name, fold in product(candidates, range(NUM_FOLDS)):
        values = (name, fold, *counts.get(fold, (0, 0)), aucs.get((name, fold)))
        fold_metrics.append(dict(zip(_FOLD_METRICS_SCHEMA.fieldNames(), values)))
    window = Window.partitionBy("model")
    return create_small_dataframe(
        spark, fold_metrics, _FOLD_METRICS_SCHEMA
    ).withColumns(
        {
            "cv_mean": F.avg("auc").over(window),
            "cv_std": F.stddev_pop("auc").over(window),
        }
    )


def leaderboard(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return one row of metrics per candidate evaluated by :func:`train_best_model`."""
    rows = [
        {**metrics, "model": name, "is_best": name == model.classifier.name}
        for name, metrics in model.metrics.items()
    ]
    return create_small_dataframe(spark, rows, _LEADERBOARD_SCHEMA)


def hold_out_reports(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return the classification reports stored with a model, five rows per candidate."""
    rows = [
        row
        for metrics in model.metrics.values()
        for row in metrics["classification_report"]
    ]
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def _max_concurrent_forests(data: Dataset) -> int:
    """Return the number of concurrent forest fits needed to saturate the cluster.

    Accounts for cores left idle during the last wave of tasks at each tree level.
    """
    num_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = data.rows.rdd.getNumPartitions()
    idle_cores = -num_tasks % num_cores
    return max(
        math.ceil(num_cores / num_tasks),
        2 if idle_cores >= MIN_IDLE_FRACTION * num_tasks else 1,
    )


def _fold_counts(data: Dataset) -> dict[int, tuple[int, int]]:
    """Return the total and positive row counts for each non-empty fold."""
    counts = (
        data.fitting_rows()
        .groupBy("fold")
        .agg(F.count("*"), total(data.label))
        .collect()
    )
    return {fold: (num_rows, num_churned) for fold, num_rows, num_churned in counts}


def _evaluable_folds(counts: Mapping[int, tuple[int, int]]) -> list[int]:
    """Return the folds that contain both classes and leave a non-empty training set."""
    folds = [
        fold
        for fold, (num_rows, num_churned) in counts.items()
        if 0 < num_churned < num_rows
    ]
    return folds if len(counts) > 1 else []


def _compute_fold_aucs(
    data: Dataset, trials: Sequence[Trial], fitted: Mapping[Trial, Classifier]
) -> dict[Trial, float]:
    """Compute the validation AUC for each (candidate, fold) pair."""

    def predict_fold(trial: Trial) -> DataFrame:
        _, fold = trial
        return checkpoint(_predict_held_out(fitted[trial], data, fold))

    predictions = union_all(
        map_concurrently(data.rows.sparkSession, predict_fold, trials)
    )
    auc_df = roc_auc(predictions, "churn_probability", data.label, ["model", "fold"])
    return {(row.model, row.fold): row.auc for row in auc_df.collect()}


def _predict_held_out(
    classifier: Classifier, data: Dataset, fold: int | None = None
) -> DataFrame:
    # Coalesce because every task deserializes the model, and only about 1 / NUM_FOLDS of each
    # partition is held out.
    num_partitions = math.ceil(data.rows.rdd.getNumPartitions() / NUM_FOLDS)
    return classifier.predict(data.held_out_rows(fold).coalesce(num_partitions)).select(
        F.lit(classifier.name).alias("model"),
        "fold",
        data.label,
        "churn_probability",
        "predicted",
    )
