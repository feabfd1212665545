"""Tests that models trained in shared data passes match those fitted separately by Spark ML."""

import threading
import time
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from spendscope.churn import boosting, classifiers, training
from spendscope.churn.classifiers import Classifier
from spendscope.churn.dataset import NUM_FOLDS, Dataset
from spendscope.churn.features import FeatureEncoder
from spendscope.operators.vectors import as_vector, repartition_for_training
from tests.compare import collect_by_key

FEATURES = ["smooth", "steps", "constant"]


@pytest.fixture(scope="module")
def made_up(spark):
    smooth_signal, step_signal, noise = (
        F.xxhash64("id", F.lit(name)) / 2.0**63 for name in "abc"
    )
    synthetic_df = spark.range(9_000).select(
        F.col("id").alias("customer_id"),
        smooth_signal.alias("smooth"),
        F.round(step_signal * 20).alias("steps"),
        F.lit(0.0).alias("constant"),
        (smooth_signal + step_signal + noise > 0).cast("int").alias("noisy"),
        (F.round(step_signal * 20) > 5).cast("int").alias("clear"),
        F.lit("train").alias("split"),
        (F.col("id") % NUM_FOLDS).cast("int").alias("fold"),
    )
    return repartition_for_training(synthetic_df, 9_000)


@pytest.fixture(scope="module")
def dataset(made_up):
    return Dataset(made_up, FeatureEncoder(FEATURES, [], None), "clear", seed=42)


def assert_same_model(actual: Classifier, estimator, train_df, full_df):
    model = estimator.fit(train_df.withColumn("features", as_vector(actual.features)))
    expected = Classifier(actual.name, model, actual.features)
    scores = [
        collect_by_key(classifier.predict(full_df), "customer_id", "churn_probability")
        for classifier in (actual, expected)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-9)
    assert actual.model.totalNumNodes == model.totalNumNodes


@pytest.mark.parametrize(("label", "rounds"), [("noisy", 3), ("clear", 23)])
def test_shared_pass_boosting_matches_spark_ml(made_up, label, rounds):
    subsets = [F.lit(True), F.col("fold") != 2]
    models = classifiers.fit_boosted_subsets(
        made_up, FEATURES, label, subsets, 42, rounds
    )
    estimator = GBTClassifier(
        labelCol=label,
        maxIter=rounds,
        maxDepth=6,
        stepSize=0.3,
        maxBins=384,
        minInfoGain=1e-12,
    )
    for actual, subset in zip(models, subsets, strict=True):
        assert_same_model(actual, estimator, made_up.filter(subset), made_up)


def test_boosting_uses_all_rows_when_split_points_are_sampled(made_up, monkeypatch):
    monkeypatch.setattr(boosting, "SPLIT_POINT_ROWS", 1_000)
    df_with_empty_partitions = made_up.repartition(8, "clear")
    [[tree]] = boosting.boost(
        df_with_empty_partitions, FEATURES, "clear", [F.lit(True)], 42, 1
    )
    label_counts = collect_by_key(made_up.groupBy("clear").count(), "clear", "count")
    assert (FEATURES[tree.feature], tree.threshold) == ("steps", 5.5)
    assert [leaf.sums[0] for leaf in tree.children] == [
        label_counts[0],
        label_counts[1],
    ]


def test_cross_validation_shares_data_passes_across_folds(spark, dataset):
    sc, rounds = spark.sparkContext, 40
    sc.setLocalProperty("spark.jobGroup.id", "boosted folds")
    try:
        folds = training.cross_validate(dataset, ["boosted_trees"], rounds).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [row.auc for row in folds] == [1.0] * NUM_FOLDS
    job_ids = sc.statusTracker().getJobIdsForGroup("boosted folds")
    assert rounds <= len(job_ids) < rounds * NUM_FOLDS


def test_node_id_caching_does_not_change_random_forest(made_up):
    actual = classifiers.fit_random_forest(made_up, FEATURES, "clear", seed=42)
    estimator = RandomForestClassifier(
        labelCol="clear",
        numTrees=100,
        maxDepth=8,
        featureSubsetStrategy="sqrt",
        seed=42,
    )
    assert_same_model(actual, estimator, made_up, made_up)


@pytest.mark.parametrize(("cores", "expected"), [(2, 1), (4, 2)])
def test_concurrent_forest_fits_are_limited_by_core_count(
    spark, dataset, monkeypatch, cores, expected
):
    active_threads, concurrency_samples = set(), []

    def fake_fit(name, data, fold, rounds):
        active_threads.add(threading.get_ident())
        time.sleep(0.3)
        concurrency_samples.append(len(active_threads))
        active_threads.remove(threading.get_ident())
        return name, fold

    monkeypatch.setattr(training, "fit_candidate", fake_fit)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    trials = list(product(["random_forest"], range(NUM_FOLDS)))
    assert training.fit_trials(dataset, trials) == dict(zip(trials, trials))
    assert max(concurrency_samples) == expected


def test_coalescing_partitions_preserves_rows(dataset):
    coalesced_df = dataset.in_larger_tasks().rows
    assert (
        dataset.rows.rdd.getNumPartitions(),
        coalesced_df.rdd.getNumPartitions(),
    ) == (2, 1)
    assert coalesced_df.collect() == sorted(dataset.rows.collect())


def test_boosting_rounds_do_not_shuffle(spark, made_up):
    sc, rounds = spark.sparkContext, 8
    repartitioned_df = repartition_for_training(made_up, 9_000, min_rows_per_task=100)
    sc.setLocalProperty("spark.jobGroup.id", "boosted rounds")
    try:
        boosting.boost(repartitioned_df, FEATURES, "clear", [F.lit(True)], 42, rounds)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_ids = sorted(tracker.getJobIdsForGroup("boosted rounds"))[-rounds:]
    assert [len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids] == [
        1
    ] * rounds


def test_other_models_train_concurrently_with_forests(dataset, monkeypatch):
    start_barrier = threading.Barrier(3, timeout=60)

    def fake_fit(*args, **kwargs):
        start_barrier.wait()
        return ["fitted"]

    for function_name in (
        "fit_candidate",
        "fit_boosted_subsets",
        "fit_logistic_subsets",
    ):
        monkeypatch.setattr(training, function_name, fake_fit)
    trials = list(product(classifiers.CANDIDATE_MODELS, [None]))
    assert set(training.fit_trials(dataset, trials)) == set(trials)


def test_histograms_reuse_bin_counts_when_label_determines_margin(monkeypatch):
    bins = np.random.default_rng(7).integers(9, size=(3, 500)).astype(np.uint16)
    signs = np.where(bins[1] > 5, 1, -1).astype(np.int8)
    label_margins = np.where(signs > 0, 1.25, -0.5)
    bin_counts = boosting._count_bins(bins, signs)
    perturbed_margins = label_margins + (np.arange(500) == 499)

    def build_expected_histograms(margins):
        targets = 4 * signs / (1 + np.exp(2 * signs * margins))
        return np.array(
            [
                [np.bincount(feature_bins, targets**n, 384) for feature_bins in bins]
                for n in range(3)
            ]
        )

    def build_histograms(margins):
        return boosting._build_histograms(
            [boosting.Node()], False, [(bins, signs, margins, bin_counts)]
        )[0]

    assert build_histograms(perturbed_margins) == pytest.approx(
        build_expected_histograms(perturbed_margins), rel=1e-12
    )
    expected = build_expected_histograms(label_margins)
    monkeypatch.setattr(
        np, "bincount", lambda *_: pytest.fail("The rows were counted again")
    )
    assert build_histograms(label_margins) == pytest.approx(expected, rel=1e-12)


def test_validation_coalesces_partitions_to_reduce_model_deserialization(
    made_up, dataset
):
    [classifier] = classifiers.fit_boosted_subsets(
        made_up, FEATURES, "clear", [F.lit(True)], 42, 1
    )
    data = replace(
        dataset, rows=repartition_for_training(made_up, 9_000, min_rows_per_task=90)
    )
    actual_df = training._predict_held_out(classifier, data, fold=3)
    expected_df = classifier.predict(data.held_out_rows(3))
    assert (expected_df.rdd.getNumPartitions(), actual_df.rdd.getNumPartitions()) == (
        10,
        2,
    )
    columns = actual_df.columns[1:]
    assert sorted(actual_df.select(columns).collect()) == sorted(
        expected_df.select(columns).collect()
    )


def test_later_rounds_skip_row_scans_when_label_determines_margin(spark, made_up):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    repartitioned_df = repartition_for_training(made_up, 9_000, min_rows_per_task=100)

    def count_tasks(rounds):
        job_group = f"tasks of {rounds} boosted rounds"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            [trees] = boosting.boost(
                repartitioned_df, FEATURES, "clear", [F.lit(True)], 42, rounds
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert len(trees) == rounds
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return sum(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )

    assert count_tasks(8) - count_tasks(2) == 6


@pytest.mark.parametrize("label", ["clear", "if(fold = 2, noisy, clear)", "0"])
def test_bin_counts_and_row_scans_produce_same_trees(made_up, monkeypatch, label):
    labelled_df = made_up.withColumn("label", F.expr(label))

    def fit_and_collect_nodes():
        subsets = [F.col("fold") != 2, F.lit(True)]
        return [
            [
                [(node.feature, node.threshold, *node.sums) for node in tree.nodes()]
                for tree in trees
            ]
            for trees in boosting.boost(labelled_df, FEATURES, "label", subsets, 42, 3)
        ]

    actual = fit_and_collect_nodes()
    monkeypatch.setattr(boosting, "_label_predictions", lambda root, bin_counts: None)
    assert actual == fit_and_collect_nodes()


def test_second_forest_fit_runs_concurrently_to_use_idle_cores(
    spark, made_up, dataset, monkeypatch
):
    active_folds, concurrency_samples = set(), []

    def fake_fit(name, data, fold, rounds):
        active_folds.add(fold)
        time.sleep(0.3)
        concurrency_samples.append(len(active_folds))
        active_folds.remove(fold)
        return name, fold

    data = replace(
        dataset, rows=repartition_for_training(made_up, 9_000, min_rows_per_task=100)
    )
    monkeypatch.setattr(training, "fit_candidate", fake_fit)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    trials = list(product(["random_forest"], range(NUM_FOLDS)))
    assert training.fit_trials(data, trials) == dict(zip(trials, trials))
    assert (data.rows.rdd.getNumPartitions(), max(concurrency_samples)) == (9, 2)
