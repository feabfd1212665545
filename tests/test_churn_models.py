import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from spendscope.churn import classifiers, training
from spendscope.churn.classifiers import CANDIDATE_MODELS, Classifier, fit_candidate
from spendscope.churn.dataset import Dataset
from spendscope.churn.features import CANDIDATE_FEATURES, with_label
from spendscope.churn.model import ModelStore
from spendscope.churn.newton import fit_weights
from spendscope.errors import ModelNotTrainedError, TrainingDataError
from spendscope.execution import checkpoint
from spendscope.operators.vectors import repartition_for_training
from spendscope.plans import churn_training
from spendscope.plans.portfolio import Portfolio
from tests.builders import customer, transaction, make_df, write_sources
from tests.compare import collect_by_key, pairwise_auc, rows, run_reference_sql


@pytest.fixture(scope="module")
def customers(spark, sample_dir):
    return checkpoint(with_label(Portfolio(spark, sample_dir).customers_enhanced()))


@pytest.fixture(scope="module")
def dataset(customers):
    return Dataset.build(customers)


@pytest.fixture
def one_label_dir(tmp_path):
    return write_sources(
        tmp_path / "source",
        card_transactions=[transaction(n, age=n) for n in range(10)],
        customer_master=map(customer, range(10)),
    )


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularized logistic regression; return weights (intercept last) and probabilities."""
    stddevs = features.std(0)
    standardized = (features - features.mean(0)) / np.where(stddevs > 0, stddevs, 1)
    design = np.column_stack([standardized, np.ones(len(labels))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights, probabilities


@pytest.mark.parametrize(
    "plan", [churn_training.churn_boosted_trees, churn_training.churn_random_forest]
)
def test_tree_models_achieve_high_auc_on_test_set(spark, sample_dir, dataset, plan):
    scored_pdf = plan(spark, sample_dir).toPandas()
    assert dict(zip(scored_pdf.customer_id, scored_pdf.split)) == collect_by_key(
        dataset.rows, "customer_id", "split"
    )
    assert scored_pdf.churn_probability.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.churn_probability > 0.5)).all()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert pairwise_auc(test_pdf.churn_probability, test_pdf.is_churned) >= 0.95


def test_logistic_model_matches_reference_solver_on_training_set(spark, sample_dir):
    scored_pdf = (
        churn_training.churn_logistic(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
    )
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    features_pdf = (
        run_reference_sql("churn_features", sample_dir).df().set_index("customer_id")
    )
    features = features_pdf.loc[train_pdf.index, CANDIDATE_FEATURES].to_numpy()
    _, expected = fit_logistic_newton(features, train_pdf.is_churned.to_numpy())
    assert train_pdf.churn_probability.to_numpy() == pytest.approx(expected, abs=1e-3)
    assert pairwise_auc(test_pdf.churn_probability, test_pdf.is_churned) >= 0.95


@pytest.mark.parametrize("source", ["large_dir", "awkward_dir"])
def test_feature_weights_match_reference_solver(spark, request, source):
    source_dir = request.getfixturevalue(source)
    feature_names = [name for name in CANDIDATE_FEATURES if name != "recency_days"]
    features_pdf = run_reference_sql("churn_features", source_dir).df()
    weights, _ = fit_logistic_newton(
        features_pdf[feature_names].to_numpy(), features_pdf.is_churned.to_numpy()
    )
    actual = collect_by_key(
        churn_training.churn_feature_weights(spark, source_dir), "feature"
    )
    assert list(actual) == [*feature_names, "intercept"]
    assert [row.weight for row in actual.values()] == pytest.approx(weights, abs=1e-4)
    assert [row.odds_ratio for row in actual.values()] == pytest.approx(
        np.exp(weights), rel=1e-3
    )
    assert actual["spend_trend"].weight == 0


def test_fit_weights_converges_to_zero_gradient_with_outlier(spark):
    rng = np.random.default_rng(4)
    features = np.vstack([rng.normal(size=(600, 2)), [[4000, 4001]]])
    labels = np.append(features[:-1, 0] > 0, 0).astype(int)
    train_df = make_df(
        spark, "y int, a double, b double", zip(labels, *features.T)
    ).repartition(4)
    intercept, *weights = fit_weights(checkpoint(train_df))
    residuals = (1 + np.tanh((features @ weights + intercept) / 2)) / 2 - labels
    assert [residuals.sum(), *(residuals @ features + weights)] == pytest.approx(
        [0, 0, 0], abs=1e-4
    )


def test_boosting_runs_all_rounds_on_separable_data(trained, dataset):
    assert (
        trained.store.load().classifier.model.getNumTrees
        == classifiers.BOOSTING_ROUNDS
        == 100
    )
    assert fit_candidate("boosted_trees", dataset, rounds=3).model.getNumTrees == 3


def test_random_forest_is_independent_of_cluster_size(spark, monkeypatch):
    random_columns = [
        (F.xxhash64("id", F.lit(name)) / 2.0**63).alias(name) for name in "abc"
    ]
    synthetic_df = spark.range(20_000).select(
        F.col("id").alias("customer_id"), *random_columns
    )
    labelled_df = synthetic_df.withColumn("y", F.expr("int(a + b + c > 0)"))

    def fit_and_predict(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        repartitioned_df = repartition_for_training(
            labelled_df.repartition(cores), 20_000
        )
        assert repartitioned_df.rdd.getNumPartitions() == 3
        forest = classifiers.fit_random_forest(
            repartitioned_df, ["a", "b"], "y", seed=42
        )
        return collect_by_key(
            forest.predict(labelled_df.limit(200)), "customer_id", "churn_probability"
        )

    assert fit_and_predict(2) == fit_and_predict(4)


def test_random_forest_is_independent_of_input_partitioning(customers, dataset):
    def fit_and_predict(data):
        scored_df = fit_candidate("random_forest", data).predict(data.rows)
        return collect_by_key(scored_df, "customer_id", "churn_probability")

    assert fit_and_predict(Dataset.build(customers.repartition(5))) == fit_and_predict(
        dataset
    )


def test_cross_validation_matches_manual_fold_fit(spark, awkward_dir):
    customers_df = with_label(Portfolio(spark, awkward_dir).customers_enhanced())
    data = Dataset.build(customers_df, candidates=["transaction_count", "total_spend"])
    folds = collect_by_key(training.cross_validate(data, ["logistic"]), "fold")
    aucs = [folds[fold].auc for fold in range(5)]
    assert (folds[3].cv_mean, folds[3].cv_std) == pytest.approx(
        (np.mean(aucs), np.std(aucs))
    )
    assert (
        sum(row.validation_rows for row in folds.values())
        == data.fitting_rows().count()
    )

    train_df = data.rows.where("fold IN (0, 1, 3, 4)")
    classifier = classifiers.fit_logistic(train_df, data.encoder.features, data.label)
    scored_pdf = classifier.predict(data.rows.where("fold = 2")).toPandas()
    assert folds[2].validation_churned == scored_pdf.is_churned.sum()
    assert aucs[2] == pytest.approx(
        pairwise_auc(scored_pdf.churn_probability, scored_pdf.is_churned)
    )


def test_cross_validation_with_too_few_churned_customers(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        card_transactions=[
            transaction(n, age) for n, age in enumerate([1, 2, 3, 4, 99])
        ],
        customer_master=map(customer, range(5)),
    )
    cv_results_df = churn_training.churn_cross_validation(spark, source_dir)
    has_auc_df = cv_results_df.select(
        "model", "fold", "validation_rows", F.isnotnull("auc")
    )
    fold_sizes = list(enumerate([2, 1, 1, 0, 0]))
    expected = [
        (model, fold, size, fold == 0)
        for model in CANDIDATE_MODELS
        for fold, size in fold_sizes
    ]
    assert sorted(rows(has_auc_df)) == sorted(expected)


def test_training_on_two_customers_succeeds_with_null_metrics(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        card_transactions=[transaction(1, age=70), transaction(2, age=3)],
        customer_master=[customer(1), customer(2)],
    )
    leaderboard_df = churn_training.churn_model_training(
        spark, source_dir, str(tmp_path / "model")
    )
    expected = [(None, None, name == "boosted_trees") for name in CANDIDATE_MODELS]
    assert rows(leaderboard_df, "auc_score", "cv_mean", "is_best") == expected


def test_training_selects_first_model_with_highest_auc(trained, dataset):
    leaderboard = collect_by_key(trained.leaderboard, "model")
    assert list(leaderboard) == CANDIDATE_MODELS
    best_name = max(CANDIDATE_MODELS, key=lambda name: leaderboard[name].auc_score)
    assert [name for name, row in leaderboard.items() if row.is_best] == [best_name]
    assert trained.store.load().classifier.name == best_name
    for row in leaderboard.values():
        assert row[1:3] == training.label_counts(dataset.rows, dataset.label)
        assert min(row.auc_score, row.cv_mean) >= 0.95
        assert 0 <= row.cv_std <= 0.05
    assert sum(message.startswith("Feature ") for message in trained.messages) == 10


def test_training_rejects_single_class_data(spark, one_label_dir, tmp_path):
    with pytest.raises(TrainingDataError, match="0 of 10 customers"):
        churn_training.churn_model_training(
            spark, one_label_dir, str(tmp_path / "model")
        )
    assert not ModelStore(spark, str(tmp_path / "model")).has_model()
    assert churn_training.churn_feature_weights(spark, one_label_dir).count() == 0


def test_unknown_features_cannot_be_excluded(spark, one_label_dir, tmp_path):
    with pytest.raises(ValueError, match="recency"):
        churn_training.churn_model_training(
            spark, one_label_dir, str(tmp_path / "model"), exclude=("recency",)
        )


def test_save_and_load_preserves_each_model_type(spark, customers, dataset, tmp_path):
    for name in CANDIDATE_MODELS:
        model = training.train_model(name, dataset)
        ModelStore(spark, str(tmp_path)).save(model)
        loaded = ModelStore(spark, str(tmp_path)).load()
        assert loaded.classifier.name == name
        assert loaded.metrics == model.metrics
        assert loaded.encoder.features == CANDIDATE_FEATURES
        assert loaded.encoder.spend_edges == model.encoder.spend_edges
        assert rows(loaded.score(customers)) == rows(model.score(customers))


def test_model_roundtrip_report(spark, awkward_dir):
    report_pdf = churn_training.churn_model_roundtrip(spark, awkward_dir).toPandas()
    assert len(report_pdf) == len(
        run_reference_sql("extract_customers", awkward_dir).fetchall()
    )
    assert report_pdf.probability_before.between(0, 1).all()
    assert (
        report_pdf.probability_before.tolist() == report_pdf.probability_after.tolist()
    )


def test_untrained_model_raises_error(spark, tmp_path):
    with pytest.raises(ModelNotTrainedError, match="train one first"):
        ModelStore(spark, str(tmp_path)).load()
    with pytest.raises(ModelNotTrainedError, match="has not been trained"):
        Classifier("boosted_trees", GBTClassifier(), ["x"])
