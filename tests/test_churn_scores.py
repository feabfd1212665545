"""Tests that churn reports match the saved model's scores and never retrain it."""

from collections import Counter

import pytest

from spendscope.churn import risk
from spendscope.churn.features import ACCOUNT_CATEGORIES, CANDIDATE_FEATURES
from spendscope.churn.model import ModelStore
from spendscope.plans import churn_scores, churn_training
from spendscope.plans.churn_training import default_model_dir
from spendscope.plans.portfolio import Portfolio
from tests.builders import customer, days_ago, make_df, write_sources
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    pairwise_auc,
    rows,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def run(spark, sample_dir, trained):
    return lambda plan: plan(spark, sample_dir, trained.store.path)


@pytest.fixture(scope="module")
def scores(run):
    return run(churn_scores.churn_scoring).collect()


def compute_churn_auc(scored_rows) -> float:
    labels = [int((row.recency_days or 0) > 60) for row in scored_rows]
    return pairwise_auc([row.churn_probability for row in scored_rows], labels)


def test_every_active_customer_is_scored(scores, sample_dir):
    projection = ", ".join(risk.SCORE_COLUMNS[:4])
    expected = (
        run_reference_sql("customers_enhanced", sample_dir)
        .project(projection)
        .fetchall()
    )
    assert_same_rows([row[:4] for row in scores], expected)
    assert all(0 <= row.churn_probability <= 1 for row in scores)
    assert all(
        (row.churn_risk == "High") == (row.churn_probability > 0.7) for row in scores
    )
    assert compute_churn_auc(scores) >= 0.95


def test_band_distribution(run, scores):
    counts = Counter(row.churn_risk for row in scores)
    bands = [(band, counts[band]) for band in risk.RISK_BANDS.labels]
    expected = sorted(bands, key=lambda band: -band[1])
    assert rows(run(churn_scores.churn_band_distribution)) == expected


def test_high_risk_by_segment(run, scores):
    high_risk_segments = [
        row.customer_segment for row in scores if row.churn_risk == "High"
    ]
    expected = sorted(
        Counter(filter(None, high_risk_segments)).items(), key=lambda r: (-r[1], r[0])
    )
    assert rows(run(churn_scores.high_risk_by_segment)) == expected


def test_watchlist(run, scores):
    high_risk_rows = [row for row in scores if row.churn_probability > 0.7]
    top_spenders = sorted(
        high_risk_rows, key=lambda row: (-row.total_spend, row.customer_id)
    )[:20]
    expected = [(rank, *row[:5]) for rank, row in enumerate(top_spenders, 1)]
    assert rows(run(churn_scores.high_risk_watchlist)) == expected


def test_reports_handle_edge_case_scores(spark):
    edge_case_df = make_df(
        spark,
        "customer_id long, customer_segment string, total_spend int, recency_days int, "
        "churn_probability double, churn_risk string",
        [
            (1, "A", 9, 1, 0.0, None),
            (2, "", None, None, 0.9, "High"),
            (3, None, -1, 70, 1.0, "High"),
        ],
    )
    assert rows(risk.band_distribution(edge_case_df)) == [
        ("High", 2),
        ("Low", 0),
        ("Medium", 0),
    ]
    assert rows(risk.high_risk_by_segment(edge_case_df)) == []
    assert rows(risk.build_watchlist(edge_case_df), "spend_rank", "customer_id") == [
        (1, 3),
        (2, 2),
    ]


def test_feature_importance(run):
    ranked = run(churn_scores.churn_feature_importance).collect()
    assert sorted(row.feature for row in ranked) == sorted(CANDIDATE_FEATURES)
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert [row.importance_rank for row in ranked] == list(range(1, 21))
    assert [row.in_top_ten for row in ranked] == [True] * 10 + [False] * 10
    assert ranked[0].feature == "recency_days"
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_each_candidate_has_a_classification_report(run):
    report_df = run(churn_scores.churn_classification_report)
    assert report_df.count() == 15
    assert (
        min(
            collect_by_key(
                report_df.filter("row_name = 'accuracy'"), "model", "f1"
            ).values()
        )
        > 0.9
    )


def test_drift_is_measured_for_every_feature(run):
    drift = collect_by_key(run(churn_scores.churn_feature_drift), "feature", "psi")
    assert sorted(drift) == sorted(CANDIDATE_FEATURES)
    assert drift["recency_days"] > drift["annual_income"] > drift["spend_trend"] == 0


def test_ensure_model_trains_only_when_model_is_missing(
    spark, trained, tmp_path, monkeypatch
):
    trained_model_dirs = []

    def record_training_call(spark, source_dir, model_dir, as_of):
        trained_model_dirs.append(model_dir)

    monkeypatch.setattr(churn_scores, "churn_model_training", record_training_call)
    for model_dir in (trained.store.path, str(tmp_path)):
        churn_scores.ensure_model(Portfolio(spark, "unused"), model_dir)
    assert trained_model_dirs == [str(tmp_path)]


def test_on_demand_training_matches_full_training(
    spark, sample_dir, trained, scores, tmp_path
):
    assert_same_rows(
        rows(churn_scores.churn_scoring(spark, sample_dir, str(tmp_path))), scores
    )
    metrics = ModelStore(spark, str(tmp_path)).load().metrics
    cv_means = {
        name: model_metrics["cv_mean"] for name, model_metrics in metrics.items()
    }
    assert cv_means == pytest.approx(
        collect_by_key(trained.leaderboard, "model", "cv_mean")
    )


def test_default_model_dir_depends_on_source_data_and_as_of_date(spark, tmp_path):
    source_dir = write_sources(tmp_path, customer_master=[customer(1)])
    initial_model_dir = default_model_dir(Portfolio(spark, source_dir))
    assert default_model_dir(Portfolio(spark, source_dir)) == initial_model_dir
    assert (
        default_model_dir(Portfolio(spark, source_dir, days_ago(1)))
        != initial_model_dir
    )
    write_sources(tmp_path, customer_master=[customer(1), customer(2)])
    assert default_model_dir(Portfolio(spark, source_dir)) != initial_model_dir


def test_scoring_reuses_customers_materialized_during_training(
    spark, sample_dir, trained, scores, tmp_path, monkeypatch
):
    def save_pretrained_model(data, store, rounds):
        store.save(trained.store.load())

    monkeypatch.setattr(churn_training, "_training_data", lambda *args: None)
    monkeypatch.setattr(churn_training, "_train_and_store", save_pretrained_model)
    scored_df = churn_scores.churn_scoring(spark, sample_dir, str(tmp_path))
    assert {path.split("/")[-2] for path in scored_df.inputFiles()} == {
        "customers_enhanced"
    }
    assert_same_rows(rows(scored_df), scores)
