import numpy as np
import pytest

from spendscope.churn.diagnostics import compute_feature_drift
from spendscope.operators.evaluation import classification_report, gains_table, roc_auc
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_by_key, pairwise_auc, rows

SCORES_SCHEMA = "g string, score double, label int"


def test_auc_counts_ties_as_half(spark):
    scored_rows = [
        ("a", 0.2, 0),
        ("a", 0.6, 0),
        ("a", 0.6, 1),
        ("a", 0.9, 1),
        ("one label", 0.5, 1),
    ]
    auc_df = roc_auc(
        make_df(spark, SCORES_SCHEMA, scored_rows), "score", "label", ["g"]
    )
    assert sorted(rows(auc_df)) == [("a", 2, 2, 0.875), ("one label", 1, 0, None)]


def test_auc_across_range_partitions_matches_pairwise_auc(spread_spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 2000)
    scores_by_group = {
        "continuous": rng.normal(labels, 1.5),
        "coarse": np.round(rng.normal(-labels, 2)),
        "constant": np.zeros(2000),
    }
    scored_rows = [
        (g, x, y)
        for g, scores in scores_by_group.items()
        for x, y in zip(scores, labels)
    ]
    auc_df = roc_auc(
        make_df(spread_spark, SCORES_SCHEMA, scored_rows), "score", "label", ["g"]
    )
    expected = {
        g: pairwise_auc(scores, labels) for g, scores in scores_by_group.items()
    }
    assert collect_by_key(auc_df, "g", "auc") == pytest.approx(expected, abs=1e-12)


def test_classification_report(spark):
    predictions_df = make_df(
        spark, "predicted int, label int", [(0, 0), (1, 0), (1, 1), (1, 1), (1, 1)]
    )
    assert_same_rows(
        rows(classification_report(predictions_df, "predicted", "label")),
        [
            ("0", 1.0, 1 / 2, 2 / 3, 2),
            ("1", 3 / 4, 1.0, 6 / 7, 3),
            ("accuracy", 0.8, 0.8, 0.8, 5),
            ("macro avg", 7 / 8, 3 / 4, 16 / 21, 5),
            ("weighted avg", 0.85, 0.8, 82 / 105, 5),
        ],
    )


def test_undefined_metrics_default_to_zero(spark):
    predictions_df = make_df(spark, "predicted int, label int", [(0, 0)])
    report = collect_by_key(
        classification_report(predictions_df, "predicted", "label"), "row_name"
    )
    assert tuple(report["1"]) == ("1", 0.0, 0.0, 0.0, 0)


def test_gains_by_decile(spread_spark):
    positive_ids = {0, 1, 2, 19}
    scored_rows = [
        (n, "a", float(-(n // 4)), int(n in positive_ids)) for n in range(20)
    ]
    df = make_df(
        spread_spark, f"id int, {SCORES_SCHEMA}", [*scored_rows, (0, "none", 0.5, 0)]
    )
    gains = rows(gains_table(df, "score", "label", "g", key="id"))
    assert len(gains) == 11
    assert gains[:3] == [
        ("a", 1, 0.0, 2, 2, 5.0, 50.0),
        ("a", 2, 0.0, 2, 1, 2.5, 75.0),
        ("a", 3, -1.0, 2, 0, 0.0, 75.0),
    ]
    assert gains[-2:] == [
        ("a", 10, -4.0, 2, 1, 2.5, 100.0),
        ("none", 1, 0.5, 1, 0, None, None),
    ]


def test_drift_matches_numpy_population_stability_index(spread_spark):
    def compute_psi(baseline, current):
        edges = np.sort(baseline)[[(len(baseline) - 1) * k // 10 for k in range(1, 10)]]
        counts = np.array(
            [
                np.bincount(edges.searchsorted(x), minlength=10)
                for x in (baseline, current)
            ]
        )
        smoothed_counts = counts[:, counts.any(0)] + 0.5
        p, q = smoothed_counts / smoothed_counts.sum(1, keepdims=True)
        return np.sum((q - p) * np.log(q / p))

    rng = np.random.default_rng(9)
    baseline = np.column_stack(
        [rng.normal(size=(900, 2)), rng.integers(0, 3, 900), [1] * 900]
    )
    current = baseline[:500] + [1, 0, 0, 0]
    features = ["shifted", "steady", "coded", "constant"]
    schema = ", ".join(f"{name} double" for name in features)
    dfs = [
        make_df(spread_spark, schema, matrix.tolist()) for matrix in (baseline, current)
    ]
    expected = [
        (name, compute_psi(baseline[:, i], current[:, i]), "stable" if i else "major")
        for i, name in enumerate(features)
    ]
    assert_same_rows(rows(compute_feature_drift(*dfs, features)), expected)


def test_detects_drift_when_unseen_category_replaces_rare_category(spark):
    feature = "customer_segment_encoded"
    unseen_code = 3.0
    baseline_df, current_df = (
        make_df(
            spark, f"{feature} double", zip([0.0] * 500 + [1.0] * 420 + [code] * 80)
        )
        for code in (2.0, unseen_code)
    )
    assert collect_by_key(
        compute_feature_drift(baseline_df, current_df, [feature]), "feature", "drift"
    ) == {feature: "major"}
