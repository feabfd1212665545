import zlib

import numpy as np
import pytest

from spendscope.llm import quality, queries
from spendscope.llm.quality import (
    RandomFourierFeatures,
    fit_isotonic_curve,
    score_quality,
)
from tests.builders import make_df
from tests.compare import collect_by_key, pairwise_auc, rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    read_table_rows,
)

# Synthetic low-quality text: a single repeated word, or text with a high symbol ratio.
LOW_QUALITY_ROWS = [
    (200 + n, "buy " * (30 + n) if n % 2 else generate_text(n).replace(" ", "$$$ "))
    for n in range(30)
]
HIGH_QUALITY_ROWS = [(100 + n, generate_text(100 + n, 40 + n)) for n in range(30)]
LABELS = [
    (doc_id, int(doc_id < 200)) for doc_id, _ in [*HIGH_QUALITY_ROWS, *LOW_QUALITY_ROWS]
]


def labels(spark, label_rows):
    return make_df(spark, "doc_id long, quality int", label_rows)


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    predictions = collect_by_key(queries.quality_scores(spark, large_dir), "doc_id")
    assert len(predictions) == len(read_table_rows(large_dir, "documents", "doc_id"))
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    label_rows = read_table_rows(large_dir, "labels", "doc_id", "quality")
    scores, y_true = np.array(
        [
            (predictions[doc_id].score, y)
            for doc_id, y in label_rows
            if predictions[doc_id].held_out
        ]
    ).T
    assert pairwise_auc(scores, y_true) > 0.99
    assert np.mean((scores >= 0.5) == y_true) > 0.99
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.01)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = RandomFourierFeatures.draw(np.zeros(3), bandwidths, 20_000, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_distributed_fit_matches_ridge_solution(spread_spark):
    statistics_df = quality.compute_text_statistics(
        create_documents_df(spread_spark, [*HIGH_QUALITY_ROWS, *LOW_QUALITY_ROWS])
    )
    model = quality.fit_quality_model(
        statistics_df, labels(spread_spark, LABELS), size=32, ridge=0.5
    )
    statistics = collect_by_key(statistics_df, "doc_id", "statistics")
    features = model.features(np.array([statistics[doc_id] for doc_id, _ in LABELS]))
    residuals = features @ model.weights - [label for _, label in LABELS]
    assert features.T @ residuals == pytest.approx(
        [*(-0.5 * model.weights[:-1]), 0], abs=1e-6
    )


def test_isotonic_calibration_pools_adjacent_violators():
    bins = np.array([[2, 0.0, 0], [1, 0.2, 1], [3, 1.2, 1], [2, 1.8, 2]])
    knots, probabilities = fit_isotonic_curve(bins)
    assert knots == pytest.approx([0, 0.35, 0.9])
    assert probabilities.tolist() == [0, 0.5, 1]


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_labels = [*LABELS, *LABELS[:3], (None, 1), (4, None), (5, 7), (999, 0)]
    result_rows = rows(
        score_quality(
            create_edge_case_documents_df(
                spark, [*HIGH_QUALITY_ROWS, *LOW_QUALITY_ROWS]
            ),
            labels(spark, edge_case_labels),
        )
    )
    assert len(result_rows) == len(EDGE_CASE_ROWS) + len(LABELS)
    assert all(0 <= score <= 1 for _, score in result_rows)
    scores = dict(result_rows)
    assert scores[1] == scores[2]
    assert scores[4] > 0.5
    assert all(round(scores[doc_id]) == label for doc_id, label in LABELS)


@pytest.mark.parametrize(
    "given, score", [([], 0.5), ([(100, 1)], 1), ([(100, 0), (101, 0)], 0)]
)
def test_empty_or_single_class_labels_yield_constant_score(spark, given, score):
    result_df = score_quality(
        create_documents_df(spark, HIGH_QUALITY_ROWS), labels(spark, given)
    )
    assert set(values(result_df, "score")) == {score}


def test_handles_empty_input(spark):
    assert (
        score_quality(create_documents_df(spark, []), labels(spark, LABELS)).collect()
        == []
    )
