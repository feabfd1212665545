from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.churn import features
from spendscope.churn.dataset import with_stratified_split
from spendscope.churn.features import FeatureEncoder
from spendscope.operators.vectors import ScalingStats
from spendscope.plans import churn_training
from tests.builders import make_df
from tests.compare import collect_by_key, pairwise_auc, rows, run_reference_sql

CUSTOMERS_SCHEMA = (
    "customer_id long, customer_segment string, total_spend decimal(28,2)"
)


@pytest.mark.parametrize(
    "inline_limit", [features.MAX_INLINE_CODES, 1], ids=["inline", "joined"]
)
def test_encoder_uses_category_codes_and_bin_edges_from_training_data(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(features, "MAX_INLINE_CODES", inline_limit)
    train_df = make_df(
        spark, CUSTOMERS_SCHEMA, [(1, "other", 0), (2, "Z", 100), (3, None, 100)]
    )
    encoder = FeatureEncoder.fit(train_df)
    assert encoder.features == [
        "total_spend",
        "customer_segment_encoded",
        "clv_segment_encoded",
    ]
    assert encoder.spend_edges == [Decimal(40), Decimal(80), Decimal(100), Decimal(100)]

    unseen_df = make_df(
        spark,
        CUSTOMERS_SCHEMA,
        [(4, "Z", 40), (5, "", 81), (6, "other", None), (7, "z", 101)],
    )
    assert sorted(
        rows(encoder.encode(unseen_df, "customer_id", "has_unseen_value"))
    ) == [
        (4, False, 40.0, 0.0, 0.0),
        (5, False, 81.0, 1.0, 1.0),
        (6, False, 0.0, 2.0, 2.0),
        (7, True, 101.0, 3.0, 2.0),
    ]


def test_encoder_selects_only_candidate_features_present_in_schema(spark):
    customers_df = make_df(
        spark, "customer_id string, recency_days int, other int", [("a", None, 1)]
    )
    encoder = FeatureEncoder.fit(customers_df)
    assert encoder.features == ["recency_days"]
    assert rows(encoder.encode(customers_df, "customer_id")) == [("a", 0.0)]


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_split_is_stratified_exactly(spark, request, source):
    source_dir = request.getfixturevalue(source)
    split_pdf = churn_training.stratified_split(spark, source_dir).toPandas()
    labels = dict(
        row[:2] for row in run_reference_sql("churn_labels", source_dir).fetchall()
    )
    assert dict(zip(split_pdf.customer_id, split_pdf.is_churned)) == labels
    assert (split_pdf.fold.isna() == (split_pdf.split == "test")).all()
    for _, stratum_pdf in split_pdf.groupby("is_churned"):
        assert abs((stratum_pdf.split == "test").sum() - 0.2 * len(stratum_pdf)) < 1
        fold_sizes = stratum_pdf.fold.value_counts()
        assert sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        assert fold_sizes.max() - fold_sizes.min() <= 1


def test_split_depends_only_on_seed(spark, spread_spark):
    def assign_splits(session, num_partitions, seed):
        labelled_df = session.range(2000).selectExpr(
            "id customer_id", "int(id < 600) is_churned"
        )
        return collect_by_key(
            with_stratified_split(labelled_df.repartition(num_partitions), seed=seed),
            "customer_id",
        )

    baseline = assign_splits(spark, 1, seed=42)
    assert assign_splits(spread_spark, 6, seed=42) == baseline
    assert assign_splits(spark, 1, seed=43) != baseline
    held_out_flags = [int(row.split == "test") for row in baseline.values()]
    assert pairwise_auc(baseline, held_out_flags) == pytest.approx(0.5, abs=0.05)


def test_split_rejects_invalid_test_share(spark):
    with pytest.raises(ValueError, match="test share"):
        with_stratified_split(spark.range(1), test_share=20)


def test_scaling_is_fitted_on_training_rows_only(spark, awkward_dir):
    scaled_pdf = churn_training.scaled_features(spark, awkward_dir).toPandas()
    raw_pdf = (
        run_reference_sql("churn_features", awkward_dir).df().set_index("customer_id")
    )
    assert len(scaled_pdf) == len(raw_pdf) * len(features.CANDIDATE_FEATURES)
    for name, feature_pdf in scaled_pdf.groupby("feature"):
        assert feature_pdf.raw_value.tolist() == pytest.approx(
            raw_pdf[name][feature_pdf.customer_id].tolist()
        )
        train_values = feature_pdf.raw_value[feature_pdf.split == "train"]
        expected = (feature_pdf.raw_value - train_values.mean()) / (
            np.std(train_values) or 1
        )
        assert feature_pdf.scaled_value.tolist() == pytest.approx(expected.tolist())


def test_constant_feature_is_centred_but_not_scaled(spark):
    scaling = ScalingStats.fit(spark.range(1000).select(F.lit(0.1).alias("x")), ["x"])
    unseen_df = make_df(spark, "x double", [(0.1,), (2.1,)])
    assert rows(unseen_df.select(*scaling.columns())) == [(0.0,), (2.0,)]
