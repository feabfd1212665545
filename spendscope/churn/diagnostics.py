"""Feature diagnostics: target leakage, association with the churn label, and drift."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.churn.features import ENCODED_COLUMNS, LABEL
from spendscope.churn.newton import fit_weights
from spendscope.churn.training import label_counts
from spendscope.execution import broadcast_if_small, checkpoint
from spendscope.functions.bands import Bands, quantile_bin
from spendscope.operators.evaluation import roc_auc
from spendscope.operators.labels import create_small_dataframe, fill_missing_labels
from spendscope.operators.quantiles import exact_quantiles
from spendscope.operators.vectors import ScalingStats
from spendscope.schemas import DOUBLE, TEXT, struct

# The label is derived by thresholding this feature.
LEAKING_FEATURE = "recency_days"

# Conventional thresholds for the population stability index (PSI).
DRIFT_LEVELS = Bands(
    {"moderate": 0.1, "major": 0.25}, includes_floor=True, otherwise="stable"
)
DRIFT_BINS = 10


def compute_feature_auc(df: DataFrame, features: list[str]) -> DataFrame:
    """Compute the exact AUC of each feature used alone as a churn score.

    An AUC near 0 or 1 indicates target leakage; near 0.5, the feature is not predictive on its own.
    """
    long_df = df.unpivot(LABEL, features, "feature", "value")
    auc_df = roc_auc(long_df, "value", LABEL, ["feature"])
    return fill_missing_labels(auc_df, "feature", features, ["positives", "negatives"])


def compute_logistic_weights(df: DataFrame, features: list[str]) -> DataFrame:
    """Compute the weight and odds ratio of each standardized feature and the ``intercept``.

    Fits a logistic regression to convergence on all rows. The result is empty unless both classes
    are present.
    """
    df = checkpoint(df.select(LABEL, *features))
    customer_count, churned_count = label_counts(df, LABEL)
    weights = {}
    if 0 < churned_count < customer_count:
        standardized_df = df.select(LABEL, *ScalingStats.fit(df, features).columns())
        intercept, *coefficients = fit_weights(standardized_df).tolist()
        weights = dict(zip(features, coefficients), intercept=intercept)
    return create_small_dataframe(
        df.sparkSession,
        [
            {"feature": feature, "weight": weight, "odds_ratio": math.exp(weight)}
            for feature, weight in weights.items()
        ],
        struct(feature=TEXT, weight=DOUBLE, odds_ratio=DOUBLE),
    )


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, features: list[str]
) -> DataFrame:
    """Compute each feature's ``psi`` and ``drift`` level, sorted by descending PSI.

    The population stability index compares the two distributions over the baseline's exact deciles.
    Encoded categorical features are binned by code, with a separate code for unseen values. Counts
    are smoothed by adding 0.5, so the index stays finite when a bin is empty in one dataset.
    """

    def unpivot_features(df: DataFrame, is_baseline: bool) -> DataFrame:
        long_df = df.unpivot([], features, "feature", "value")
        return long_df.withColumn("is_baseline", F.lit(is_baseline))

    def bin_proportion(condition: Column) -> Column:
        smoothed_count = F.count_if(condition) + 0.5
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )

    baseline_long = unpivot_features(checkpoint(baseline.select(*features)), True)
    in_baseline = F.col("is_baseline")
    deciles = (
        exact_quantiles(baseline_long, "feature", "value", DRIFT_BINS)
        .groupBy("feature")
        .pivot("edge", list(range(1, DRIFT_BINS)))
        .max("lower")
    )
    edges = [F.col(edge) for edge in deciles.columns[1:]]
    is_categorical = F.col("feature").isin(*ENCODED_COLUMNS.values())
    bin_id = F.when(is_categorical, F.col("value")).otherwise(
        quantile_bin("value", edges)
    )
    psi = F.sum((F.col("now") - F.col("then")) * F.log(F.col("now") / F.col("then")))
    return (
        baseline_long.unionByName(unpivot_features(current, False))
        .join(broadcast_if_small(deciles), "feature")
        .groupBy("feature", bin_id.alias("bin"))
        .agg(
            bin_proportion(in_baseline).alias("then"),
            bin_proportion(~in_baseline).alias("now"),
        )
        .groupBy("feature")
        .agg(psi.alias("psi"), DRIFT_LEVELS.label(psi).alias("drift"))
        .orderBy(F.desc("psi"), "feature")
    )
