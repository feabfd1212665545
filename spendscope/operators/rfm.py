"""Recency, frequency and monetary value (RFM) segmentation of the enhanced customers.

The exact scoring functions carry every input column through a sort, so pass only the columns
you need.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.execution import (
    checkpoint,
    checkpoint_columns,
    map_concurrently,
    run_concurrently,
)
from spendscope.functions.bands import quantile_bin
from spendscope.functions.numbers import money_sum_or_zero, percent_of_total
from spendscope.operators.overview import group_overview
from spendscope.operators.quantiles import quantile_edges
from spendscope.operators.ranking import rank_within_group
from spendscope.operators.vectors import (
    ScalingStats,
    as_vector,
    repartition_for_training,
)

SCORES = 5
MEASURES = ["recency_days", "transaction_frequency", "total_spend"]

# Maps each marketing category to its space-separated RFM codes.
CATEGORY_CODES = {
    "Champions": "445 454 455 544 545 554 555",
    "Loyal Customers": "335 344 345 354 355 435 444 543",
    "Potential Loyalists": "311 411 412 421 422 511 512",
    "New Customers": "313 314 315 413 414 415 424 425 513 514 515 521 522 523 531 532 533",
    "At Risk": "114 115 144 154 155 214 215",
    "Cannot Lose Them": (
        "124 125 134 135 142 143 145 152 153 224 225 234 235 242 243 244 245 252 253 254 255"
    ),
    "Hibernating": "113",
}
# Default category for unmapped or null codes.
OTHER_CATEGORY = "Lost"

# Approximate bin edges have a rank error of at most 0.1%.
APPROXIMATE_ACCURACY = 1_000


def with_frequency_rank(customers: DataFrame) -> DataFrame:
    """Add a unique ``frequency_rank`` by ascending frequency, breaking ties by customer ID.

    ``ranked_customers`` is the maximum rank. Both columns are null when the frequency is null.
    """
    flagged = customers.withColumn(
        "_transacts", F.col("transaction_frequency").isNotNull()
    )
    ranked = rank_within_group(
        flagged, "_transacts", ["transaction_frequency", "customer_id"]
    )
    has_frequency = F.col("_transacts")
    return ranked.select(
        *customers.columns,
        F.when(has_frequency, F.col("rank")).alias("frequency_rank"),
        F.when(has_frequency, F.col("group_size")).alias("ranked_customers"),
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add three exact quintile scores from 1 (worst) to 5, and concatenate them as ``rfm_score``.

    Frequency is scored by rank, which distributes tied customers across quintiles. Customers
    without transactions get null scores and do not affect the bin edges.
    """
    checkpointed = checkpoint(customers)
    ranked, edges = run_concurrently(
        customers.sparkSession,
        lambda: with_frequency_rank(checkpointed),
        lambda: quantile_edges(checkpointed, ["recency_days", "total_spend"], SCORES),
    )
    # Ranks run from 1 to n, so their bin edges can be computed directly from n.
    rank_edges = [
        F.expr(f"1 + (ranked_customers - 1) * {edge} DIV {SCORES}")
        for edge in range(1, SCORES)
    ]
    scores = _scores(
        quantile_bin(
            "recency_days", [math.floor(edge) for edge in edges["recency_days"]]
        ),
        quantile_bin("frequency_rank", rank_edges),
        quantile_bin("total_spend", edges["total_spend"]),
    )
    return (
        ranked.withColumns(scores)
        .withColumn(
            "rfm_score", F.concat(*(F.col(name).cast("string") for name in scores))
        )
        .drop("frequency_rank", "ranked_customers")
    )


def with_approximate_scores(
    customers: DataFrame, accuracy: int = APPROXIMATE_ACCURACY
) -> DataFrame:
    """Add RFM scores from approximate quintiles without sorting. Tied values get the same score."""
    checkpointed = checkpoint(customers)
    probabilities = [edge / SCORES for edge in range(1, SCORES)]
    cols = [F.col(measure).cast("double") for measure in MEASURES]
    estimates = checkpointed.agg(
        *(F.percentile_approx(col, probabilities, accuracy) for col in cols)
    )
    bins = [
        quantile_bin(col, edges or []) for col, edges in zip(cols, estimates.first())
    ]
    return checkpointed.withColumns(_scores(*bins))


def rfm_category(
    code_col: str, categories: Mapping[str, str] = CATEGORY_CODES
) -> Column:
    """Map an RFM code to the first matching marketing category, or ``OTHER_CATEGORY``."""
    cases = [
        F.when(F.col(code_col).isin(codes.split()), name)
        for name, codes in categories.items()
    ]
    return F.coalesce(*cases, F.lit(OTHER_CATEGORY))


def rfm_segments(customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each customer's ID, RFM code and ``customer_category``, plus the ``keep`` columns."""
    required_cols = dict.fromkeys(["customer_id", *MEASURES, *keep])
    return with_rfm_scores(checkpoint_columns(customers, *required_cols)).select(
        "customer_id",
        "rfm_score",
        rfm_category("rfm_score").alias("customer_category"),
        *keep,
    )


def rfm_summary(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, total spend and mean monthly spend by marketing category."""
    segments = rfm_segments(customers, keep=["total_spend", "avg_monthly_spend"])
    return group_overview(segments, "customer_category").orderBy("customer_category")


def rfm_migration(earlier_snapshot: DataFrame, later_snapshot: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by category transition, for customers in both snapshots.

    Each snapshot is scored using its own ranks and bin edges.
    """
    earlier_segments, later_segments = map_concurrently(
        later_snapshot.sparkSession,
        lambda customers: rfm_segments(customers, keep=["total_spend"]).drop(
            "rfm_score"
        ),
        [earlier_snapshot, later_snapshot],
    )
    return (
        earlier_segments.toDF("customer_id", "from_category", "spend_before")
        .join(
            later_segments.toDF("customer_id", "to_category", "spend_now"),
            "customer_id",
        )
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("customer_count"),
            percent_of_total(F.count("*"), "from_category").alias("share_of_from"),
            money_sum_or_zero("spend_before").alias("spend_before"),
            money_sum_or_zero("spend_now").alias("spend_now"),
        )
        .orderBy("from_category", "to_category")
    )


def rfm_clusters(customers: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Assign customers with transactions to ``k`` clusters using k-means on the RFM measures.

    The measures are long-tailed, so they are log-transformed and standardized before clustering.
    """
    features = dict(zip(["recency_z", "frequency_z", "monetary_z"], MEASURES))
    log_features = [
        F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0))).alias(feature)
        for feature, measure in features.items()
    ]
    transacting_customers = customers.filter(F.col("recency_days").isNotNull())
    unscaled = checkpoint(transacting_customers.select("customer_id", *log_features))
    stats = ScalingStats.fit(unscaled, list(features))
    scaled = repartition_for_training(
        unscaled.select("customer_id", *stats.columns()), stats.row_count
    )
    if stats.row_count == 0:
        return scaled.withColumn("cluster", F.lit(0))
    vectors = scaled.withColumn("features", as_vector(list(features)))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=k, seed=seed, predictionCol="cluster", maxIter=100, tol=0.01, solver="row"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _scores(
    recency_bin: Column, frequency_bin: Column, spend_bin: Column
) -> dict[str, Column]:
    return {
        "recency_score": SCORES + 1 - recency_bin,
        "frequency_score": frequency_bin,
        "monetary_score": spend_bin,
    }
