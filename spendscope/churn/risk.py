"""Churn risk bands and reports on scored customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.bands import Bands
from spendscope.functions.text import has_text
from spendscope.operators.labels import fill_missing_labels
from spendscope.operators.ranking import top_rows

# Churn probability bands. Lower bounds are exclusive, so a probability of exactly 0 has no band.
HIGH_RISK = "High"
RISK_BANDS = Bands({"Low": 0, "Medium": 0.3, HIGH_RISK: 0.7})

SCORE_COLUMNS = [
    "customer_id",
    "customer_segment",
    "total_spend",
    "recency_days",
    "churn_probability",
    "churn_risk",
]


def band_distribution(scores: DataFrame) -> DataFrame:
    """Count customers per risk band, including empty bands, sorted by count descending."""
    counts = _count_by(scores, "churn_risk")
    all_bands = fill_missing_labels(
        counts, "churn_risk", RISK_BANDS.labels, ["customer_count"]
    )
    return all_bands.orderBy(
        F.desc("customer_count"), RISK_BANDS.position("churn_risk")
    )


def high_risk_by_segment(scores: DataFrame) -> DataFrame:
    """Count high-risk customers per non-blank segment, sorted by count descending.

    Segments with no high-risk customers are omitted.
    """
    counts = _count_by(
        _filter_high_risk(scores).filter(has_text("customer_segment")),
        "customer_segment",
    )
    return counts.orderBy(F.desc("customer_count"), "customer_segment")


def build_watchlist(scores: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` high-risk customers by total spend."""
    high_risk = _filter_high_risk(scores).select(*SCORE_COLUMNS).drop("churn_risk")
    return top_rows(
        high_risk, [F.desc_nulls_last("total_spend"), "customer_id"], k, "spend_rank"
    )


def _filter_high_risk(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("churn_risk") == HIGH_RISK)


def _count_by(scores: DataFrame, column: str) -> DataFrame:
    return scores.groupBy(column).agg(F.count("*").alias("customer_count"))
