"""Row-level transaction enrichment for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.bands import Bands
from spendscope.functions.dates import day_name, is_weekend, month_label

# Exclusive lower bound of each amount bucket. Refunds and zero amounts have no bucket.
AMOUNT_BUCKETS = Bands(
    {"Small": 0, "Medium": 50, "Large": 200, "Very Large": 500, "Premium": 1000}
)


def enrich_transactions(
    transactions: DataFrame, buckets: Bands = AMOUNT_BUCKETS
) -> DataFrame:
    """Add the amount bucket and calendar columns derived from the transaction date."""
    transaction_date = F.col("transaction_date")
    return transactions.withColumns(
        {
            "transaction_month": month_label(transaction_date),
            "transaction_year": F.year(transaction_date),
            "transaction_quarter": F.quarter(transaction_date),
            "day_of_week": day_name(transaction_date),
            "is_weekend": is_weekend(transaction_date),
            "amount_bucket": buckets.label("transaction_amount"),
        }
    )
