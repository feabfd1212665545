"""Pre-aggregate transactions so that several reports can share a single scan.

Each pre-aggregated row holds its group's total ``transaction_amount``, latest ``transaction_date``
and row counts. Reports that use :func:`count_transactions` accept raw or pre-aggregated input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import ColumnOrName
from spendscope.functions.numbers import money_sum, safe_divide, total

# Maps a source column to the column holding its pre-aggregated non-null count ("*" counts all rows).
_COUNT_COLUMNS = {
    "*": "row_count",
    "transaction_amount": "amount_count",
    "transaction_id": "id_count",
}


def preaggregate_transactions(
    transactions: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Aggregate the total amount, latest date and row counts by the given keys."""
    return transactions.groupBy(*keys).agg(
        money_sum("transaction_amount").alias("transaction_amount"),
        F.max("transaction_date").alias("transaction_date"),
        *(F.count(column).alias(name) for column, name in _COUNT_COLUMNS.items()),
    )


def count_transactions(transactions: DataFrame, column: str = "*") -> Column:
    """Return an aggregate expression counting all transactions, or those with non-null ``column``."""
    return (
        total(_COUNT_COLUMNS[column])
        if _COUNT_COLUMNS[column] in transactions.columns
        else F.count(column)
    )


def mean_amount(transactions: DataFrame) -> Column:
    """Return an aggregate expression for the mean transaction amount, as a double."""
    return safe_divide(
        F.sum("transaction_amount"),
        count_transactions(transactions, "transaction_amount"),
    )
