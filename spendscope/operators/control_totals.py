"""Control totals (row counts and exact sums) for reconciling a job's inputs and outputs."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.numbers import money_sum_or_zero
from spendscope.operators.labels import create_small_dataframe
from spendscope.schemas import BIGINT, MONEY_TOTAL, TEXT, struct


class Totals(NamedTuple):
    row_count: int
    amount_total: Decimal

    @staticmethod
    def aggregates(amount_col: str) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            money_sum_or_zero(amount_col).alias("amount_total"),
        ]

    @staticmethod
    def aggregates_where(
        condition: Column, amount_col: str = "transaction_amount"
    ) -> list[Column]:
        return [
            F.count_if(condition),
            money_sum_or_zero(F.when(condition, F.col(amount_col))),
        ]

    @classmethod
    def of(cls, df: DataFrame, amount_col: str = "transaction_amount") -> Totals:
        return cls(*df.agg(*cls.aggregates(amount_col)).first())


def compute_totals(df: DataFrame, **aggregates: list[Column]) -> dict[str, Totals]:
    """Compute several named totals in one pass, each from a count and an amount aggregate."""
    result = df.agg(
        *(F.struct(*exprs).alias(name) for name, exprs in aggregates.items())
    ).first()
    return {name: Totals(*result[name]) for name in aggregates}


def totals_report(
    spark: SparkSession, name_col: str, totals: Mapping[str, Totals]
) -> DataFrame:
    """Return one row per named total, with its name in ``name_col``."""
    rows = [{name_col: name, **total._asdict()} for name, total in totals.items()]
    schema = struct(**{name_col: TEXT}, row_count=BIGINT, amount_total=MONEY_TOTAL)
    return create_small_dataframe(spark, rows, schema)
