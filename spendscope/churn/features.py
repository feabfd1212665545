"""Derive the churn label and numeric features from enhanced customers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.execution import checkpoint
from spendscope.functions.bands import quantile_label
from spendscope.functions.numbers import finite_or_zero
from spendscope.functions.text import has_text
from spendscope.operators.credit import UTILIZATION_CATEGORIES
from spendscope.operators.lifecycle import is_churned
from spendscope.operators.quantiles import quantile_edges
from spendscope.operators.ranking import rank_within_group

LABEL = "is_churned"

# The model's candidate features, in input vector order.
NUMERIC_FEATURES = [
    "customer_tenure_months",
    "total_spend",
    "avg_transaction_amount",
    "transaction_count",
    "spend_volatility",
    "avg_monthly_spend",
    "transaction_frequency",
    "recency_days",
    "credit_utilization",
    "unique_categories",
    "digital_engagement_score",
    "annual_income",
]
ACCOUNT_CATEGORIES = [
    "customer_segment",
    "age_group",
    "employment_status",
    "geographic_region",
    "primary_card_type",
]
CATEGORIES = [*ACCOUNT_CATEGORIES, "utilization_category", "clv_segment"]
ENCODED_COLUMNS = {category: f"{category}_encoded" for category in CATEGORIES}
CANDIDATE_FEATURES = [*NUMERIC_FEATURES, *ENCODED_COLUMNS.values(), "spend_trend"]

SPEND_QUINTILES = ["Low", "Medium-Low", "Medium", "Medium-High", "High"]

# Placeholder category for nulls and empty strings.
MISSING_CATEGORY = "nan"

# A category index up to this size is inlined as literals; a larger one is joined.
MAX_INLINE_CODES = 500


def with_label(customers: DataFrame) -> DataFrame:
    return customers.withColumn(LABEL, is_churned())


def spend_quintile_edges(customers: DataFrame) -> list[Decimal]:
    return quantile_edges(customers, ["total_spend"], len(SPEND_QUINTILES))[
        "total_spend"
    ]


def with_derived_columns(
    customers: DataFrame, spend_edges: Sequence[Decimal]
) -> DataFrame:
    """Add the utilization category, spend quintile and spend trend if their input columns exist."""
    derived = {}
    if "credit_utilization" in customers.columns:
        derived["utilization_category"] = UTILIZATION_CATEGORIES.label(
            "credit_utilization"
        )
    if "total_spend" in customers.columns:
        derived["clv_segment"] = quantile_label(
            "total_spend", spend_edges, SPEND_QUINTILES
        )
    if "avg_monthly_spend" in customers.columns:
        # Always zero: a trend needs multiple rows per customer, and the input has only one.
        derived["spend_trend"] = F.lit(0.0)
    return customers.withColumns(derived)


def build_category_index(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature``, ``category``, ``code`` and ``customer_count`` for the string columns.

    Each column's categories are indexed from 0 in code point order.
    """
    map_args = [
        expr for column in columns for expr in (F.lit(column), _category(column))
    ]
    category_map = F.create_map(*map_args).cast("map<string,string>")
    counts_df = (
        customers.select(F.explode(category_map).alias("feature", "category"))
        .groupBy("feature", "category")
        .agg(F.count("*").alias("customer_count"))
    )
    return rank_within_group(counts_df, "feature", ["category"]).select(
        "feature",
        "category",
        (F.col("rank") - 1).cast("int").alias("code"),
        "customer_count",
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted preprocessing state: feature names, spend quintile edges and the category index.

    The encoder is fitted once and saved with the model, so a customer's features never depend on
    the other customers in the scoring batch.
    """

    features: list[str]
    spend_edges: list[Decimal]
    code_book: DataFrame

    @classmethod
    def fit(
        cls, customers: DataFrame, candidates: Sequence[str] = CANDIDATE_FEATURES
    ) -> FeatureEncoder:
        """Fit spend edges and category codes, and select the available candidate features.

        ``customers`` is scanned three times; checkpoint it if it is expensive to compute.
        """
        edges = (
            spend_quintile_edges(customers)
            if "total_spend" in customers.columns
            else []
        )
        derived_df = with_derived_columns(customers, edges)
        categories = [column for column in CATEGORIES if column in derived_df.columns]
        available = {
            *derived_df.columns,
            *(ENCODED_COLUMNS[column] for column in categories),
        }
        features = [feature for feature in candidates if feature in available]
        return cls(
            features, edges, checkpoint(build_category_index(derived_df, categories))
        )

    def encode(self, customers: DataFrame, *keep: Column | str) -> DataFrame:
        """Return the ``keep`` columns, then the features as doubles, with missing numbers set to 0.

        An unseen category gets its feature's next unused code. ``keep`` may include
        ``has_unseen_value``, which flags rows with an unseen category in an account attribute.
        """
        df = with_derived_columns(customers, self.spend_edges)
        categories = [
            column for column in CATEGORIES if ENCODED_COLUMNS[column] in self.features
        ]
        df, cardinalities = self._look_up_codes(df, categories)
        has_unseen = F.lit(False)
        for column in set(categories) & set(ACCOUNT_CATEGORIES):
            has_unseen |= F.isnull(ENCODED_COLUMNS[column])
        filled_codes = {
            ENCODED_COLUMNS[column]: F.coalesce(
                ENCODED_COLUMNS[column], F.lit(cardinalities.get(column, 0))
            )
            for column in categories
        }
        # Spark codegen puts all features in one method, which the JVM JIT-compiles only if short.
        feature_exprs = [
            (
                filled_codes[name].cast("double")
                if name in filled_codes
                else finite_or_zero(name)
            )
            for name in self.features
        ]
        return df.withColumn("has_unseen_value", has_unseen).select(
            *keep,
            *(expr.alias(name) for name, expr in zip(self.features, feature_exprs)),
        )

    def _look_up_codes(
        self, customers: DataFrame, categories: Sequence[str]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return customers with category codes (null if unseen) and each column's cardinality."""
        if self._inline_codes is not None:
            vocab = self._inline_codes
            codes = {
                ENCODED_COLUMNS[column]: _encode_category(column, vocab[column])
                for column in categories
            }
            return customers.withColumns(codes), {
                name: len(vocab[name]) for name in categories
            }
        for column in categories:
            codes = self.code_book.filter(F.col("feature") == column).select(
                F.col("category").alias("_category"),
                F.col("code").alias(ENCODED_COLUMNS[column]),
            )
            join_condition = _category(column) == F.col("_category")
            customers = customers.join(codes, join_condition, "left").drop("_category")
        return customers, dict(self.code_book.groupBy("feature").count().collect())

    @cached_property
    def _inline_codes(self) -> dict[str, list[str]] | None:
        """Each feature's categories in code order, or ``None`` if there are too many to inline."""
        entries = self.code_book.limit(MAX_INLINE_CODES + 1).collect()
        if len(entries) > MAX_INLINE_CODES:
            return None
        categories = defaultdict(list)
        for entry in sorted(entries, key=lambda entry: entry.code):
            categories[entry.feature].append(entry.category)
        return categories


def _category(column: str) -> Column:
    return F.when(has_text(column), F.col(column)).otherwise(MISSING_CATEGORY)


def _encode_category(column: str, categories: list[str]) -> Column:
    indices = F.lit(list(range(len(categories)))).cast("array<int>")
    code_map = F.map_from_arrays(F.lit(categories).cast("array<string>"), indices)
    return F.try_element_at(code_map, _category(column))
