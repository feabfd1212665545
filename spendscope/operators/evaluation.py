"""Exact binary classification metrics for scores and predictions, computed per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numbers import zero_if_null, percent, safe_divide
from spendscope.operators.ranking import rank_within_group

_MEASURES = ["precision", "recall", "f1"]


def roc_auc(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the area under the ROC curve (``auc``) per group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null if either class is absent. Pairs are never materialized and scores
    are not binned. Distinct scores are range-partitioned, pairs within each partition are counted
    in parallel, and cross-partition pairs are derived from the partition totals.
    """
    is_positive = F.col(label_col) == 1
    score_counts = (
        df.groupBy(*group_cols, score_col)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
        .withColumn("points", _pair_count(F.col("negatives")))
        .repartitionByRange(*group_cols, score_col)
        .withColumn("_range", F.spark_partition_id())
    )
    partition_counts = _merge_score_ranges(
        score_counts, [*group_cols, "_range"], score_col
    )
    return _merge_score_ranges(partition_counts, group_cols, "_range").select(
        *group_cols,
        "positives",
        "negatives",
        safe_divide("points", _pair_count(F.col("negatives") * 2)).alias("auc"),
    )


def classification_report(
    df: DataFrame, prediction_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support as five rows per group, labelled by ``row_name``.

    The rows are the classes ``0`` and ``1``, ``accuracy``, and the unweighted and support-weighted
    class means, ``macro avg`` and ``weighted avg``. Undefined ratios are reported as 0.
    """

    def compute_class_metrics(class_label: int) -> Column:
        is_actual = F.col(label_col) == class_label
        is_predicted = F.col(prediction_col) == class_label
        actual_count = F.count_if(is_actual)
        predicted_count = F.count_if(is_predicted)
        true_positives = F.count_if(is_actual & is_predicted)
        return F.struct(
            zero_if_null(safe_divide(true_positives, predicted_count)).alias(
                "precision"
            ),
            zero_if_null(safe_divide(true_positives, actual_count)).alias("recall"),
            zero_if_null(
                safe_divide(true_positives * 2, actual_count + predicted_count)
            ).alias("f1"),
            actual_count.alias("support"),
        )

    def build_row(
        name: str, get_metric: Callable[[str], Column], support: Column
    ) -> Column:
        metrics = [get_metric(field).alias(field) for field in _MEASURES]
        return F.struct(
            F.lit(name).alias("row_name"), *metrics, support.alias("support")
        )

    negative = F.col("no")
    positive = F.col("yes")
    total_count = F.col("everyone")

    def weighted_average(field: str) -> Column:
        return zero_if_null(
            safe_divide(
                negative[field] * negative["support"]
                + positive[field] * positive["support"],
                total_count,
            )
        )

    report_rows = F.array(
        build_row("0", negative.getField, negative["support"]),
        build_row("1", positive.getField, positive["support"]),
        build_row(
            "accuracy",
            lambda field: zero_if_null(safe_divide("correct", total_count)),
            total_count,
        ),
        build_row(
            "macro avg",
            lambda field: (negative[field] + positive[field]) / 2,
            total_count,
        ),
        build_row("weighted avg", weighted_average, total_count),
    )
    return (
        df.groupBy(*group_cols)
        .agg(
            compute_class_metrics(0).alias("no"),
            compute_class_metrics(1).alias("yes"),
            F.count_if(F.col(label_col) == F.col(prediction_col)).alias("correct"),
            F.count("*").alias("everyone"),
        )
        .select(*group_cols, F.inline(report_rows))
    )


def gains_table(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_col: str,
    key: str = "customer_id",
) -> DataFrame:
    """Count each group's positives by score decile, highest scores first.

    ``lift`` is the decile's positive rate divided by the group's. ``captured_pct`` is the cumulative
    percentage of the group's positives. Ties are broken by ``key``, which must be unique.
    """
    scores_df = df.select(
        group_col, key, label_col, (-F.col(score_col)).alias("_descending")
    )
    decile = F.expr("int((rank - 1) * 10 DIV group_size) + 1").alias("decile")
    group_window = Window.partitionBy(group_col)
    total_positives = F.sum("positives").over(group_window)
    overall_rate = safe_divide(total_positives, F.sum("row_count").over(group_window))
    cumulative_positives = F.sum("positives").over(group_window.orderBy("decile"))
    return (
        rank_within_group(scores_df, group_col, ["_descending", key])
        .groupBy(group_col, decile)
        .agg(
            (-F.max("_descending")).alias("lowest_score"),
            F.count("*").alias("row_count"),
            F.sum(label_col).alias("positives"),
        )
        .withColumns(
            {
                "lift": safe_divide(
                    safe_divide("positives", "row_count"), overall_rate
                ),
                "captured_pct": percent(cumulative_positives, total_positives),
            }
        )
        .orderBy(group_col, "decile")
    )


def _pair_count(negatives: Column) -> Column:
    """Multiply positives by ``negatives`` as decimals; billions of each would overflow a bigint."""
    return F.col("positives").cast("decimal(19,0)") * negatives


def _merge_score_ranges(
    score_ranges: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive score ranges. A concordant pair adds 2 to ``points`` and a tie adds 1."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        score_ranges.withColumn(
            "beaten", zero_if_null(F.sum("negatives").over(preceding_window))
        )
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(F.col("points") + _pair_count(F.col("beaten") * 2)).alias("points"),
        )
    )
