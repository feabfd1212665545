"""Check the error bounds of approximate and clustering results against exact computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.operators import rfm, sketches
from spendscope.plans import segmentation, spending, sql
from spendscope.plans.portfolio import Portfolio
from spendscope.schemas import CARD_TRANSACTIONS
from tests.builders import customer, make_table_df, transaction, write_sources
from tests.compare import assert_same_rows, rows, run_sql, run_reference_sql, values


@pytest.fixture(params=["large_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, source_dir, tmp_path):
    exact_rows = run_sql(
        source_dir,
        f"""
        SELECT merchant_category, coalesce(month, 'all'), count(*),
               count(DISTINCT customer_id), count(DISTINCT merchant_name)
        FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS month
              FROM ({sql.render_statement("approved_twelve_months")}))
        GROUP BY merchant_category, ROLLUP (month)
        """,
    ).fetchall()
    approx_rows = rows(spending.approx_category_reach(spark, source_dir, str(tmp_path)))
    estimates = {row[:3]: row[3:] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05)

    sketches_df = spark.read.parquet(str(tmp_path / "reach_summaries"))
    assert_same_rows(rows(sketches.category_reach(sketches_df)), approx_rows)


def test_reach_is_invariant_to_duplicates_order_and_partitioning(spark, large_dir):
    def estimate_reach(transactions_df):
        reach_df = sketches.category_reach(sketches.reach_summaries(transactions_df))
        return rows(reach_df.drop("transaction_count"))

    original_df = (
        Portfolio(spark, large_dir)
        .approved()
        .withColumn("merchant_category", F.lit("Any"))
    )
    duplicated_df = original_df.unionByName(original_df).repartition(
        5, "authorization_code"
    )
    assert_same_rows(estimate_reach(duplicated_df), estimate_reach(original_df))


def test_percentiles_are_input_values_within_rank_tolerance(spark, source_dir):
    transactions = run_reference_sql("extract_transactions", source_dir).filter(
        "transaction_amount NOTNULL"
    )
    amounts_by_category = dict(
        transactions.aggregate("merchant_category, list(transaction_amount)").fetchall()
    )
    actual = spending.approx_amount_percentiles(spark, source_dir).collect()
    assert len(actual) == len(amounts_by_category)
    for row in actual:
        amounts = amounts_by_category[row.merchant_category]
        assert row.transaction_count == len(amounts)
        assert (row.min_amount, row.max_amount) == (min(amounts), max(amounts))
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in amounts
            assert (
                sum(x < row[name] for x in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(x <= row[name] for x in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_percentiles_preserve_max_decimal_amount(spark):
    max_amount_df = make_table_df(
        spark, CARD_TRANSACTIONS, [transaction(amount="9999999999999999.99")]
    )
    assert set(map(str, sketches.amount_percentiles(max_amount_df).first()[2:])) == {
        "9999999999999999.99"
    }


def test_approx_rfm_score_boundaries_are_near_exact_quintiles(spark, source_dir):
    scores_pdf = segmentation.approx_rfm_scores(spark, source_dir).toPandas()
    assert len(scores_pdf) == len(
        run_reference_sql("extract_customers", source_dir).fetchall()
    )
    quintiles = {
        "recency_days": 6 - scores_pdf.recency_score,
        "transaction_frequency": scores_pdf.frequency_score,
        "total_spend": scores_pdf.monetary_score,
    }
    for measure, quintile in quintiles.items():
        series = scores_pdf[measure].astype(float)
        assert series.isna().equals(quintile.isna())
        for k in range(1, 5):
            boundary = series[quintile <= k].max()
            assert (series[quintile > k] > boundary).all()
            assert (series < boundary).sum() <= (k / 5 + 0.005) * series.count() + 1
            assert (series <= boundary).sum() >= (k / 5 - 0.005) * series.count() - 1


def test_clusters_are_compact_and_converged(spark, large_dir):
    clusters_pdf = (
        segmentation.rfm_clusters(spark, large_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    customers_pdf = (
        run_reference_sql("customers_enhanced", large_dir)
        .df()
        .dropna(subset="recency_days")
    )
    measures = customers_pdf.sort_values("customer_id")[rfm.MEASURES].astype(float)
    log_measures = np.log1p(measures.clip(lower=0).to_numpy())
    points = clusters_pdf[["recency_z", "frequency_z", "monetary_z"]].to_numpy()
    assert points == pytest.approx(
        (log_measures - log_measures.mean(0)) / log_measures.std(0)
    )

    cluster_ids = clusters_pdf.cluster.to_numpy()
    assert set(cluster_ids) == set(range(8))
    centroids = np.array([points[cluster_ids == k].mean(0) for k in range(8)])
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assert (squared_distances.argmin(1) == cluster_ids).mean() >= 0.97
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= (points**2).sum() / 2


def test_fewer_distinct_points_than_clusters(spark, tmp_path):
    input_dir = write_sources(
        tmp_path,
        card_transactions=[transaction(n, age=n % 3) for n in range(6)],
        customer_master=map(customer, range(6)),
    )
    cluster_ids = values(
        segmentation.rfm_clusters(spark, input_dir).orderBy("customer_id"), "cluster"
    )
    assert cluster_ids[:3] == cluster_ids[3:]
    assert sorted(cluster_ids[:3]) == [0, 1, 2]


def test_segmentation_handles_identical_customers_and_empty_input(
    spark, tmp_path, empty_dir
):
    input_dir = write_sources(
        tmp_path,
        card_transactions=[transaction(n, 3, "0.10") for n in range(3)],
        customer_master=map(customer, range(4)),
    )
    expected = [(n, 0.0, 0.0, 0.0, 0) for n in range(3)]
    assert sorted(rows(segmentation.rfm_clusters(spark, input_dir))) == expected
    assert segmentation.rfm_clusters(spark, empty_dir).count() == 0
    assert segmentation.approx_rfm_scores(spark, empty_dir).count() == 0
