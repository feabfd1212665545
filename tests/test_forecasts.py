"""Forecast models outperform simple baselines on held-out data."""

from datetime import date

import numpy as np
import pytest

from spendscope.plans.forecasts import campaign_response_model, customer_value_forecast
from tests.builders import AS_OF, contact, customer, transaction, write_sources
from tests.compare import assert_same_rows, pairwise_auc, rows

YEAR_AGO = date(2023, 11, 15)


def test_spend_forecast_beats_past_spend_on_rank_correlation(spark, large_dir):
    forecast_pdf = customer_value_forecast(spark, large_dir).toPandas()
    spend_pdf = forecast_pdf[["past_spend", "next_spend", "predicted_spend"]].astype(
        float
    )
    train = spend_pdf[forecast_pdf.split == "train"]
    test = spend_pdf[forecast_pdf.split == "test"]
    assert len(test) == round(0.2 * (len(train) + len(test)))
    rank_correlation = test.rank().corr().next_spend
    assert rank_correlation.predicted_spend > rank_correlation.past_spend + 0.05
    assert train.predicted_spend.sum() == pytest.approx(train.next_spend.sum(), rel=0.1)


def test_spend_windows_and_customers_are_selected_per_cutoff(spark, tmp_path):
    amounts_by_age = {731: 1, 730: 2, 366: 4, 365: 8, 0: 16, -1: 32}
    source_dir = write_sources(
        tmp_path,
        card_transactions=[
            *(
                transaction(n, *purchase)
                for purchase in amounts_by_age.items()
                for n in (1, 2, 9)
            ),
            transaction(3, 5, None),
        ],
        customer_master=[
            customer(1),
            customer(2, status="CLOSED"),
            customer(3),
            customer(4),
        ],
    )
    forecast_df = customer_value_forecast(spark, source_dir)
    assert_same_rows(
        rows(forecast_df.drop("predicted_spend")),
        [
            (YEAR_AGO, 1, "train", 6, 24),
            (YEAR_AGO, 2, "train", 6, 24),
            (AS_OF, 1, "forecast", 24, None),
            (AS_OF, 3, "forecast", 0, None),
        ],
    )


def test_response_model_beats_engagement_score_on_auc(spark, large_dir):
    customers_df = spark.read.parquet(f"{large_dir}/customer_master.parquet")
    test_df = campaign_response_model(spark, large_dir).where("split = 'test'")
    scores_pdf = test_df.join(customers_df, "customer_id").toPandas()
    baseline_auc = pairwise_auc(
        scores_pdf.digital_engagement_score.fillna(0), scores_pdf.responded
    )
    assert (
        pairwise_auc(scores_pdf.response_probability, scores_pdf.responded)
        > baseline_auc + 0.03
    )


def test_response_features_use_only_year_before_campaign_start(spark, tmp_path):
    amounts_by_age = {458: 1, 457: 2, 93: 4, 92: 8, 0: 16, None: 32}
    source_dir = write_sources(
        tmp_path,
        card_transactions=[
            transaction(1, age, amount) for age, amount in amounts_by_age.items()
        ],
        customer_master=[customer(1, status="CLOSED"), customer(2)],
        marketing_campaigns=[
            contact(1, 7, 92),
            contact(1, 7, 50, response_flag=1),
            contact(2, 7, 92, response_flag=None),
            contact(1, 8, 91),
            contact(1, 9, -1),
            contact(99, 9, -1),
            contact(1, None),
        ],
    )
    scores_df = campaign_response_model(spark, source_dir)
    assert sorted(rows(scores_df.drop("start_date", "response_probability"))) == [
        (7, 1, "train", 1, 6),
        (7, 2, "train", 0, 0),
        (8, 1, "test", 0, 12),
        (9, 1, "planned", 0, 28),
    ]


@pytest.mark.parametrize("source", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("plan", [customer_value_forecast, campaign_response_model])
def test_forecasts_are_finite_and_non_negative(spark, request, plan, source):
    result_rows = plan(spark, request.getfixturevalue(source)).collect()
    forecasts = np.array([row[-1] for row in result_rows])
    assert (np.isfinite(forecasts) & (forecasts >= 0)).all()
    assert (len(forecasts) > 0) == (source == "awkward_dir")
