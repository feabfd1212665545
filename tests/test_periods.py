from datetime import date

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from spendscope.operators.extracts import approved_transactions
from spendscope.periods import (
    ALL_TIME,
    Period,
    add_months,
    closed_month_ends,
    since_months_before,
    trailing_year,
)
from spendscope.schemas import CARD_TRANSACTIONS
from tests.builders import AS_OF, make_table_df, transaction
from tests.compare import values


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(-36, 36))
def test_add_months_matches_pandas(day, months):
    assert (
        add_months(day, months)
        == (pd.Timestamp(day) + pd.DateOffset(months=months)).date()
    )


def test_month_is_closed_on_its_last_day():
    assert closed_month_ends(date(2024, 3, 30), 2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert closed_month_ends(date(2024, 3, 31), 2) == [
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]


def test_period_filters_handle_boundaries_and_null_dates(spark):
    ages = [367, 366, 365, 0, -1, None]
    transactions_df = make_table_df(
        spark,
        CARD_TRANSACTIONS,
        [transaction(customer_id, age) for customer_id, age in enumerate(ages)],
    )

    def get_ages_in_period(period):
        return [
            ages[n]
            for n in values(
                approved_transactions(transactions_df, period), "customer_id"
            )
        ]

    assert get_ages_in_period(trailing_year(AS_OF)) == [365, 0]
    assert get_ages_in_period(since_months_before(AS_OF, 12)) == [366, 365, 0, -1]
    assert get_ages_in_period(Period(last=AS_OF)) == [367, 366, 365, 0]
    assert get_ages_in_period(ALL_TIME) == ages
