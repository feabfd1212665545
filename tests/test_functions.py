import statistics
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendscope.churn.risk import RISK_BANDS
from spendscope.functions import dates, formats, numbers, text
from spendscope.functions.bands import quantile_bin, quantile_label
from spendscope.functions.columns import with_pushdown_barrier
from spendscope.operators.credit import UTILIZATION_CATEGORIES
from spendscope.operators.management import INACTIVITY_TIERS, VALUE_TIERS
from spendscope.operators.transactions import AMOUNT_BUCKETS
from tests.builders import make_df
from tests.compare import rows, values

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expr_fn, data_type, inputs):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return values(df.select(expr_fn("x").alias("result")), "result")


@few_examples
@given(
    st.lists(st.integers(-(10**9), 10**9), min_size=50, max_size=200),
    st.sampled_from([1, 2]),
)
@example([125, 375, 1015, 2675], 2)
def test_round_half_even_matches_numpy(spark, thousandths, digits):
    inputs = [value / 1000 for value in thousandths]
    rounded = evaluate_expression(
        spark, lambda x: numbers.round_half_even(x, digits), "double", inputs
    )
    assert rounded == np.round(inputs, digits).tolist()


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_safe_divide_returns_null_for_zero_divisor_or_null_input(request, session):
    pairs = [(1, 4), (1, 0), (None, 2), (2, None)]
    df = make_df(request.getfixturevalue(session), "a decimal(18,2), b int", pairs)
    assert rows(df.select(numbers.safe_divide("a", "b"))) == [
        (0.25,),
        (None,),
        (None,),
        (None,),
    ]


def test_finite_or_zero(spark):
    inputs = [-1.5, None, float("nan"), float("inf"), float("-inf")]
    assert evaluate_expression(spark, numbers.finite_or_zero, "double", inputs) == [
        -1.5,
        0,
        0,
        0,
        0,
    ]


def test_money_sum_is_exact_beyond_double_precision(spark):
    amounts_df = make_df(
        spark, "x decimal(18,2)", [("9999999999999999.99",)] * 20 + [("0.01",)]
    )
    assert amounts_df.agg(numbers.money_sum("x")).first()[0] == Decimal(
        "199999999999999999.81"
    )


def test_aggregates_on_all_null_input(spark):
    null_df = make_df(spark, "x decimal(18,2)", [(None,)])
    aggregates = (
        numbers.money_sum("x"),
        numbers.money_sum_or_zero("x"),
        numbers.mean("x"),
    )
    assert rows(null_df.agg(*aggregates)) == [(None, 0, None)]


@pytest.mark.parametrize(
    "amounts",
    [
        ["100", "300"],
        ["9.99", "9.99", "9.99", "10.00"],
        ["1000000000000.01", "1000000000000.02", "1000000000000.03"],
        ["9999999999999999.99", "-9999999999999999.99"] * 80,
    ],
    ids=["plain", "on a half cent", "large and close", "beyond exact sums"],
)
def test_money_stddev_matches_python_stdev(spark, amounts):
    df = make_df(spark, "x decimal(18,2)", [(amount,) for amount in [*amounts, None]])
    expected = float(statistics.stdev(map(Decimal, amounts)))
    actual = df.repartition(3).agg(numbers.money_stddev("x")).first()[0]
    assert actual == pytest.approx(expected, rel=1e-14)


def test_money_stddev_is_null_for_single_value(spark):
    df = make_df(spark, "x decimal(18,2)", [(5,), (None,)])
    assert df.agg(numbers.money_stddev("x")).first()[0] is None


@few_examples
@given(st.lists(st.integers(-2, 24), min_size=20, max_size=60))
def test_bands_match_pandas_cut(spark, steps):
    inputs = [step * 50.0 for step in steps]
    edges = [*AMOUNT_BUCKETS.floors.values(), np.inf]
    expected = pd.cut(inputs, edges, labels=AMOUNT_BUCKETS.labels)
    actual = evaluate_expression(spark, AMOUNT_BUCKETS.label, "double", inputs)
    assert actual == [None if pd.isna(label) else label for label in expected]


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            AMOUNT_BUCKETS,
            {-5: None, 0: None, 0.01: "Small", 50: "Small", 1000.01: "Premium"},
        ),
        (
            RISK_BANDS,
            {
                0: None,
                0.3: "Low",
                0.31: "Medium",
                0.7: "Medium",
                0.71: "High",
                1: "High",
            },
        ),
        (
            UTILIZATION_CATEGORIES,
            {None: None, 25: "Low", 100: "Very High", 101: "Overlimit"},
        ),
        (
            INACTIVITY_TIERS,
            {-1: "Active", 30: "Active", 60: "Low Risk", 91: "High Risk"},
        ),
        (
            VALUE_TIERS,
            {None: "Minimal Value", 4999.99: "Minimal Value", 5000: "Low Value"},
        ),
        (
            VALUE_TIERS,
            {20000: "Medium Value", 49999.99: "Medium Value", 50000: "High Value"},
        ),
    ],
)
def test_band_edges(spark, bands, expected):
    assert evaluate_expression(spark, bands.label, "double", expected) == list(
        expected.values()
    )


def test_quantile_bin_groups_ties_and_preserves_nulls(spark):
    inputs = [1, 2, 2, 3, 4, 5, 6, None]
    actual = evaluate_expression(
        spark, lambda x: quantile_bin(x, [2, 3.5, 5.25]), "int", inputs
    )
    assert actual == [1, 1, 1, 2, 3, 3, 4, None]
    assert evaluate_expression(
        spark, lambda x: quantile_bin(x, []), "int", [1, None]
    ) == [1, None]


def test_quantile_label_preserves_nulls_with_codegen(spark):
    nullable_id = F.nullif("id", F.lit(2))
    labelled_df = spark.range(3, numPartitions=1).select(
        quantile_label(nullable_id, [0], ["a", "b"])
    )
    assert rows(labelled_df) == [("a",), ("b",), (None,)]


def test_calendar_fields_match_python(spread_spark):
    # 1994-12-31 does not exist in the session time zone.
    days = [
        date(1994, 12, 31),
        date(1969, 12, 29),
        *(date(2024, 3, day) for day in range(8, 15)),
    ]
    expected = {
        dates.month_label: [day.strftime("%Y-%m") for day in days],
        dates.day_name: [pd.Timestamp(day).day_name() for day in days],
        dates.is_weekend: [day.weekday() >= 5 for day in days],
    }
    for function, expected_values in expected.items():
        assert (
            evaluate_expression(spread_spark, function, "date", days) == expected_values
        )


def test_rolling_money_sum_uses_calendar_days_not_rows(spark):
    spend_rows = [
        (1, date(2024, 1, day), amount) for day, amount in [(1, 1), (2, 10), (4, 100)]
    ]
    daily_df = make_df(
        spark,
        "k int, day date, x decimal(18,2)",
        [*spend_rows, (2, date(2024, 1, 3), 7)],
    )
    rolling_df = daily_df.withColumns(
        {
            "back": dates.rolling_money_sum("x", "k", "day", -2, -1),
            "ahead": dates.rolling_money_sum("x", "k", "day", 0, 2),
        }
    )
    expected = [(0, 11), (1, 110), (10, 100), (0, 7)]
    assert rows(rolling_df.orderBy("k", "day"), "back", "ahead") == expected


def test_exact_match_and_case_or_space_variants(spark):
    inputs = ["ACTIVE", " active ", "ACTIVE\n", "ACTıVE", "", None]
    exact_matches = evaluate_expression(
        spark, lambda x: text.equals_exactly(x, "ACTIVE"), "string", inputs
    )
    variant_matches = evaluate_expression(
        spark, lambda x: text.is_case_or_space_variant(x, "ACTIVE"), "string", inputs
    )
    assert exact_matches == [True, False, False, False, False, None]
    assert variant_matches == [False, True, False, False, False, None]


def test_pushdown_barrier_keeps_nulls_and_prevents_inlining_into_filters(spark):
    barrier_df = spark.range(3).select(
        with_pushdown_barrier(F.cbrt(F.nullifzero("id"))).alias("x")
    )
    assert barrier_df.count() == 3
    filtered_df = barrier_df.where("x > 1 OR x < -1")
    assert str(filtered_df._jdf.queryExecution().optimizedPlan()).count("CBRT") == 1


@pytest.mark.parametrize(
    ("function", "value", "shown"),
    [
        (formats.as_count, 1234567, "1,234,567"),
        (formats.as_dollars, 1234.56, "$1,235"),
        (formats.as_millions, 1234567890, "$1234.6M"),
        (formats.as_percentage, 0.26, "0.3%"),
        (formats.as_percentage, None, None),
    ],
)
def test_formats(spark, function, value, shown):
    assert evaluate_expression(spark, function, "double", [value]) == [shown]
