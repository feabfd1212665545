"""Report tests on a synthetic portfolio small enough to calculate expected results by hand.

Customer  Segment  Region  Limit   Approved purchases (date, amount, category)        Annual spend
1         Retail   North   3,044   Nov 15: 100 Fuel                                            100
2         Retail   North   3,044   Oct 27: 150 Fuel; Nov 5: 50 Food                            200
3         Retail   South   3,044   Sep 1: 100 Food; Oct 10: 200 Travel                         300
4         Retail   South   3,044   May 28: 500 Travel; Sep 4: -100 Travel                      400
5         Trade    South   30,440  Aug 3: 600 Fuel; Aug 7: 400 Food; June 2022: 99,000       1,000
6         Trade    North   1,000   none
7 (closed)                         Nov 14: 70 Fuel
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spendscope.plans.catalog import all_plans
from tests.builders import contact, customer, transaction, write_sources
from tests.compare import assert_same_rows, collect_by_key, rows

CUSTOMER_SINCE_DATE = date(2020, 11, 15)


def make_purchase(customer_id, month, day, amount, category, year=2024, **overrides):
    card_fields = {
        "merchant_category": category,
        "card_number_hash": f"card {customer_id}",
    }
    transaction_fields = {
        "transaction_date": date(year, month, day),
        "transaction_type": "PURCHASE",
    }
    return transaction(
        customer_id, amount=amount, **{**card_fields, **transaction_fields, **overrides}
    )


def make_customer(
    customer_id, segment, region, credit_limit, since_date=CUSTOMER_SINCE_DATE
):
    dimensions = {"customer_segment": segment, "geographic_region": region}
    return customer(
        customer_id,
        credit_limit=credit_limit,
        customer_since_date=since_date,
        **dimensions,
    )


TRANSACTIONS = [
    make_purchase(1, 11, 15, 100, "Fuel"),
    make_purchase(2, 10, 27, 150, "Fuel", created_timestamp=datetime(2024, 11, 2, 8)),
    make_purchase(2, 11, 5, 50, "Food", merchant_name="Diner"),
    make_purchase(3, 9, 1, 100, "Food"),
    make_purchase(
        3, 10, 10, 200, "Travel", created_timestamp=datetime(2024, 10, 31, 23, 59)
    ),
    make_purchase(4, 5, 28, 500, "Travel"),
    make_purchase(4, 9, 4, -100, "Travel", transaction_type="REFUND"),
    make_purchase(5, 8, 3, 600, "Fuel"),
    make_purchase(5, 8, 7, 400, "Food"),
    make_purchase(5, 6, 1, 99_000, "Fuel", year=2022),
    make_purchase(7, 11, 14, 70, "Fuel"),
    make_purchase(1, 11, 1, 100, "Fuel", transaction_status="DECLINED"),
    make_purchase(8, 11, 1, None, "Fuel", transaction_status="approved "),
]
CUSTOMERS = [
    make_customer(1, "Retail", "North", 3044),
    make_customer(2, "Retail", "North", 3044),
    make_customer(3, "Retail", "South", 3044),
    make_customer(4, "Retail", "South", 3044),
    make_customer(5, "Trade", "South", 30_440),
    make_customer(6, "Trade", "North", 1000, date(2024, 10, 1)),
    customer(
        7, status="CLOSED", credit_limit=0, customer_since_date=date(2024, 10, 31)
    ),
]
CASHBACK_CAMPAIGN = {"campaign_type": "Cashback", "campaign_cost": 200}
CONTACTS = [
    contact(1, 1, 50, response_flag=1, conversion_flag=1, revenue_generated=300),
    contact(5, 1, 50, response_flag=1),
    contact(2, 1, 50),
    contact(3, 1, 50),
    contact(
        1,
        2,
        20,
        response_flag=1,
        conversion_flag=1,
        revenue_generated=100,
        **CASHBACK_CAMPAIGN,
    ),
    contact(5, 3, 200, channel="SMS", campaign_cost=0),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    source_dir = write_sources(
        tmp_path_factory.mktemp("worked"),
        card_transactions=TRANSACTIONS,
        customer_master=CUSTOMERS,
        marketing_campaigns=CONTACTS,
    )
    return lambda name, **options: all_plans()[name](spark, source_dir, **options)


def test_audit_detects_each_data_quality_issue(report):
    assert set(rows(report("source_quality_audit").filter("failed_rows > 0"))) == {
        ("card_transactions", "repeated_id", 1, 13),
        ("card_transactions", "unknown_customer", 1, 13),
        ("card_transactions", "null_amount", 1, 13),
        ("card_transactions", "near_status", 1, 13),
        ("customer_master", "bad_limit", 1, 7),
    }


def test_cross_sell_requires_high_spend_and_recent_activity(report):
    assert rows(report("cross_sell_candidates")) == []
    august_df = report("cross_sell_candidates", as_of=date(2024, 8, 15))
    assert rows(august_df) == [(5, "Trade", None, 1000, 8, "Q4")]


def test_roll_rates_track_monthly_tier_transitions(report):
    august = date(2024, 8, 31)
    september = date(2024, 9, 30)
    october = date(2024, 10, 31)
    assert_same_rows(
        rows(report("inactivity_roll_rates").filter(F.col("month_end") >= august)),
        [
            (august, "High Risk", "Active", 1, 100.0),
            (august, "Medium Risk", "High Risk", 1, 100.0),
            (september, "Active", "Low Risk", 1, 100.0),
            (september, "High Risk", "Active", 1, 100.0),
            (october, "Active", "Active", 1, 50.0),
            (october, "Active", "Low Risk", 1, 50.0),
            (october, "Low Risk", "Medium Risk", 1, 100.0),
        ],
    )


def test_projection_applies_trailing_year_transition_rates(report):
    # In Retail, two of three transitions from Active went to Low Risk, and the only transition
    # from Low Risk went to Medium Risk.
    retail_df = report("inactivity_tier_projection").filter(
        "customer_segment = 'Retail'"
    )
    monthly_dfs = (retail_df.filter(F.col("months_ahead") == n) for n in (0, 1))
    projections = [
        collect_by_key(df, "tier", "expected_customers") for df in monthly_dfs
    ]
    assert projections[0] == {
        "Active": 2,
        "Low Risk": 1,
        "Medium Risk": 0,
        "High Risk": 0,
    }
    assert projections[1] == pytest.approx(
        {"Active": 2 / 3, "Low Risk": 4 / 3, "Medium Risk": 1, "High Risk": 0}
    )


def test_empty_portfolio_reports_only_customer_count_and_spend(spark, empty_dir):
    insights_df = all_plans()["portfolio_insight_texts"](spark, empty_dir).dropna()
    assert rows(insights_df, "display_text") == [("0 active customers",), ("$0.0M",)]


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_totals_reconcile_across_reports(spark, request, source):
    names = [
        "portfolio_kpis",
        "spend_reconciliation",
        "rfm_summary",
        "rfm_migration",
        "spend_cube",
    ]
    source_dir = request.getfixturevalue(source)
    report_dfs = (all_plans()[name](spark, source_dir) for name in names)
    kpis_df, reconciliation_df, rfm_df, migration_df, cube_df = report_dfs
    customer_count, spend, *_ = kpis_df.first()
    assert collect_by_key(reconciliation_df, "bucket", "amount")["reported"] == spend
    assert rows(rfm_df.groupBy().sum("customer_count", "total_spend")) == [
        (customer_count, spend)
    ]
    to_category_counts = dict(
        migration_df.groupBy("to_category").sum("customer_count").collect()
    )
    assert to_category_counts == collect_by_key(
        rfm_df, "customer_category", "customer_count"
    )
    spend_by_level = dict(cube_df.groupBy("rollup_level").sum("total_spend").collect())
    assert spend_by_level == dict.fromkeys(range(16), spend)


def test_cube_counts_distinct_customers_per_cell(report):
    cells = set(rows(report("spend_cube")))
    assert {
        (15, None, None, None, None, 9, 2000, 5),
        (14, None, None, None, "Travel", 3, 600, 2),
        (9, None, "Retail", "South", None, 4, 700, 2),
        (7, "2024-08", None, None, None, 2, 1000, 1),
        (0, "2024-09", "Retail", "South", "Travel", 1, -100, 1),
    } <= cells
