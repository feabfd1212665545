"""Physical plan checks that guard report scalability."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendscope import execution
from spendscope.plans.catalog import all_plans
from spendscope.schemas import CARD_TRANSACTIONS
from spendscope.sources.parquet import table_path
from tests.builders import contact, customer, make_table_df, transaction, write_sources

HOT_KEY_ROW_COUNT = 30_000

REPORTS = """
    monthly_spend_growth segment_performance region_performance merchant_category_share
    value_tier_summary inactivity_tier_summary segment_profile top_categories
    spend_quartile_profile spend_histogram utilization_box_stats rfm_summary top_campaigns
    campaign_response_by_rfm campaign_spend_lift high_value_retention_list customer_top_categories
    customer_transaction_stats spend_trend rolling_credit_utilization spend_cube segment_daily_spend
    approx_amount_percentiles cohort_activity activity_spells inactivity_tier_projection
    source_quality_audit spend_reconciliation late_posting_restatement transaction_dedup
    churn_feature_auc churn_rule_report spend_bridge segment_transaction_mix
    region_marketing_coverage merchant_concentration regular_merchants unusual_spend_days
""".split()

CHANGE_LOG_JOBS = """
    transaction_merge customer_master_upsert customers_enhanced_incremental portfolio_close
    transaction_range_reload point_in_time_transactions
""".split()


@pytest.fixture(scope="module")
def hot_key_dir(tmp_path_factory):
    """Source tables skewed to one customer, one campaign, and one transaction ID or null."""
    skewed_rows = [
        transaction(0, n % 100, n, transaction_id="hot" if n % 2 else None)
        for n in range(HOT_KEY_ROW_COUNT)
    ]
    return write_sources(
        tmp_path_factory.mktemp("hot-key"),
        card_transactions=skewed_rows + [transaction(n, 5 * n) for n in range(20)],
        customer_master=map(customer, range(20)),
        marketing_campaigns=[
            contact(0, revenue_generated=n) for n in range(HOT_KEY_ROW_COUNT)
        ],
    )


@pytest.fixture(scope="module")
def executed(spark, hot_key_dir):
    """Map each report name to its executed physical plans, including checkpoint plans."""
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def run_report(name):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "2")
        result_df = all_plans()[name](session, hot_key_dir)
        result_df.collect()
        session_dfs = [
            df for df in list(checkpointed_dfs) if df.sparkSession is session
        ]
        return [
            df._jdf.queryExecution().executedPlan() for df in [*session_dfs, result_df]
        ]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(df_class, "checkpoint", checkpoint_spy)
        return dict(zip(REPORTS, pool.map(run_report, REPORTS)))


@pytest.fixture
def planned(spark, awkward_dir, monkeypatch):
    """Job runner that captures the plan text of each DataFrame checkpointed, written or returned."""
    session, captured_dfs = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df_class = type(session.range(1))

    def make_spy(method):
        return lambda df: captured_dfs.append(df) or method(df)

    monkeypatch.setattr(df_class, "checkpoint", make_spy(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(make_spy(df_class.write.fget)))

    def run_job(name):
        captured_dfs.append(all_plans()[name](session, awkward_dir))
        return [
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        ]

    return run_job


@pytest.fixture
def measured(spark, planned, monkeypatch):
    """Job runner that captures the plan text of each DataFrame collected or counted."""
    df_class, captured_dfs = type(spark.range(1)), []

    def make_spy(method):
        return lambda df: captured_dfs.append(df) or method(df)

    monkeypatch.setattr(df_class, "collect", make_spy(df_class.collect))
    monkeypatch.setattr(df_class, "count", make_spy(df_class.count))

    def run_job(name):
        planned(name)
        return [
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        ]

    return run_job


def nodes(plans, name_prefix):
    for plan in plans:
        if plan.nodeName().startswith(name_prefix):
            yield plan
        children = plan.children()
        yield from nodes(map(children.apply, range(children.size())), name_prefix)


@pytest.mark.parametrize("name", REPORTS)
def test_hot_key_rows_are_reduced_before_shuffle(executed, name):
    exchanges = list(nodes(executed[name], "Exchange"))
    records_written = [
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    ]
    assert 0 < max(records_written) < HOT_KEY_ROW_COUNT / 30


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(executed, name):
    for plan in executed[name]:
        assert not re.search(
            "Cartesian|NestedLoop|Python|InPandas|InArrow", plan.toString()
        )


def test_scans_use_column_pruning_and_predicate_pushdown(executed):
    pushed_filters = {
        tuple(scan.requiredSchema().fieldNames()): scan.metadata().apply(
            "PushedFilters"
        )
        for scan in nodes(executed["spend_histogram"], "Scan parquet")
    }
    transaction_cols = (
        "customer_id",
        "transaction_date",
        "transaction_amount",
        "transaction_status",
    )
    assert set(pushed_filters) == {transaction_cols, ("customer_id", "status")}
    assert "EqualTo(transaction_status,APPROVED)" in pushed_filters[transaction_cols]
    assert (
        "GreaterThanOrEqual(transaction_date,2023-11-16)"
        in pushed_filters[transaction_cols]
    )
    assert "EqualTo(status,ACTIVE)" in pushed_filters["customer_id", "status"]


def test_prunes_date_partitions_outside_report_period(spark, tmp_path):
    purchases = [transaction(age=age) for age in (-1, 0, 365, 366, None)]
    writer = make_table_df(spark, CARD_TRANSACTIONS, purchases).write.partitionBy(
        "transaction_date"
    )
    writer.parquet(table_path(str(tmp_path), CARD_TRANSACTIONS))
    extract_df = all_plans()["extract_transactions"](spark, str(tmp_path))
    assert len(extract_df.collect()) == 2
    (scan,) = nodes([extract_df._jdf.queryExecution().executedPlan()], "Scan parquet")
    assert scan.metrics().apply("numFiles").value() == 2


def test_top_n_avoids_global_sort(executed):
    assert list(nodes(executed["top_campaigns"], "TakeOrderedAndProject"))
    assert "rangepartitioning" not in executed["top_campaigns"][-1].toString()


@pytest.mark.parametrize("name", ["customer_transaction_stats", "transaction_dedup"])
def test_runs_in_single_pass_with_one_shuffle(planned, name):
    (plan,) = planned(name)
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("name", CHANGE_LOG_JOBS)
def test_change_log_above_broadcast_threshold_uses_shuffle_join(
    planned, monkeypatch, name
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", -1)
    assert not re.search("Broadcast|Cartesian|Python|InArrow", "".join(planned(name)))


def test_portfolio_close_scans_written_ledger_once_for_totals(measured):
    assert "".join(measured("portfolio_close")).count("/ledger]") == 1
