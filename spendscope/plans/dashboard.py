"""Tables that back the portfolio dashboard's four tabs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.churn import risk
from spendscope.churn.model import ModelStore
from spendscope.execution import checkpoint, unique_work_dir, run_concurrently
from spendscope.operators import campaigns, overview, rfm
from spendscope.operators.labels import union_all
from spendscope.periods import DEFAULT_AS_OF
from spendscope.plans.churn_scores import ensure_model
from spendscope.plans.packs import Reports, write_reports
from spendscope.plans.portfolio import Portfolio
from spendscope.plans.refresh import ensure_published, read_published

log = logging.getLogger(__name__)


def portfolio_kpis(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute active customer count, total spend, mean customer value and 30-day active rate."""
    return overview.portfolio_kpis(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def portfolio_kpi_tiles(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Format the four portfolio KPIs as display strings."""
    return overview.kpi_tiles(portfolio_kpis(spark, source_dir, as_of))


def segment_overview(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize active customers and their spend by segment."""
    return overview.segment_overview(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def region_overview(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize active customers, spend and mean monthly spend by region."""
    return overview.region_overview(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def spend_histogram(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute a histogram of trailing-year customer spend with 50 equal-width bins."""
    return overview.spend_histogram(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def utilization_box_stats(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute box-plot statistics of credit utilization for each customer segment."""
    return overview.utilization_box_stats(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    published_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish the tables and train the churn model as needed, then write the dashboard panels.

    Tables published for another as-of date, or before the last source change, are stale and are
    republished.
    """
    portfolio = Portfolio(spark, source_dir, as_of)
    tables_dir, model_store = run_concurrently(
        spark,
        lambda: ensure_published(portfolio, published_dir),
        lambda: ensure_model(portfolio, model_dir),
    )
    output_dir = output_dir or unique_work_dir(spark, "dashboard")
    return dashboard_panels(spark, tables_dir, model_store.path, output_dir)


def dashboard_panels(
    spark: SparkSession, published_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Write each dashboard panel to its own directory and return its name, tab and row count.

    If no model is saved, the churn tab is skipped with a warning; the other tabs are still written.
    """
    published = read_published(spark, published_dir)
    customers = checkpoint(published.customers)
    summary = published.campaigns
    tabs = {
        "overview": {
            "portfolio_kpis": lambda: overview.portfolio_kpis(customers),
            "segment_overview": lambda: overview.segment_overview(customers),
            "region_overview": lambda: overview.region_overview(customers),
        },
        "customers": {
            "spend_histogram": lambda: overview.spend_histogram(customers),
            "utilization_box_stats": lambda: overview.utilization_box_stats(customers),
            "rfm_summary": lambda: rfm.rfm_summary(customers),
        },
        "churn": _churn_panels(customers, ModelStore(spark, model_dir)),
        "campaigns": {
            "campaign_kpis": lambda: campaigns.campaign_kpis(summary),
            "campaign_type_performance": lambda: campaigns.performance_by(
                summary, "campaign_type"
            ),
            "channel_performance": lambda: campaigns.performance_by(summary, "channel"),
            "top_campaigns": lambda: campaigns.top_campaigns(summary),
        },
    }
    panel_builders = {
        name: build for panels in tabs.values() for name, build in panels.items()
    }
    written_panels = write_reports(spark, panel_builders, output_dir)
    return union_all(
        written_panels[name].agg(
            F.lit(name).alias("panel"),
            F.lit(tab).alias("tab"),
            F.count("*").alias("row_count"),
        )
        for tab, panels in tabs.items()
        for name in panels
    )


def _churn_panels(customers: DataFrame, store: ModelStore) -> Reports:
    if not store.has_model():
        log.warning(
            "No churn model is stored at %s; skipping the churn tab", store.path
        )
        return {}
    model = store.load()
    scores = checkpoint(model.score(customers).select(*risk.SCORE_COLUMNS))
    return {
        "churn_band_distribution": lambda: risk.band_distribution(scores),
        "high_risk_by_segment": lambda: risk.high_risk_by_segment(scores),
        "high_risk_watchlist": lambda: risk.build_watchlist(scores),
        "churn_feature_importance": lambda: model.feature_importance().filter(
            "in_top_ten"
        ),
    }
