"""Tests for the outputs of the refresh, report pack, review and dashboard jobs."""

import logging
import shutil
from pathlib import Path

import pytest
from spendscope.churn.classifiers import fit_logistic
from spendscope.errors import MissingTableError
from spendscope.plans import churn_scores, dashboard, review, sql, tables
from tests.builders import customer, days_ago, transaction, make_df, write_sources
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    rows,
    values,
)


def assert_stored_reports_match_sql(
    spark, output_dir: Path, source_dir: str, expected_count: int
):
    sql_report_dirs = [
        report_dir
        for report_dir in output_dir.iterdir()
        if report_dir.name in sql.names()
    ]
    assert len(sql_report_dirs) == expected_count
    for report_dir in sql_report_dirs:
        assert_matches_sql(
            spark.read.parquet(str(report_dir)), report_dir.name, source_dir
        )


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_transactions_processed_filters_by_date_range_and_overwrites_output(
    spark, tmp_path, overwrite_mode
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite_mode)
    transactions = [transaction(age, age) for age in (1, 40, 500)]
    job_dirs = write_sources(tmp_path, card_transactions=transactions), str(
        tmp_path / "output"
    )
    assert tables.transactions_processed(spark, *job_dirs).count() == 2
    older_df = tables.transactions_processed(
        spark, *job_dirs, as_of=days_ago(41), since=days_ago(500)
    )
    assert values(older_df, "customer_id") == [500]


def test_review_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="card_transactions"):
        review.portfolio_review(spark, str(tmp_path))


def test_dashboard_writes_fourteen_panels(spark, awkward_dir, trained, tmp_path):
    output_dir = tmp_path / "panels"
    model_dir = trained.store.path
    missing_published_dir = str(tmp_path / "csv")
    manifest_df = dashboard.dashboard_refresh(
        spark,
        awkward_dir,
        str(output_dir),
        published_dir=missing_published_dir,
        model_dir=model_dir,
    )
    panels = {
        panel_dir.name: spark.read.parquet(str(panel_dir))
        for panel_dir in output_dir.iterdir()
    }
    assert len(panels) == 14
    assert collect_by_key(manifest_df, "panel", "row_count") == {
        name: panels[name].count() for name in panels
    }
    assert_stored_reports_match_sql(spark, output_dir, awkward_dir, 10)

    for name in values(manifest_df.filter("tab = 'churn'"), "panel"):
        report_df = getattr(churn_scores, name)(spark, awkward_dir, model_dir)
        expected_df = (
            report_df.limit(10) if name == "churn_feature_importance" else report_df
        )
        assert_same_rows(rows(panels[name]), rows(expected_df))
