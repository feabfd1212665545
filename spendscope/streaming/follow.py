"""Run a streaming job by name against a landing directory."""

from __future__ import annotations

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.churn.model import ModelStore
from spendscope.errors import ConfigurationError
from spendscope.periods import Period
from spendscope.sources.parquet import read_table
from spendscope.streaming import change_logs, jobs

STREAMS = {
    "transactions_processed": jobs.ProcessedTransactions,
    "monthly_performance": jobs.MonthlyPerformance,
    "customer_stats": jobs.CustomerStatistics,
    "campaigns_summary": jobs.CampaignsSummary,
    "activity_spells": jobs.ActivitySpells,
    "segment_daily_spend": jobs.SegmentDailySpend,
    "churn_scoring": jobs.ChurnScores,
    "transaction_merge": change_logs.MergedTransactions,
    "customer_master_upsert": change_logs.CurrentCustomers,
}


def follow_stream(
    spark: SparkSession,
    stream: str,
    landing_dir: str,
    output_dir: str,
    as_of: date,
    since: date | None = None,
    until: date | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    partitions: int | None = None,
    source_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Incrementally update a table from a landing directory, resuming from the last checkpoint.

    If ``every`` is set, the job runs until stopped; otherwise it exits after processing all
    available files. Rows are filtered to dates from ``since`` through ``until``. Both bounds are
    optional and cannot change after the first run. ``as_of`` does not filter rows: it is the
    reference date for recency and may differ between runs.

    ``source_dir`` holds the static tables that some streams need: the customer lookup table, the
    transactions used for scoring, or the initial snapshot for a change log. ``churn_scoring``
    also requires ``model_dir``.
    """
    job_type = STREAMS[stream]
    if job_type.fixed_tables and not source_dir:
        raise ConfigurationError(f"The stream {stream} needs a source folder")
    inputs = {
        table.name: read_table(spark, source_dir, table)
        for table in job_type.fixed_tables
    }
    dates = {"as_of": as_of, "period": Period(since, until)}
    inputs |= {
        name: dates[name]
        for name in dates.keys() & inspect.signature(job_type).parameters
    }
    if job_type is jobs.ChurnScores:
        if not model_dir:
            raise ConfigurationError(f"The stream {stream} needs a model folder")
        inputs["model"] = ModelStore(spark, model_dir).load()

    job = job_type(spark, output_dir, **inputs)
    job.start(
        job.arrivals(landing_dir, files_per_batch, partitions), every
    ).awaitTermination()
    return job.result()
