"""Customer lifecycle reports: acquisition, inactivity and reactivation."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.execution import unique_work_dir
from spendscope.operators import lifecycle, spells
from spendscope.operators.snapshots import customer_snapshots
from spendscope.periods import DEFAULT_AS_OF, Period, closed_month_ends
from spendscope.plans.portfolio import Portfolio
from spendscope.sources.versioned import VersionedTable

HISTORY_MONTHS = 12

# More snapshots per pass mean fewer transaction scans, but more to recompute after a failure.
SNAPSHOTS_PER_PASS = 4


def cohort_activity(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute retention and spend by month for each monthly acquisition cohort."""
    portfolio = Portfolio(spark, source_dir)
    transactions = portfolio.approved(Period(last=as_of))
    return lifecycle.cohort_activity(portfolio.customer_master, transactions)


def spend_bridge(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Break down each segment's year-over-year spend growth by customer movement.

    Growth is attributed to new, reactivated, expanding, contracting and lost customers.
    """
    portfolio = Portfolio(spark, source_dir)
    return lifecycle.spend_bridge(
        portfolio.customer_master, portfolio.approved(), as_of, months
    )


def activity_spells(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sessionize each customer's transactions into spells, splitting at gaps of over 60 days."""
    transactions = Portfolio(spark, source_dir).approved(Period(last=as_of))
    return spells.merge_blocks_into_spells(spells.activity_blocks(transactions), as_of)


def inactivity_roll_rates(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly customer roll rates into and out of each inactivity tier."""
    return lifecycle.roll_rates(_tier_moves(Portfolio(spark, source_dir, as_of)))


def inactivity_tier_projection(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project next year's customer counts by segment and inactivity tier at last year's rates."""
    (last_month_end,) = closed_month_ends(as_of, 1)
    return lifecycle.tier_projection(
        _tier_moves(Portfolio(spark, source_dir, as_of)), last_month_end
    )


def customer_snapshot_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = HISTORY_MONTHS,
    per_pass: int = SNAPSHOTS_PER_PASS,
) -> DataFrame:
    """Backfill missing month-end snapshots of customer metrics and churn labels.

    Snapshots are committed in batches of ``per_pass``, so a failure loses at most one batch.
    """
    store = SnapshotStore(spark, output_dir or unique_work_dir(spark, "snapshots"))
    portfolio = Portfolio(spark, source_dir)
    target_dates = closed_month_ends(as_of, months)
    missing_dates = sorted(set(target_dates) - store.dates())
    for start in range(0, len(missing_dates), per_pass):
        store.rebuild(portfolio, missing_dates[start : start + per_pass])
    return store.table.read().filter(F.col("snapshot_date").isin(target_dates))


class SnapshotStore:
    """Customer snapshot table, partitioned so that each date can be overwritten independently."""

    def __init__(self, spark: SparkSession, output_dir: str):
        path = posixpath.join(output_dir, "customer_snapshots")
        self.table = VersionedTable(spark, path, partition_by="snapshot_date")

    def dates(self) -> set[date]:
        """Return the dates of all completed snapshots, including empty ones."""
        return set(map(date.fromisoformat, self.table.notes().get("dates", [])))

    def rebuild(self, portfolio: Portfolio, dates: Sequence[date]) -> None:
        """Compute the snapshots for ``dates`` in a single pass and overwrite their partitions."""
        customers = portfolio.active_customers()
        transactions = portfolio.approved()
        snapshots = customer_snapshots(customers, transactions, dates)
        completed_dates = sorted(map(str, self.dates().union(dates)))
        self.table.replace_partitions(snapshots, dates, dates=completed_dates)


def _tier_moves(portfolio: Portfolio) -> DataFrame:
    month_ends = closed_month_ends(portfolio.as_of, HISTORY_MONTHS + 1)
    return lifecycle.tier_moves(
        portfolio.active_customers(), portfolio.approved(), month_ends
    )
