"""Portfolio close: consolidate all sources into a reconciled ledger and build analysis tables."""

from __future__ import annotations

import logging
import posixpath
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.execution import (
    checkpoint,
    unique_work_dir,
    run_concurrently,
    clone_session,
)
from spendscope.operators import ledger
from spendscope.operators.changes import apply_updates
from spendscope.operators.control_totals import Totals, compute_totals, totals_report
from spendscope.operators.extracts import active_customers, approved_transactions
from spendscope.operators.file_lines import parse_transaction_lines
from spendscope.periods import DEFAULT_AS_OF, add_months, trailing_year
from spendscope.plans import refresh
from spendscope.plans.portfolio import Portfolio
from spendscope.sources.parquet import write_table

log = logging.getLogger(__name__)

# The change logs extend one month past the source tables.
DEFAULT_CLOSE_DATE = add_months(DEFAULT_AS_OF, 1)


def portfolio_close(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_CLOSE_DATE,
) -> DataFrame:
    """Build a ledger from both processors and the change logs, then publish the analysis tables.

    The quarantine table, ledger and three analysis tables are written to a new directory. It
    atomically replaces the previous close only if the written ledger reconciles, so an interrupted
    run leaves all previous tables readable. Other jobs can use ``output_dir`` as their
    ``published_dir``. Returns control totals (row counts and amounts) for every stage.
    """
    portfolio = Portfolio(clone_session(spark), source_dir, as_of)
    output_dir = output_dir or unique_work_dir(spark, "close")
    folder_name = f"close-{as_of}-{uuid.uuid4().hex}"
    folder = posixpath.join(output_dir, folder_name)

    entries, totals = _write_ledger(portfolio, folder)
    ledger.check_balance(totals)

    customer_updates = portfolio.read(schemas.CUSTOMER_UPDATES)
    extracts = refresh.Extracts(
        approved_transactions(entries, trailing_year(as_of)),
        active_customers(
            apply_updates(portfolio.customer_master, customer_updates, "customer_id")
        ),
        portfolio.recent_contacts(),
    )
    output_totals = refresh.write_analysis_tables(extracts, folder, as_of)
    totals |= {
        table.name: table_totals
        for table, table_totals in zip(refresh.PUBLISHED, output_totals)
    }
    refresh.publish_folder(spark, output_dir, folder_name, as_of)
    log.info("The close as of %s is published in %s", as_of, folder)
    return totals_report(spark, "item", totals)


def _write_ledger(
    portfolio: Portfolio, folder: str
) -> tuple[DataFrame, dict[str, Totals]]:
    """Write the quarantine, ledger and superseded tables; return the ledger and control totals."""
    is_rejected = F.isnotnull("reject_reason")
    lines = parse_transaction_lines(portfolio.read(schemas.TRANSACTION_FILE_LINES))
    lines = checkpoint(
        lines.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    )
    accepted = lines.filter(~is_rejected).select(*schemas.CARD_TRANSACTIONS.columns)
    rejected = lines.filter(is_rejected)
    quarantined = rejected.select("line_id", "file_name", "reject_reason", "line_text")
    write_table(quarantined, folder, "quarantine")

    transactions = portfolio.card_transactions.unionByName(accepted)
    entries, superseded = ledger.consolidate_ledger(
        transactions, portfolio.read(schemas.TRANSACTION_UPDATES)
    )
    entries = write_table(entries, folder, "ledger")
    superseded = write_table(superseded, folder, "superseded")
    stored_totals, file_totals, ledger_totals = run_concurrently(
        portfolio.spark,
        lambda: Totals.of(portfolio.card_transactions),
        lambda: compute_totals(
            lines,
            file_accepted=Totals.aggregates_where(~is_rejected),
            file_rejected=Totals.aggregates_where(is_rejected),
        ),
        lambda: ledger.compute_control_totals(entries, superseded),
    )
    return entries.select(*transactions.columns), {
        "stored": stored_totals,
        **file_totals,
        **ledger_totals,
    }
