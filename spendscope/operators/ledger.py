"""Ledger consolidation to one entry per transaction, with control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.errors import UnbalancedLedgerError
from spendscope.functions.numbers import money_sum_or_zero, total
from spendscope.operators.changes import current_rows, deduplicate_postings
from spendscope.operators.control_totals import Totals, compute_totals
from spendscope.operators.key_sets import KeySet

# The sign of each control total's contribution to the expected ledger total.
BALANCE_SIGNS = {
    "stored": 1,
    "file_accepted": 1,
    "duplicates": -1,
    "superseded": -1,
    "applied": 1,
}


def consolidate_ledger(
    postings: DataFrame, change_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a change log and return the ledger and the latest postings that the log superseded.

    Entries from the log carry their ``update_id``. All other rows carry the count and total amount
    of the postings they were deduplicated from.
    """
    changed_ids = KeySet(change_log, "transaction_id")
    upserts = current_rows(change_log, "transaction_id").select(
        *postings.columns, "update_id"
    )
    # One scan finds both the postings with a null ID, which skip the shuffle, and the changed ones.
    null_or_changed = changed_ids.set_aside(postings)
    unchanged = deduplicate_postings(
        changed_ids.drop(postings), null_or_changed.filter(F.isnull("transaction_id"))
    )
    superseded = deduplicate_postings(changed_ids.keep(null_or_changed))
    return unchanged.unionByName(upserts, allowMissingColumns=True), superseded


def compute_control_totals(
    entries: DataFrame, superseded: DataFrame
) -> dict[str, Totals]:
    """Total the rows :func:`consolidate_ledger` dropped, added and kept, in a single pass."""
    combined = entries.withColumn("in_ledger", F.lit(True)).unionByName(
        superseded.withColumn("in_ledger", F.lit(False)), allowMissingColumns=True
    )
    in_ledger = F.col("in_ledger")
    from_log = F.isnotnull("update_id")
    return compute_totals(
        combined,
        duplicates=duplicate_aggregates(~from_log),
        superseded=Totals.aggregates_where(~in_ledger),
        applied=Totals.aggregates_where(from_log),
        ledger=Totals.aggregates_where(in_ledger),
    )


def duplicate_aggregates(is_deduplicated: Column) -> list[Column]:
    """Return count and amount aggregates for the duplicates replaced by ``is_deduplicated`` rows."""
    posted_total, retained_amount = (
        F.when(is_deduplicated, F.col(name))
        for name in ("posted_total", "transaction_amount")
    )
    return [
        total(F.when(is_deduplicated, F.col("postings") - 1)),
        money_sum_or_zero(posted_total) - money_sum_or_zero(retained_amount),
    ]


def check_balance(totals: Mapping[str, Totals]) -> None:
    """Raise if the ``ledger`` row count or amount does not reconcile with the other totals."""
    signed_totals = [
        [sign * value for value in totals[name]] for name, sign in BALANCE_SIGNS.items()
    ]
    expected = Totals(*map(sum, zip(*signed_totals)))
    actual = totals["ledger"]
    if actual != expected:
        raise UnbalancedLedgerError(
            f"The ledger holds {actual.row_count} rows and {actual.amount_total}, but its sources "
            f"account for {expected.row_count} rows and {expected.amount_total}"
        )
