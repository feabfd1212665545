"""Source filters for approved transactions, active customers and recent campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from spendscope.functions.text import equals_exactly
from spendscope.periods import ALL_TIME, Period, since_months_before

APPROVED = "APPROVED"
DECLINED = "DECLINED"
ACTIVE = "ACTIVE"

CAMPAIGN_MONTHS = 12


def approved_transactions(
    transactions: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return the period's approved transactions without the status column. Duplicates are kept."""
    condition = equals_exactly("transaction_status", APPROVED) & period.covers(
        "transaction_date"
    )
    return transactions.filter(condition).drop("transaction_status")


def active_customers(customer_master: DataFrame) -> DataFrame:
    """Return customers with an active account, without the status column."""
    return customer_master.filter(equals_exactly("status", ACTIVE)).drop("status")


def recent_contacts(
    contacts: DataFrame, as_of: date, months: int = CAMPAIGN_MONTHS
) -> DataFrame:
    """Return contacts whose campaign start date is in the last ``months`` months or the future."""
    return contacts.filter(since_months_before(as_of, months).covers("start_date"))
