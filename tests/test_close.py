"""The portfolio close publishes its tables atomically, and only if the ledger reconciles."""

from datetime import datetime

import pytest

from spendscope import execution
from spendscope.operators import ledger
from spendscope.plans.close import DEFAULT_CLOSE_DATE, portfolio_close
from tests.builders import contact, customer, transaction, update, write_sources
from tests.compare import assert_matches_sql, assert_same_rows, rows, values

# Synthetic processor file lines: a later posting of A, a new transaction, and a malformed line.
LINES = [
    "A,,1,2024-11-14,25.00,Fuel,,,,,,2024-11-15 09:00:00,APPROVED",
    "F,,1,2024-11-14,3.00,Fuel,,,,,,,APPROVED",
    "G,cut short",
]


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("close")
    source_dir = write_sources(
        base_dir / "sources",
        card_transactions=[
            transaction(
                amount=20, transaction_id="A", created_timestamp=datetime(2024, 11, 14)
            ),
            *[transaction(amount=100, transaction_id="B")] * 2,
            transaction(amount=7, transaction_id="C"),
            *[transaction(amount=1, transaction_id=None, transaction_status="DECLINED")]
            * 2,
        ],
        transaction_file_lines=[
            {"line_id": line_id, "file_name": "day.csv", "line_text": text}
            for line_id, text in enumerate(LINES)
        ],
        transaction_updates=[
            update(1, transaction(2, -10, 90, transaction_id="B")),
            update(2, {"transaction_id": "C"}, "DELETE"),
        ],
        customer_master=[customer(1), customer(2)],
        customer_updates=[update(1, customer(2, status="CLOSED"))],
        marketing_campaigns=[contact(revenue_generated=5)],
    )
    return base_dir / "output", portfolio_close(
        spark, source_dir, str(base_dir / "output")
    )


def test_control_totals_reconcile_row_counts_and_amounts(spark, closed):
    output_dir, totals_df = closed
    assert rows(totals_df) == [
        ("stored", 6, 229),
        ("file_accepted", 2, 28),
        ("file_rejected", 1, 0),
        ("duplicates", 2, 120),
        ("superseded", 2, 107),
        ("applied", 1, 90),
        ("ledger", 5, 120),
        ("transactions_processed", 3, 118),
        ("customers_enhanced", 1, 28),
        ("campaigns_summary", 1, 5),
    ]
    assert (
        values(spark.read.parquet(f"{output_dir}/*/quarantine"), "line_text")
        == LINES[2:]
    )


@pytest.mark.parametrize("broadcast_limit", [execution.MAX_BROADCAST_ROWS, 1, 0])
def test_reconciles_with_null_ids_duplicate_ids_and_null_amounts(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast_limit)

    def posting(txn_id, amount, day=1):
        created_at = datetime(2024, 11, day)
        return transaction(
            amount=amount, transaction_id=txn_id, created_timestamp=created_at
        )

    null_id_rows = [posting(None, 1), posting(None, 1), posting(None, None)]
    reposted_rows = [
        posting("", 2),
        posting("", 3, day=2),
        posting("A", 4),
        posting("A", None, day=2),
    ]
    superseded_rows = [
        posting("B", 5),
        posting("B", None, day=2),
        posting("C", 6),
        posting("C", 6),
    ]
    source_dir = write_sources(
        tmp_path / "sources",
        card_transactions=[*null_id_rows, *reposted_rows, *superseded_rows],
        # A synthetic processor file line with no transaction ID.
        transaction_file_lines=[
            {
                "line_id": 1,
                "file_name": "day.csv",
                "line_text": ",,1,,9.00,,,,,,,,APPROVED",
            }
        ],
        transaction_updates=[
            *[update(1, posting("B", 7))] * 2,
            update(2, {"transaction_id": "C"}, "DELETE"),
            update(3, posting("new", None)),
        ],
    )
    totals_df = portfolio_close(spark, source_dir, str(tmp_path / "output"))
    assert_matches_sql(totals_df, "portfolio_close", source_dir, DEFAULT_CLOSE_DATE)

    def read_output_rows(table_name):
        df = spark.read.parquet(f"{tmp_path}/output/*/{table_name}")
        return rows(
            df.selectExpr("transaction_id", "int(transaction_amount)", "postings")
        )

    expected_without_id = [(None, amount, 1) for amount in (1, 1, None, 9)]
    expected_with_id = [("", 3, 2), ("A", None, 2), ("B", 7, None), ("new", None, None)]
    assert_same_rows(
        read_output_rows("ledger"), [*expected_without_id, *expected_with_id]
    )
    assert_same_rows(read_output_rows("superseded"), [("B", None, 2), ("C", 6, 2)])
