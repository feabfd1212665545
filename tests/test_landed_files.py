"""Tests for ingesting raw processor files. All records and their defects are synthetic."""

import gzip

import pytest

from spendscope.errors import MissingTableError
from spendscope.schemas import CARD_TRANSACTIONS
from spendscope.sources.lines import read_lines
from tests.compare import rows

HEADER = ",".join(CARD_TRANSACTIONS.columns)


def make_csv_record(txn_id, amount="9.50"):
    return f'{txn_id},,7,2024-11-12,{amount},Fuel,"Pump, One",PURCHASE,001E05,NA,,,APPROVED'


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} é{n}" * (n % 4) for n in range(300)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    expected = [
        (n, name, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    assert sorted(rows(read_lines(session, str(tmp_path)))) == sorted(expected)


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingTableError, match="nothing-here"):
        read_lines(spark, str(tmp_path / "nothing-here"))
