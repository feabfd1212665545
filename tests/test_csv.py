import csv
from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendscope import schemas
from spendscope.errors import ConfigurationError, MissingTableError, SchemaError
from spendscope.operators.labels import create_small_dataframe
from spendscope.sources.csv import is_written, read_csv, write_csv
from tests.builders import make_table_df
from tests.compare import assert_same_rows, rows

NOTES_TABLE = schemas.Table(
    "notes", schemas.struct(first=schemas.TEXT, n=schemas.INT, last=schemas.TEXT)
)

# Synthetic strings that exercise CSV quoting, escaping and parsing edge cases.
CSV_EDGE_CASE_STRINGS = [
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\n",
    "\r",
    "\r\n",
    " a ",
    "\t",
    "#a",
    "NA",
    "null",
]
NON_PRINTABLE_STRINGS = [
    "\N{BYTE ORDER MARK}",
    "\0",
    "a\0",
    "\x1a",
    "\x85",
    "\N{LINE SEPARATOR}",
    chr(0xFFFF),
]


def write_notes(spark, output_dir, texts):
    notes = [{"first": text, "n": n, "last": text} for n, text in enumerate(texts)]
    write_csv(
        create_small_dataframe(spark, notes, NOTES_TABLE.schema),
        str(output_dir),
        NOTES_TABLE,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a ,"\\\n\r#é商'), min_size=40, max_size=100))
@example(
    [*CSV_EDGE_CASE_STRINGS, *NON_PRINTABLE_STRINGS, "\\N", "", None, "long " * 300_000]
)
def test_arbitrary_strings_round_trip(spark, tmp_path_factory, texts):
    output_dir = tmp_path_factory.mktemp("csv")
    write_notes(spark, output_dir, texts)
    default_df = read_csv(spark, str(output_dir), NOTES_TABLE).orderBy("n")
    assert rows(default_df) == [(text, n, text) for n, text in enumerate(texts)]
    empty_as_null_df = read_csv(
        spark, str(output_dir), NOTES_TABLE, empty_as_null=True
    ).orderBy("n")
    assert rows(empty_as_null_df) == [
        (text or None, n, text or None) for n, text in enumerate(texts)
    ]


def test_output_is_readable_by_standard_csv_reader(spark, tmp_path):
    write_notes(spark, tmp_path, CSV_EDGE_CASE_STRINGS)
    actual = []
    for part_file in (tmp_path / "notes").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            actual += [record["last"] for record in csv.DictReader(file)]
    assert sorted(actual) == sorted(CSV_EDGE_CASE_STRINGS)


def test_data_types_round_trip_across_time_zones(spark, spread_spark, tmp_path):
    table = schemas.TRANSACTIONS_PROCESSED
    records = [
        {"customer_id": 2**63 - 1, "transaction_amount": "-9999999999999999.99"},
        {
            "transaction_date": date(1, 1, 1),
            "created_timestamp": datetime(2024, 3, 10, 2, 30),
        },
        {
            "is_weekend": False,
            "created_timestamp": datetime(1969, 12, 31, 23, 59, 59, 1),
        },
        {},
    ]
    input_df = make_table_df(spark, table, records)
    write_csv(input_df, str(tmp_path), table)
    assert_same_rows(rows(read_csv(spread_spark, str(tmp_path), table)), rows(input_df))


def test_write_overwrites_existing_output(spark, tmp_path):
    write_notes(spark, tmp_path, ["old", "older"])
    write_notes(spark, tmp_path, [])
    assert rows(read_csv(spark, str(tmp_path), NOTES_TABLE)) == []


@pytest.mark.parametrize("foreign", ["notes", "notes/minutes.txt"])
def test_write_does_not_overwrite_non_table_paths(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(ConfigurationError, match="does not hold a table"):
        write_notes(spark, tmp_path, ["a"])
    assert (tmp_path / foreign).read_text() == "keep me"


def test_read_raises_for_missing_or_incomplete_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="notes"):
        read_csv(spark, str(tmp_path), NOTES_TABLE)
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "part-0.csv").write_text("first,n,last\na,1,b\n")
    assert not is_written(spark, str(tmp_path), NOTES_TABLE)
    with pytest.raises(MissingTableError, match="unfinished"):
        read_csv(spark, str(tmp_path), NOTES_TABLE)


def test_read_fails_fast_on_header_mismatch(spark, tmp_path):
    write_notes(spark, tmp_path, ["a"])
    reordered_schema = schemas.struct(
        last=schemas.TEXT, n=schemas.INT, first=schemas.TEXT
    )
    with pytest.raises(SchemaError, match="header"):
        read_csv(spark, str(tmp_path), schemas.Table("notes", reordered_schema))


@pytest.mark.parametrize(
    "content", ["last,n,first\na,1,b\n", "first,n,last\na,one,b\n"]
)
def test_read_fails_if_any_file_is_malformed(spark, tmp_path, content):
    write_notes(spark, tmp_path, ["a"])
    (tmp_path / "notes" / "added.csv").write_text(content)
    with pytest.raises(Exception, match="added.csv"):
        read_csv(spark, str(tmp_path), NOTES_TABLE).collect()
