"""Strict parsing of lines from a processor's CSV transaction files.

Spark's CSV reader is too permissive for financial data: it repairs stray quotes, accepts
``1,250.00`` and rounds ``19.999``. This parser accepts only well-formed lines and records a reason
for each rejected line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spendscope.functions.text import has_text
from spendscope.schemas import BIGINT, CARD_TRANSACTIONS, DATE, MONEY, TEXT, TIMESTAMP

MALFORMED_ROW_REASON = "shape"

_HEADER_START = f"{CARD_TRANSACTIONS.columns[0]},"

# Matches a field and its trailing comma: either quoted, with inner quotes doubled, or quote-free.
_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Validation patterns for each data type.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_FORMATS = {
    BIGINT: r"-?\d+",
    MONEY: r"-?\d{1,16}(\.\d{1,2})?",
    DATE: _DAY,
    TIMESTAMP: _DAY + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line, adding ``reject_reason`` and the typed transaction columns.

    Headers and empty lines are skipped. The reason is ``shape`` if the line does not have exactly
    the expected fields, otherwise the name of the first malformed column, or null for a valid line.
    Empty fields are null, as are all transaction columns of a rejected line.
    """
    line_text = F.col("line_text")
    reject_reason = F.col("reject_reason")
    schema = CARD_TRANSACTIONS.schema
    raw_columns = {field.name: f"_raw_{field.name}" for field in schema}
    parse_errors = [
        F.when(F.isnotnull(raw_columns[field.name]) & F.isnull(field.name), field.name)
        for field in schema
        if field.dataType != TEXT
    ]
    is_well_formed = (F.size("_fields") == len(schema)) & (
        F.array_join("_fields", ",") == line_text
    )
    return (
        lines.filter(has_text(line_text) & ~line_text.startswith(_HEADER_START))
        .withColumn("_fields", _split_fields(line_text))
        .withColumns(
            {
                name: _unquote(F.get("_fields", i))
                for i, name in enumerate(raw_columns.values())
            }
        )
        .withColumns(
            {
                field.name: _try_parse_column(raw_columns[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn(
            "reject_reason",
            F.coalesce(F.when(~is_well_formed, MALFORMED_ROW_REASON), *parse_errors),
        )
        .select(
            *lines.columns,
            reject_reason,
            *(
                F.when(reject_reason.isNull(), F.col(name)).alias(name)
                for name in raw_columns
            ),
        )
    )


def _split_fields(line_text: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first badly quoted field."""
    regex_fields = F.regexp_extract_all(
        F.concat(line_text, F.lit(",")), F.lit(_FIELD), 1
    )
    return F.when(line_text.contains('"'), regex_fields).otherwise(
        F.split(line_text, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _try_parse_column(column: str, data_type: DataType) -> Column:
    """Cast a string column, returning null for malformed or out-of-range values and invalid dates."""
    raw_value = F.col(column)
    if data_type == TEXT:
        return raw_value
    return F.when(
        raw_value.rlike(rf"\A{_FORMATS[data_type]}\z"),
        raw_value.try_cast(data_type.simpleString()),
    )
