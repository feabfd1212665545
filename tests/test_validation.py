from datetime import date, datetime

import pytest

from spendscope import schemas
from spendscope.errors import MissingTableError, SchemaError
from spendscope.plans.portfolio import Portfolio
from spendscope.sources.parquet import read_table
from spendscope.sources.validation import enforce_schema
from tests.builders import make_df
from tests.compare import rows

TABLE = schemas.Table(
    "things",
    schemas.struct(
        id=schemas.BIGINT,
        flag=schemas.INT,
        day=schemas.DATE,
        amount=schemas.MONEY,
        score=schemas.DOUBLE,
    ),
)


def test_casts_compatible_types_and_converts_nan_to_null(spark):
    source_schema = "more int, score double, amount decimal(9,1), day timestamp_ntz, flag boolean, id int"
    source_df = make_df(
        spark,
        source_schema,
        [(0, float("nan"), "1.5", datetime(2024, 1, 2, 23), True, 7)],
    )
    conformed_df = enforce_schema(source_df, TABLE)
    assert conformed_df.schema.simpleString() == TABLE.schema.simpleString()
    assert rows(conformed_df) == [(7, 1, date(2024, 1, 2), 1.5, None)]


def test_schema_error_lists_all_mismatches(spark):
    source_df = make_df(
        spark, "id string, flag int, amount decimal(18,4), score double", []
    )
    with pytest.raises(SchemaError) as exc_info:
        enforce_schema(source_df, TABLE)
    assert str(exc_info.value) == (
        "Table things does not match its schema: id is string, not bigint; day is missing; "
        "amount is decimal(18,4), not decimal(18,2)"
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="customer_master"):
        read_table(spark, str(tmp_path), schemas.CUSTOMER_MASTER)


@pytest.mark.parametrize(
    "table",
    [
        schemas.TRANSACTIONS_PROCESSED,
        schemas.CUSTOMERS_ENHANCED,
        schemas.CAMPAIGNS_SUMMARY,
    ],
    ids=lambda table: table.name,
)
def test_analysis_tables_match_declared_schemas(spark, empty_dir, table):
    result_df = getattr(Portfolio(spark, empty_dir), table.name)()
    assert result_df.schema.simpleString() == table.schema.simpleString()
