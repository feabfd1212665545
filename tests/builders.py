"""Test data builders for the source tables. All names, IDs and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from spendscope import schemas
from spendscope.operators.labels import create_small_dataframe
from spendscope.periods import DEFAULT_AS_OF

AS_OF = DEFAULT_AS_OF

SOURCE_TABLES = [
    schemas.CARD_TRANSACTIONS,
    schemas.CUSTOMER_MASTER,
    schemas.MARKETING_CAMPAIGNS,
    schemas.TRANSACTION_UPDATES,
    schemas.CUSTOMER_UPDATES,
    schemas.TRANSACTION_FILE_LINES,
]


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def transaction(customer_id=1, age=0, amount=10, **others) -> dict:
    """Build an approved purchase dated ``age`` days before the as-of date."""
    return {
        "transaction_id": f"T{customer_id}-{age}-{amount}",
        "customer_id": customer_id,
        "transaction_date": None if age is None else days_ago(age),
        "transaction_amount": amount,
        "merchant_category": "Fuel",
        "merchant_name": "Pump One",
        "transaction_status": "APPROVED",
        **others,
    }


def customer(customer_id=1, **others) -> dict:
    return {
        "customer_id": customer_id,
        "customer_since_date": date(2020, 1, 1),
        "customer_segment": "Retail",
        "credit_limit": 1000,
        "geographic_region": "North",
        "status": "ACTIVE",
        **others,
    }


def contact(customer_id=1, campaign_id=7, age=100, **others) -> dict:
    return {
        "campaign_id": campaign_id,
        "customer_id": customer_id,
        "campaign_name": "Spring",
        "campaign_type": "Retention",
        "start_date": days_ago(age),
        "channel": "Email",
        "response_flag": 0,
        "conversion_flag": 0,
        "campaign_cost": 100,
        "revenue_generated": 0,
        **others,
    }


def update(update_id: int, row: Mapping, kind: str = "UPSERT") -> dict:
    return {
        "update_id": update_id,
        "update_kind": kind,
        "updated_at": datetime(2024, 12, 1),
        **row,
    }


def make_table_df(
    spark: SparkSession, table: schemas.Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema. Omitted columns default to null."""
    return create_small_dataframe(
        spark, _with_decimals(rows, table.schema), table.schema
    )


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = (dict(zip(schema.fieldNames(), row)) for row in rows)
    return create_small_dataframe(spark, _with_decimals(records, schema), schema)


def write_file(path: Path, table: schemas.Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = _with_decimals(rows, table.schema)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_sources(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write each source table to ``folder`` and return its path. Omitted tables are empty."""
    for table in SOURCE_TABLES:
        write_file(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def _with_decimals(rows: Iterable[Mapping], schema: StructType) -> list[dict]:
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    return [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
