"""Schema definitions for the source and analysis tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


@dataclass(frozen=True)
class Table:
    """A table's name and schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _column_types(table: Table, without: str | None = None) -> dict[str, DataType]:
    return {
        field.name: field.dataType for field in table.schema if field.name != without
    }


# One row per posting. IDs may be duplicated and every column is nullable.
CARD_TRANSACTIONS = Table(
    "card_transactions",
    struct(
        transaction_id=TEXT,
        card_number_hash=TEXT,
        customer_id=BIGINT,
        transaction_date=DATE,
        transaction_amount=MONEY,
        merchant_category=TEXT,
        merchant_name=TEXT,
        transaction_type=TEXT,
        authorization_code=TEXT,
        country_code=TEXT,
        city=TEXT,
        created_timestamp=TIMESTAMP,
        transaction_status=TEXT,
    ),
)

# One row per account; customer_id is unique and never null.
CUSTOMER_MASTER = Table(
    "customer_master",
    struct(
        customer_id=BIGINT,
        customer_since_date=DATE,
        customer_segment=TEXT,
        annual_income=MONEY,
        credit_limit=MONEY,
        age_group=TEXT,
        employment_status=TEXT,
        geographic_region=TEXT,
        primary_card_type=TEXT,
        digital_engagement_score=DOUBLE,
        status=TEXT,
    ),
)

# One row per contact. campaign_cost is the total campaign cost, repeated on every contact.
MARKETING_CAMPAIGNS = Table(
    "marketing_campaigns",
    struct(
        campaign_id=BIGINT,
        customer_id=BIGINT,
        campaign_name=TEXT,
        campaign_type=TEXT,
        start_date=DATE,
        end_date=DATE,
        channel=TEXT,
        response_flag=INT,
        conversion_flag=INT,
        campaign_cost=MONEY,
        revenue_generated=MONEY,
    ),
)

# Change log entries contain the full updated row. The highest update_id per key is the latest.
_LOG_ENTRY = {"update_id": BIGINT, "update_kind": TEXT, "updated_at": TIMESTAMP}
TRANSACTION_UPDATES = Table(
    "transaction_updates", struct(**_LOG_ENTRY, **_column_types(CARD_TRANSACTIONS))
)
CUSTOMER_UPDATES = Table(
    "customer_updates", struct(**_LOG_ENTRY, **_column_types(CUSTOMER_MASTER))
)

# Unparsed lines of a processor's daily CSV files.
TRANSACTION_FILE_LINES = Table(
    "transaction_file_lines", struct(line_id=BIGINT, file_name=TEXT, line_text=TEXT)
)

TRANSACTIONS_PROCESSED = Table(
    "transactions_processed",
    struct(
        **_column_types(CARD_TRANSACTIONS, without="transaction_status"),
        transaction_month=TEXT,
        transaction_year=INT,
        transaction_quarter=INT,
        day_of_week=TEXT,
        is_weekend=BOOLEAN,
        amount_bucket=TEXT,
    ),
)

CUSTOMERS_ENHANCED = Table(
    "customers_enhanced",
    struct(
        **_column_types(CUSTOMER_MASTER, without="status"),
        total_spend=MONEY_TOTAL,
        avg_transaction_amount=DOUBLE,
        transaction_count=BIGINT,
        spend_volatility=DOUBLE,
        first_transaction=DATE,
        last_transaction=DATE,
        unique_categories=BIGINT,
        days_active=INT,
        avg_monthly_spend=DOUBLE,
        transaction_frequency=DOUBLE,
        recency_days=INT,
        credit_utilization=DOUBLE,
        customer_tenure_months=DOUBLE,
    ),
)

CAMPAIGNS_SUMMARY = Table(
    "campaigns_summary",
    struct(
        campaign_id=BIGINT,
        campaign_name=TEXT,
        campaign_type=TEXT,
        channel=TEXT,
        total_customers=BIGINT,
        responses=BIGINT,
        conversions=BIGINT,
        campaign_cost=MONEY,
        revenue=MONEY_TOTAL,
        response_rate=DOUBLE,
        conversion_rate=DOUBLE,
        roi=DOUBLE,
        cost_per_acquisition=DOUBLE,
    ),
)
