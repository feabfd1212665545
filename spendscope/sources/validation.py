"""Schema validation for DataFrames at the library boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, StructField

from spendscope.errors import SchemaError
from spendscope.schemas import DOUBLE, Table

# Maps each declared type to the common source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "long": {"byte", "short", "integer"},
    "integer": {"byte", "short", "boolean"},
    "double": {"float"},
    "string": {"varchar", "char"},
    "date": {"timestamp_ntz", "timestamp"},
    "timestamp_ntz": {"timestamp"},
}


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's declared columns in order and cast them to their declared types.

    Extra columns are dropped. NaN is replaced with null because Spark sorts it above every number.
    Timezone-aware timestamps are converted to local time in the session time zone.

    Raises:
        SchemaError: if any columns are missing or have incompatible types. Lists all of them.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in table.schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            declared = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaError(
            f"Table {table.name} does not match its schema: {'; '.join(errors)}"
        )
    return df.selectExpr(
        *(_build_cast_expr(field, actual_types[field.name]) for field in table.schema)
    )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    return actual == declared or actual.typeName() in _COMPATIBLE_TYPES.get(
        declared.typeName(), ()
    )


def _build_cast_expr(field: StructField, actual: DataType) -> str:
    expr = field.name
    # Even a redundant cast can prevent predicate pushdown to a database.
    if actual != field.dataType:
        expr = f"CAST({expr} AS {field.dataType.simpleString()})"
    if field.dataType == DOUBLE:
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {field.name}"
