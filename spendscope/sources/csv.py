"""Read and write portable CSV, preserving types and special characters on a round trip.

Files are UTF-8 and comma-separated, include a header and escape quotes by doubling them. Null is
written as an empty field and an empty string as ``""``, though most tools read both as null.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendscope.errors import MissingTableError, SchemaError
from spendscope.schemas import Table
from spendscope.sources.files import Folder, resolve_overwrite_path

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file is read by a single task. Keep files small.
MAX_RECORDS_PER_FILE = 1_000_000

# Spark writes this marker last, after all task output is committed.
_SUCCESS_MARKER = "_SUCCESS"


def write_csv(df: DataFrame, output_dir: str, table: Table) -> None:
    """Write a table to ``output_dir/NAME``, overwriting any existing or partial output."""
    (
        df.select(*table.columns)
        .write.mode("overwrite")
        .options(**_DIALECT)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .csv(resolve_overwrite_path(df.sparkSession, output_dir, table.name))
    )


def is_written(spark: SparkSession, output_dir: str, table: Table) -> bool:
    """Return whether :func:`write_csv` completed successfully for the table."""
    return Folder(spark, posixpath.join(output_dir, table.name)).exists(_SUCCESS_MARKER)


def read_csv(
    spark: SparkSession, output_dir: str, table: Table, empty_as_null: bool = False
) -> DataFrame:
    """Read a table written by :func:`write_csv`, with its declared schema.

    One file's header is validated eagerly. The remaining headers and all records are validated
    on read, and malformed data fails the job instead of being parsed as null.
    """
    folder = Folder(spark, posixpath.join(output_dir, table.name))
    if not folder.exists(_SUCCESS_MARKER):
        raise MissingTableError(
            f"Table {table.name} is missing or unfinished at {folder.path}"
        )
    _check_header(spark, folder, table)
    # Empty fields are always null. Quoted empty strings are too, unless nullValue is a sentinel.
    null_value = "" if empty_as_null else uuid.uuid4().hex
    return (
        spark.read.schema(table.schema)
        .options(**_DIALECT, nullValue=null_value)
        .csv(folder.path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    )


def _check_header(spark: SparkSession, folder: Folder, table: Table) -> None:
    file_name = folder.last_name("*.csv")
    header = (
        spark.read.text(posixpath.join(folder.path, file_name)).first()
        if file_name
        else None
    )
    expected = ",".join(table.columns)
    if header and header.value != expected:
        raise SchemaError(
            f"Table {table.name} has the header {header.value!r}, not {expected!r}"
        )
