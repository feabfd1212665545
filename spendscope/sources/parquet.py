"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spendscope.errors import MissingTableError
from spendscope.schemas import Table
from spendscope.sources.files import resolve_overwrite_path
from spendscope.sources.validation import enforce_schema


def source_name(table: Table) -> str:
    """Return the table's file or directory name within a source directory."""
    return f"{table.name}.parquet"


def table_path(source_dir: str, table: Table) -> str:
    return posixpath.join(source_dir, source_name(table))


def read_table(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a table from a source directory and validate it against its schema."""
    path = table_path(source_dir, table)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingTableError(
                f"Table {table.name} is missing at {path}"
            ) from error
        raise
    return enforce_schema(df, table)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return enforce_schema(reader.parquet(landing_dir), table)


def write_table(
    df: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite ``output_dir/name`` with a DataFrame and read the written table back."""
    path = resolve_overwrite_path(df.sparkSession, output_dir, name)
    # Force static mode: a cluster set to dynamic overwrite would keep partitions missing from df.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
