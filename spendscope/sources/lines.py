"""Read text files with line numbers, so rejected records can be traced to their source line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.errors import MissingTableError
from spendscope.operators.ranking import rank_presorted
from spendscope.sources.files import Folder


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory of UTF-8 files as rows of ``line_id``, ``file_name`` and ``line_text``.

    Each file's lines are numbered from 1. Large files are still read in parallel, and line
    numbers do not depend on input split boundaries.
    """
    if not Folder(spark, landing_dir).exists():
        raise MissingTableError(f"There is no folder of files at {landing_dir}")
    lines = spark.read.text(landing_dir).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )
    numbered = rank_presorted(lines, "file_name", run=F.col("file_block_start"))
    return numbered.select(F.col("rank").alias("line_id"), "file_name", "line_text")
