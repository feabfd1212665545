"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    block bucket copies copy count digest entries fingerprint hash held_out identity key label
    length line lines name number order part position rank rate root salt score shard size slice
    statistics target token_ids value variant width word
""".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


LONG_TEXT = "\n".join(generate_text(1000 + line_index, 40) for line_index in range(400))

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\r\v\f", None),
    (4, generate_text(4), "b"),
    (4, generate_text(4), "b"),
    (5, generate_text(4).upper(), "b"),
    (6, generate_text(6), ""),
    (6, generate_text(7), ""),
    (None, generate_text(8), "a"),
    (None, generate_text(6), None),
    (None, None, None),
    (-7, "Ünï ÇODE 𝔘 日本語\x00\x1c  x", "é"),
    (2**62, "one", "a"),
    (9, LONG_TEXT, "b"),
    (10, "z" * 20_000, "a"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and an optional ``source``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def create_edge_case_documents_df(
    spark: SparkSession, extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    return with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )


def read_table_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()
