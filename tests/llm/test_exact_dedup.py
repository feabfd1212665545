from collections import Counter
from hashlib import sha256

import duckdb
from pyspark.sql import functions as F

from spendscope.llm import exact_dedup, queries
from spendscope.llm.exact_dedup import find_exact_duplicates, assign_text_identities
from tests.compare import assert_same_rows, collect_by_key, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_lowercase_bytes,
    create_edge_case_documents_df,
)


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DEDUP_SQL)
    result_df = queries.exact_dedup(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(rows(result_df), expected.fetchall())


def test_handles_edge_case_rows_and_hot_key(spread_spark):
    hot_key_rows = [
        (100 + n, "Same" if n % 2 else "sAME")
        for n in range(2 * exact_dedup.MIN_HOT_ROWS)
    ]
    input_rows = [*EDGE_CASE_ROWS, (11, "É"), (12, "é"), *hot_key_rows]
    result = find_exact_duplicates(
        create_edge_case_documents_df(spread_spark, input_rows[len(EDGE_CASE_ROWS) :]),
        block_bytes=2**15,
    )
    result = result.collect()

    def build_expected_row(doc_id, text, *_):
        member_ids = [
            row[0]
            for row in input_rows
            if to_lowercase_bytes(row[1]) == to_lowercase_bytes(text)
        ]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        return (
            doc_id,
            keep_id,
            len(member_ids),
            sha256(to_lowercase_bytes(text)).hexdigest(),
        )

    actual_rows = [
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in result
    ]
    assert_same_rows(actual_rows, [build_expected_row(*row) for row in input_rows])
    kept_counts = Counter(
        row.text_sha256 for row in result if row.kept and row.doc_id == row.keep_id
    )
    assert kept_counts == dict.fromkeys((row.text_sha256 for row in result), 1)
    assert sum(row.kept for row in result) == len(kept_counts)


def test_text_identities_are_correct_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda value: F.hash(value).cast("long") * 0)
    texts = [
        "",
        "a",
        "ab",
        "aba",
        "abab",
        "baab",
        "abba",
        "ababab",
        "abababab",
        "ababababa",
        "AB",
    ]
    input_df = create_documents_df(spark, enumerate(texts * 12))
    identities = collect_by_key(
        assign_text_identities(input_df, False, block_bytes=2), "doc_id", "identity"
    )
    assert len(set(identities.values())) == len(texts)
    assert all(
        identity == identities[doc_id % len(texts)]
        for doc_id, identity in identities.items()
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
