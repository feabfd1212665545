import math
from collections import Counter

import numpy as np
import pytest

from spendscope.llm import queries
from spendscope.llm.mixing import mix_documents, plan_mix, allocate_source_targets
from tests.compare import assert_same_rows, collect_by_key, rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_lowercase_bytes,
    create_edge_case_documents_df,
    generate_text,
    read_table_rows,
)

IMBALANCED_ROWS = [
    (n, generate_text(n, 5 + n % 40), "big" if n % 4 else "small") for n in range(400)
]


def test_redistributes_excess_budget_from_capped_sources():
    sizes = np.array([10.0, 100.0, 30.0, 50.0])
    weights = np.array([3.0, 1.0, 2.0, 0.0])
    assert allocate_source_targets(sizes, weights, 150, cap=2).tolist() == [
        20,
        70,
        60,
        0,
    ]
    assert allocate_source_targets(sizes, weights, 900, cap=2).tolist() == [
        20,
        200,
        60,
        0,
    ]


def test_each_sample_source_reaches_target_size(spark, sample_dir):
    rows_by_id = collect_by_key(queries.source_mix(spark, sample_dir), "doc_id")
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in read_table_rows(
        sample_dir, "documents", "doc_id", "text", "source"
    ):
        size = len(to_lowercase_bytes(text).split())
        assert rows_by_id[doc_id].size == size and rows_by_id[doc_id].taken in (
            0,
            size,
            2 * size,
        )
        source_sizes[source] += size
        sampled_sizes[source] += rows_by_id[doc_id].taken
    targets = {row.source: row.target for row in rows_by_id.values()}
    assert {row.source: row.source_size for row in rows_by_id.values()} == source_sizes
    assert sum(targets.values()) == pytest.approx(1.5 * source_sizes.total())
    assert sampled_sizes == pytest.approx(targets, rel=0.005)

    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    target_per_weight = max(
        targets[source] / weights[source] for source in source_sizes
    )
    assert targets == pytest.approx(
        {
            s: min(target_per_weight * weights[s], 2 * source_sizes[s])
            for s in source_sizes
        }
    )


def test_sampling_rates_follow_exponential_tilt_per_source(spark):
    plan_rows = plan_mix(
        create_documents_df(spark, IMBALANCED_ROWS),
        {"big": 1, "small": 1},
        max_copies=3,
    ).collect()
    for source, expected_sign in [("big", -1), ("small", 1)]:
        source_rows = [row for row in plan_rows if row.source == source]
        shortest_doc = min(source_rows, key=lambda row: row.size)
        tilt = math.log(shortest_doc.rate) / shortest_doc.size
        assert np.sign(tilt) == expected_sign
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        for row in source_rows:
            assert row.rate == pytest.approx(min(3, math.exp(tilt * row.size)))
            assert row.copies in (math.floor(row.rate), math.ceil(row.rate))


def test_sampling_identical_documents_is_exact_and_partition_independent(
    spark, spread_spark
):
    duplicate_rows = [(n, "the same five made-up words", "only") for n in range(6000)]
    baseline_copies, repartitioned_copies = (
        collect_by_key(plan_mix(input_df, [1], budget=0.25), "doc_id", "copies")
        for input_df in (
            create_documents_df(spark, duplicate_rows),
            create_documents_df(spread_spark, duplicate_rows).repartition(4),
        )
    )
    assert baseline_copies == repartitioned_copies
    assert sum(baseline_copies.values()) == 1500


def test_handles_edge_case_rows(spark):
    input_df = create_edge_case_documents_df(spark)
    weights = {"a": 1, None: 1, "": 1, "b": 1}
    plan_df = plan_mix(input_df, weights, budget=2)
    expected = [
        (doc_id, size, 1 if not size else 2 * (source in weights))
        for doc_id, text, source in EDGE_CASE_ROWS
        for size in [len(to_lowercase_bytes(text).split())]
    ]
    assert_same_rows(rows(plan_df, "doc_id", "size", "copies"), expected)

    mixed_df = mix_documents(input_df, weights, budget=2)
    assert mixed_df.dtypes == input_df.dtypes
    expected_ids = [doc_id for doc_id, _, copies in expected for _ in range(copies)]
    assert Counter(values(mixed_df, "doc_id")) == Counter(expected_ids)


def test_handles_empty_input(spark):
    assert plan_mix(create_documents_df(spark, []), [1]).collect() == []
