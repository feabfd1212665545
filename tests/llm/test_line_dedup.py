import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendscope.llm import edit_join
from spendscope.llm.edit_distance import (
    SIGNATURE_BITS_PER_EDIT,
    bigram_signature,
    is_within_edit_distance,
)
from spendscope.llm.line_dedup import dedup_lines, drop_repeated_lines
from spendscope.llm.queries import read_table
from spendscope.llm.segments import (
    entries,
    even_substrings,
    substrings,
    fit_segment_sizes,
)
from tests.compare import assert_same_rows, collect_by_key, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

TEMPLATE = "This made-up page was generated by the server {} for you"


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "𝔘"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_deduplicate(
    texts: dict[int, str], max_edits: int, min_length: int
) -> dict[int, str]:
    def is_near_duplicate(line, other):
        return line == other or (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= max_edits
            and edit_distance(line, other) <= max_edits
        )

    seen_lines, deduplicated = [], {}
    for doc_id in sorted(texts):
        retained_lines = []
        for line in texts[doc_id].split("\n"):
            if not line.strip() or not any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(line)
        deduplicated[doc_id] = "\n".join(retained_lines)
    return deduplicated


@settings(max_examples=2000, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        edit_distance(first, second) <= max_edits
    )


@pytest.mark.parametrize("max_edits", range(6))
def test_candidate_filters_have_no_false_negatives(max_edits):
    rng = random.Random(max_edits)

    def is_candidate_pair(indexed_line, probe_line, select_substrings):
        index_entries, probe_entries = (
            entries(line, select_substrings(len(line)))
            for line in (indexed_line, probe_line)
        )
        return any(probe | 1 in index_entries for probe in probe_entries)

    for _ in range(3000):
        line = "".join(rng.choices("abcdefghijklmnop", k=rng.randint(12, 130)))
        shorter, longer = sorted(
            [line, apply_random_edits(line, max_edits, rng)], key=len
        )
        assert is_candidate_pair(
            shorter,
            longer,
            lambda length: even_substrings(length, max_edits, max_edits + 1),
        )
        split_points = sorted(rng.sample(range(1, len(shorter) + 1), max_edits + 1))
        assert is_candidate_pair(
            longer,
            shorter,
            partial(substrings, sizes=np.diff([0, *split_points]).tolist()),
        )
        hamming_distance = np.bitwise_count(
            bigram_signature(shorter) ^ bigram_signature(longer)
        ).sum()
        assert hamming_distance <= SIGNATURE_BITS_PER_EDIT * max_edits
        assert is_within_edit_distance(
            shorter, longer, max_edits
        ) and is_within_edit_distance(longer, shorter, max_edits)


@pytest.mark.parametrize("max_edits, min_length", [(2, 24), (3, 4)])
def test_similarity_join_matches_brute_force(spread_spark, max_edits, min_length):
    rng = random.Random(3)
    base_lines = [
        generate_text(seed, 20)[: rng.choice([5, 23, 25, 32, 48])] for seed in range(25)
    ]
    texts = {
        doc_id: "\n".join(
            apply_random_edits(rng.choice([*base_lines, ""]), rng.randint(0, 4), rng)
            for _ in range(6)
        )
        for doc_id in rng.sample(range(-50, 50), 50)
    }
    result_df = dedup_lines(
        create_documents_df(spread_spark, texts.items()), max_edits, min_length
    )
    assert collect_by_key(result_df, "doc_id", "text") == brute_force_deduplicate(
        texts, max_edits, min_length
    )


def test_splitting_skewed_buckets_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "CROWDED_PARTS", 3)
    rng, texts, expected = random.Random(5), {}, {}
    # The larger skewed bucket is reindexed; the smaller one is tiled without reindexing.
    for template, num_docs in [(TEMPLATE, 700), (TEMPLATE.upper(), 300)]:
        doc_ids = range(len(texts), len(texts) + num_docs)
        codes = {
            doc_id: "".join(rng.choices("abcdefgh", k=rng.randint(5, 7)))
            for doc_id in doc_ids
        }
        texts |= {doc_id: template.format(code) for doc_id, code in codes.items()}
        deduplicated_codes = brute_force_deduplicate(codes, max_edits=2, min_length=3)
        expected |= {
            doc_id: code and template.format(code)
            for doc_id, code in deduplicated_codes.items()
        }
    assert (
        collect_by_key(
            dedup_lines(create_documents_df(spark, texts.items())), "doc_id", "text"
        )
        == expected
    )
    assert 200 < sum(map(bool, expected.values())) < 800


def test_fitted_segments_avoid_bucket_skew_on_templated_lines():
    rng = random.Random(6)
    lines = [TEMPLATE.format(rng.randrange(10**11, 10**12)) for _ in range(20_000)]
    selected_substrings = substrings(
        len(lines[0]), fit_segment_sizes(lines[:256], len(lines[0]), segments=3)
    )
    bucket_sizes = Counter(
        entry >> 1 for line in lines for entry in entries(line, selected_substrings)
    )
    assert max(bucket_sizes.values()) < 30
    assert fit_segment_sizes([], 24, segments=3) == [1, 1, 1]


def test_handles_edge_case_rows(spark):
    line = generate_text(20)
    multiline_row = (20, f"{line}\n\n{line}!\n\n{line}\nok\nok\nOK")
    input_df = create_edge_case_documents_df(spark, [multiline_row])
    result_df = dedup_lines(input_df)
    assert result_df.columns == [
        *input_df.columns,
        "n_lines",
        "repeated_lines",
        "similar_lines",
    ]

    def build_expected_row(doc_id, text, _):
        if (doc_id, text) == (None, generate_text(6)):
            return None, "", 1, [0], [], "extra"
        return doc_id, text, text.count("\n") + 1 if text else 0, [], [], "extra"

    assert_same_rows(
        rows(
            result_df,
            "doc_id",
            "text",
            "n_lines",
            "repeated_lines",
            "similar_lines",
            "lines",
        ),
        [
            *(build_expected_row(*row) for row in EDGE_CASE_ROWS),
            (20, f"{line}\n\n\nok\nOK", 8, [4, 6], [2], "extra"),
        ],
    )


def test_drops_documents_with_only_duplicate_lines(spark):
    texts = [
        generate_text(1),
        f"{generate_text(1)}\n",
        f"{generate_text(1)}\nnew",
        "",
        None,
    ]
    input_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "n_chars", F.lit(-1)
    )
    result_df = drop_repeated_lines(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert collect_by_key(result_df, "doc_id", "n_chars") == {0: -1, 2: 3, 3: -1, 4: -1}


def test_documents_are_shuffled_only_once(spread_spark, sample_dir):
    result_df = dedup_lines(read_table(spread_spark, sample_dir, "documents"))
    result_df.collect()
    executed_plan = (
        result_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert len(re.findall(r"FileScan parquet \[doc_id", executed_plan)) == 1


def test_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
