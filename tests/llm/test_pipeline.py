from collections import Counter

import pytest

import corpus_pipeline
from spendscope.llm.frames import stored
from spendscope.llm.queries import read_table
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_lowercase_bytes,
    create_edge_case_documents_df,
    read_table_rows,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Run the pipeline on the sample data and return each stage's output, keyed by stage name."""
    stage_outputs = {}

    def store_and_capture(df, name):
        stage_outputs[name] = stored(df, name)
        return stage_outputs[name]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stored", store_and_capture)
        assert corpus_pipeline.run(spark, sample_dir) is stage_outputs["bpe_encoding"]
    return stage_outputs


def test_intermediate_stages_preserve_schema_and_add_no_new_doc_ids(
    spark, sample_dir, outputs
):
    input_df = read_table(spark, sample_dir, "documents")
    for output_df in list(outputs.values())[:-1]:
        assert output_df.dtypes == input_df.dtypes
        assert set(values(output_df, "doc_id")) <= set(values(input_df, "doc_id"))
        input_df = output_df


def test_quality_filter_agrees_with_labels(sample_dir, outputs):
    retained_ids = set(values(outputs["quality_classifier"], "doc_id"))
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) != quality for doc_id, quality in labels
    ) < 0.01 * len(labels)


def test_no_duplicate_lines_remain(outputs):
    deduplicated_rows = outputs["simhash_near_dedup"].collect()
    line_counts = Counter(
        line
        for row in deduplicated_rows
        for line in row.text.split("\n")
        if line.strip()
    )
    assert set(line_counts.values()) == {1}
    assert all(row.n_chars == len(row.text) for row in deduplicated_rows)


def test_mix_is_upsampled_by_50_percent_and_fully_tokenized(outputs):
    input_word_count, mixed_word_count = (
        sum(
            len(to_lowercase_bytes(text).split())
            for text in values(outputs[stage], "text")
        )
        for stage in ("simhash_near_dedup", "source_mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, rel=0.002)
    encoded_rows = outputs["bpe_encoding"].collect()
    mixed_ids = values(outputs["source_mixing"], "doc_id")
    assert sorted(row.doc_id for row in encoded_rows) == sorted(mixed_ids)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name):
    input_df = create_edge_case_documents_df(spark)
    result_df = STAGES[name](spark, input_df, sample_dir)
    assert (
        {4, 6} <= set(values(result_df, "doc_id")) <= {row[0] for row in EDGE_CASE_ROWS}
    )
    assert result_df.dtypes == input_df.dtypes or name == "bpe_encoding"
    assert (
        STAGES[name](spark, create_documents_df(spark, []), sample_dir).collect() == []
    )
