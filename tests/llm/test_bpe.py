import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.llm import bpe, queries
from tests.compare import assert_same_rows, rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    read_table_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_encoding_matches_tiktoken(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        token_ids = library.encode_ordinary(text)
        joined_ids = " ".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            *(sha256(value.encode()).hexdigest() for value in (joined_ids, text)),
        )

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(rows(queries.bpe_round_trip(spark, sample_dir)), expected)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rng = random.Random(2)
    alphabet = [*" \n\t\r\x1c\x85\xa0​　'sSt0²٣aaé́ß語😀-=", "<|endoftext|>", "'ll"]
    random_rows = [(100 + n, "".join(rng.choices(alphabet, k=60))) for n in range(300)]
    result_rows = bpe.decode(
        bpe.encode(create_edge_case_documents_df(spark, random_rows), vocabulary),
        vocabulary,
    ).collect()
    assert len(result_rows) == len(EDGE_CASE_ROWS) + len(random_rows)
    for row in result_rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["aen", "=-", "01"]).flatmap(st.text), max_size=20))
def test_repeated_tokens_merge_left_to_right(vocabulary, library, words):
    token_ids = bpe.apply_merges(pa.array(words, pa.string()), vocabulary)
    assert token_ids.to_pylist() == [library.encode_ordinary(word) for word in words]


def test_unicode_whitespace_splitting_matches_tiktoken(spark, vocabulary, library):
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3100) if chr(code_point).isspace()
    ]
    fragments = ["", "a", "'s", "é", "€", *whitespace_chars]
    texts = [
        f"{before} {after}{suffix}"
        for before, after, suffix in product(fragments, fragments, ["", "b"])
    ]
    for row in bpe.encode(
        create_documents_df(spark, enumerate(texts)), vocabulary
    ).collect():
        assert row.token_ids == library.encode_ordinary(row.text)


def test_custom_split_pattern_applies_to_full_text(spark, vocabulary, library):
    input_df = create_documents_df(spark, [(1, "in a  house"), (2, None)])
    expected = [
        token for word in ("in a", "  ho", "use") for token in library.encode(word)
    ]
    assert values(bpe.encode(input_df, vocabulary, r".{1,4}"), "token_ids") == [
        expected,
        [],
    ]


def test_handles_only_empty_and_null_texts(spark, vocabulary):
    result_df = bpe.round_trip(
        create_documents_df(spark, [(1, ""), (2, None)]), vocabulary
    )
    assert rows(result_df, "token_ids", "decoded") == [([], b"")] * 2


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [
        [64],
        None,
        [],
        [64, None],
        [-1],
        [len(vocabulary.tokens)],
        [65, 64],
    ]
    encoded_df = spark.createDataFrame(
        pa.table({"token_ids": token_id_lists})
    ).coalesce(1)
    decoded = values(bpe.decode(encoded_df, vocabulary), "decoded")
    assert decoded == [b"a", None, b"", None, None, None, b"ba"]


def test_rejects_invalid_merge_ranks():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="abc"):
        bpe.Vocabulary.from_ranks({**byte_ranks, b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
