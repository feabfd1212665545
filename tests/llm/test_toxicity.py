import math
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm import deobfuscation, queries
from spendscope.llm.deobfuscation import Deobfuscator, fit_character_model
from spendscope.llm.texts import document_text
from spendscope.llm.toxicity import Lexicon, fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.compare import collect_by_key, pairwise_auc, rows, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    read_table_rows,
)

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ["stupid", "idiot", "loser", "worthless"]
CLEAN_ROWS = [
    (100 + n, f"{generate_text(n, 30 + 4 * n)} You are a good fellow.")
    for n in range(100)
]
TOXIC_ROWS = [
    (
        300 + n,
        f"{INSULTS[n % 4]} {generate_text(500 + n, 30 + 6 * n)} {INSULTS[n // 4 % 4]}!",
    )
    for n in range(64)
]
LABELS = [(doc_id, int(doc_id >= 300)) for doc_id, _ in [*CLEAN_ROWS, *TOXIC_ROWS]]
OBFUSCATED_WORDS = {
    "5tup1d": "stupid",
    "1D10T": "idiot",
    "l0$3r!": "loser",
    "w0rth1e55": "worthless",
    "stuuuupiiid": "stupid",
    "worthlessssss": "worthless",
    "iddiot": "idiot",
    "s.t.u.p.i.d": "stupid",
    "you are a l o s e r.": "you are a loser",
    "i-d-1-0-t": "idiot",
    "id​iot": "idiot",
    "st*pid": "stupid",
    "ｌｏｓｅｒ": "loser",
}


def labels(spark, label_rows):
    return make_df(spark, "doc_id long, toxic int", label_rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        create_documents_df(spark, [*CLEAN_ROWS, *TOXIC_ROWS]), labels(spark, LABELS)
    )


@pytest.mark.parametrize(
    "written, restored",
    [
        *OBFUSCATED_WORDS.items(),
        ("A good fellow!", "a good fellow"),
        ("good,fellow 2015", "good fellow"),
    ],
)
def test_deobfuscator_restores_words(model, written, restored):
    assert Deobfuscator(model.characters).restore(written) == restored


@pytest.mark.parametrize("span", ["g00d", "1d.1ot", "a b a", "f3ll0w!", "!!", "tt1*"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def path_to_words(path):
        return "".join(letters for letters, _ in path).split()

    def compute_path_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        for word in path_to_words(path):
            symbols = [deobfuscation.CHAR_TO_SYMBOL[letter] for letter in f"   {word} "]
            for i in range(len(word) + 1):
                ngram_index = np.ravel_multi_index(
                    symbols[i : i + 4], [deobfuscation.ALPHABET_SIZE] * 4
                )
                total += model.characters.costs[ngram_index]
        return total

    best_path = min(product(*deobfuscation._build_lattice(span)), key=compute_path_cost)
    assert model.characters.decode(span) == " ".join(path_to_words(best_path))


def test_character_probabilities_sum_to_one_per_context(spark, model):
    for character_model in (
        model.characters,
        fit_character_model(create_documents_df(spark, [])),
    ):
        probabilities = np.exp(-np.array(character_model.costs)).reshape(
            -1, deobfuscation.ALPHABET_SIZE
        )
        assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-5)


def test_batch_deobfuscation_matches_per_text_results(model):
    texts = ["", "l o", "s e r", "2015", "g00d\u2028f3llow", " "]
    deobfuscator = Deobfuscator(model.characters)
    batch_results = deobfuscator.restore_all(
        pa.array([text.encode() for text in texts])
    ).to_pylist()
    assert batch_results == [deobfuscator.restore(text) for text in texts]
    assert batch_results[3:] == ["", "good fellow", ""]


def test_lexicon_matches_stems_by_prefix_and_words_exactly():
    lexicon = Lexicon({"stüp": (90, 100), "ox ": (90, 100)}, base_rate=0.1)
    texts = ["stüpid", "stüp", "an ox", "stü", "oxen", "unstüp", ""]
    evidence = lexicon.evidence(pa.array(texts))
    assert (evidence[:, 0] > 0).tolist() == [True] * 3 + [False] * 4
    assert np.expm1(evidence[:, -2]) == pytest.approx([1, 1, 2, 1, 1, 1, 0])


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"{generate_text(1)} {insult} {generate_text(2)} {insult}"
        for pair in OBFUSCATED_WORDS.items()
        for insult in pair
    ]
    input_df = create_documents_df(spark, enumerate(texts))
    scored_df = input_df.withColumn("score", model.score_text(document_text()))
    scores = values(scored_df, "score")
    assert scores[::2] == scores[1::2]
    assert min(scores) > 0.9


def test_classifies_held_out_documents(spark, large_dir):
    predictions = collect_by_key(queries.toxicity_scores(spark, large_dir), "doc_id")
    assert len(predictions) == len(read_table_rows(large_dir, "documents", "doc_id"))
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    label_rows = read_table_rows(large_dir, "labels", "doc_id", "toxic", "quality")
    held_out = [
        (predictions[n].score, *doc_labels)
        for n, *doc_labels in label_rows
        if predictions[n].held_out
    ]
    scores, toxic_labels, quality = np.array(held_out).T
    # Some low-quality documents are labelled toxic but contain no toxic words, so no score can rank them.
    assert pairwise_auc(scores[quality == 1], toxic_labels[quality == 1]) > 0.98
    assert np.mean(scores[toxic_labels == 1] >= 0.3) > 0.9
    assert np.mean(scores[toxic_labels == 0] >= 0.3) < 0.02


def test_scoring_handles_edge_case_rows_and_labels(spark):
    trailing_insult_row = (11, f"{LONG_TEXT} stupid idiot")
    input_df = create_edge_case_documents_df(
        spark, [*CLEAN_ROWS, *TOXIC_ROWS, trailing_insult_row]
    )
    edge_case_labels = [
        *LABELS,
        *LABELS[:3],
        (None, 1),
        (1, 0),
        (4, None),
        (6, 0),
        (999, 1),
    ]
    scored_rows = rows(score_toxicity(input_df, labels(spark, edge_case_labels)))
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + len(LABELS) + 1
    assert all(math.isfinite(score) for _, score in scored_rows)
    assert {doc_id for doc_id, score in scored_rows if score >= 0.3} == {
        11,
        *dict(TOXIC_ROWS),
    }
    assert dict(scored_rows)[1] == dict(scored_rows)[2]


def test_scores_are_zero_without_labels(spark):
    assert set(
        values(
            score_toxicity(create_documents_df(spark, TOXIC_ROWS), labels(spark, [])),
            "score",
        )
    ) == {0}


def test_empty_input_returns_no_rows(spark):
    assert (
        score_toxicity(create_documents_df(spark, []), labels(spark, LABELS)).collect()
        == []
    )
