"""Tests for chat transcript formatting. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.llm.chat import (
    MAX_PART_CHARACTERS,
    format_conversations,
    turns_to_events,
)
from spendscope.llm.chat_audit import compute_transcript_digests
from spendscope.llm.chat_template import SPECIAL_TOKENS, ChatTemplate
from tests.builders import make_df
from tests.compare import collect_by_key, rows
from tests.llm.corpus import with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

FRAGMENTS = [*SPECIAL_TOKENS, *"<[\\ \n/>é", *(token[1:] for token in SPECIAL_TOKENS)]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_texts


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.tuples(roles, adversarial_texts), max_size=4))
def test_escaping_prevents_special_token_injection(turns):
    template = ChatTemplate()
    rendered = [template.render_turn(*turn) for turn in turns]
    assert not any(token in text for _, text, _ in rendered for token in SPECIAL_TOKENS)
    assert (
        list(template.read_turns(template.start + "".join(map("".join, rendered))))
        == turns
    )


def test_ordinary_text_is_not_escaped():
    code = r"if a[0] < b: print('\n <span> [link]')"
    assert ChatTemplate().escape(f"{code}</s>") == rf"{code}<\/s>"


def test_template_rejects_turn_delimiters_without_special_tokens():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_marks={"user": ("User: ", "\n")})


def test_out_of_order_and_duplicate_events_resolve_to_final_messages(spread_spark):
    event_log = [
        (0, "message", "system", "Be brief."),
        (1, "message", "user", "Two and too?"),
        (2, "message", "assistant", ""),
        (2, "delta", None, "Pardon"),
        (1, "edit", None, "Two and two? </s>"),
        (2, "regenerate", None, "😀 "),
        (2, "delta", None, "Fo"),
        (2, "delta", None, "ur."),
        (3, "message", "user", "Never mind."),
        (3, "delete", None, None),
        (3, "edit", None, "Too late."),
    ]
    events = [
        (7, turn, seq, *event) for seq, (turn, *event) in enumerate(event_log)
    ] * 2
    random.Random(0).shuffle(events)
    (transcript,) = format_conversations(
        make_df(spread_spark, EVENTS_SCHEMA, events)
    ).collect()
    assert transcript.formatted == (
        "<s><<SYS>>\nBe brief.\n<</SYS>>\n\n[INST] Two and two? <\\/s> [/INST] 😀 Four.</s>"
    )
    assert [
        transcript.formatted[start:end] for start, end in transcript.loss_spans
    ] == ["😀 Four."]
    assert transcript.n_turns == 3


def test_handles_edge_case_events(spark):
    events = [
        (None, 0, 0, "message", "user", None),
        (1, None, 0, "message", "user", "last"),
        (1, 5, None, "delta", None, "c"),
        (1, 5, 1, "delta", None, "b"),
        (1, 5, 1, "message", "assistant", "a"),
        (1, 5, 2, "typing", None, "ignored"),
        (1, 5, 3, None, None, "ignored"),
        (2, -1, 0, "delta", None, "orphan"),
        (3, 0, 0, "delete", None, None),
    ]
    result_df = format_conversations(
        with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, events))
    )
    assert set(rows(result_df, "conv_id", "page", "formatted")) == {
        (None, 0, "<s>[INST]  [/INST]"),
        (1, 0, "<s> abc</s>"),
        (1, None, "<s>[INST] last [/INST]"),
        (2, -1, "<s>[ROLE][TEXT]orphan[/ROLE]"),
    }


def test_large_conversation_splits_into_parts_and_round_trips(spread_spark):
    turns = [(n, "assistant" if n % 2 else "user", f"[INST] {n}") for n in range(1000)]
    turns[1] = (1, "assistant", "x" * MAX_PART_CHARACTERS)
    turns += [(999, "user", "again"), (999, "user", "again"), (None, "tool", "")]
    turns_df = make_df(spread_spark, TURNS_SCHEMA, [(1, *turn) for turn in turns[::-1]])
    transcripts_df = format_conversations(turns_to_events(turns_df))
    assert sorted(rows(transcripts_df, "n_turns")) == [
        (1,),
        (2,),
        (106,),
        (126,),
        *[(128,)] * 6,
    ]

    assistant_text = "".join(text for _, role, text in turns if role == "assistant")
    digest_row = collect_by_key(compute_transcript_digests(transcripts_df), "conv_id")[
        1
    ]
    assert digest_row.n_turns == len(turns)
    assert digest_row.turns_sha256 == digest(
        "".join(f"{role}\n{text}\n" for _, role, text in turns)
    )
    assert (digest_row.loss_chars, digest_row.loss_sha256) == (
        len(assistant_text),
        digest(assistant_text),
    )


def test_is_whole_flags_only_single_row_conversations(spread_spark):
    turns_by_conv_id = {
        1: [0, 127],
        2: [0, 128],
        3: [-1, 0],
        4: [0, None],
        None: [0, 500],
    }
    input_rows = [
        (conv_id, turn, "user", f"{turn}")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    transcripts_df = format_conversations(
        turns_to_events(make_df(spread_spark, TURNS_SCHEMA, input_rows))
    )
    assert rows(transcripts_df.filter("is_whole"), "conv_id") == [(1,)]
    assert collect_by_key(
        compute_transcript_digests(transcripts_df), "conv_id", "turns_sha256"
    ) == {
        conv_id: digest("".join(f"user\n{turn}\n" for turn in turns))
        for conv_id, turns in turns_by_conv_id.items()
    }


def test_handles_empty_input(spark):
    assert (
        compute_transcript_digests(
            format_conversations(make_df(spark, EVENTS_SCHEMA, []))
        ).collect()
        == []
    )
