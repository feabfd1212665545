"""Reconstruct chat transcripts for training from a chat service's event log.

The log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. Events are
applied in ``seq`` order, each to the latest message of its turn:

``message``     starts a message with a role and its initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  resets the text to the event's text, which later deltas append to
``delete``      marks the message as deleted; only ``regenerate`` restores it
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.chat_template import ChatTemplate
from spendscope.llm.frames import map_rows

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

# Partition conversations into pages of 2**7 turns to avoid skew from very long conversations.
PAGE_BITS = 7
MAX_PART_CHARACTERS = 2**19

TRANSCRIPT_SCHEMA = (
    "conv_id long, page long, part int, n_turns long, formatted string, "
    "loss_spans array<struct<start: long, end: long>>, is_whole boolean"
)


@dataclass
class Message:
    role: str = ""
    chunks: list[str] = field(default_factory=list)
    is_deleted: bool = False

    def apply(self, kind: str, role: str, text: str) -> None:
        self.role = role or self.role
        if kind == "delta":
            self.chunks.append(text)
        elif kind == "delete":
            self.is_deleted = True
        else:
            self.chunks = [text]
            self.is_deleted &= kind == "edit"


def format_conversations(
    events: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Replay an event log and render each conversation's final messages in turn order.

    Returns ``conv_id``, ``page``, ``part``, ``n_turns``, the ``formatted`` text and ``loss_spans``:
    the code point ranges of assistant text in ``formatted``, excluding delimiters. A conversation
    produces one row unless it spans multiple 128-turn pages or exceeds about half a million
    characters. It is then split at turn boundaries into rows ordered by page and part. Every row
    begins with the template's start token and is a standalone training example. ``is_whole`` flags
    rows that are guaranteed to be their conversation's only row.

    A null role or text is treated as empty. Null turns sort last, as does a null ``seq`` within a
    turn, and rows with a null ``conv_id`` form one conversation. Ties on ``seq`` are broken by
    ``EVENT_KINDS`` order, then role and text. Events are deduplicated, and those with an unknown or
    null kind are dropped. A turn missing its ``message`` event starts with empty text.
    Conversations with no remaining messages produce no rows. Extra columns are ignored.
    """
    template = template or ChatTemplate()
    conv_id, turn, seq = (
        F.col(name).cast("long") for name in ("conv_id", "turn", "seq")
    )
    kind, role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("kind", "role", "text")
    )
    valid_events = events.filter(kind.isin(*EVENT_KINDS)).select(
        conv_id.alias("conv_id"),
        _page_number().alias("page"),
        turn.alias("turn"),
        seq.alias("seq"),
        (F.array_position(F.lit(list(EVENT_KINDS)), kind) - 1).alias("kind"),
        F.make_valid_utf8(role).alias("role"),
        F.make_valid_utf8(text).alias("text"),
    )
    # Flag page 0 of each conversation that has events on other pages.
    continued_ids = (
        valid_events.filter(~F.col("page").eqNullSafe(0)).select("conv_id").distinct()
    )
    continuation_flags = continued_ids.withColumns(
        {"page": F.col("conv_id") * 0, "continues": F.lit(True)}
    )
    sorted_events = (
        valid_events.join(continuation_flags.hint("merge"), ["conv_id", "page"], "left")
        .repartition("conv_id", "page")
        .sortWithinPartitions(*map(F.asc_nulls_last, valid_events.columns))
    )

    def build_transcripts(rows: Iterator[tuple]) -> Iterator[tuple]:
        distinct_rows = (row for row, _ in groupby(rows))
        for (conv_id, page, has_other_pages), page_events in groupby(
            distinct_rows, itemgetter(0, 1, -1)
        ):
            is_only_page = page == 0 and conv_id is not None and not has_other_pages
            messages = (
                message
                for message in _replay_events(page_events)
                if not message.is_deleted
            )
            for part, (n_turns, formatted, spans) in enumerate(
                _render_parts(messages, template)
            ):
                is_whole = (
                    is_only_page and part == 0 and len(formatted) < MAX_PART_CHARACTERS
                )
                yield conv_id, page, part, n_turns, formatted, spans, is_whole

    return map_rows(sorted_events, build_transcripts, TRANSCRIPT_SCHEMA)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed ``(conv_id, turn, role, text)`` rows to one ``message`` event each.

    All rows in a turn are kept, including duplicates, and ordered by role and text.
    Rows are repartitioned by page so that :func:`format_conversations` need not reshuffle them.
    """
    typed_turns = turns.withColumns(
        {name: F.col(name).cast("long") for name in ("conv_id", "turn")}
    )
    partitioned_turns = typed_turns.repartition("conv_id", _page_number())
    turn_window = Window.partitionBy("conv_id", _page_number(), "turn").orderBy(
        "role", "text"
    )
    seq = F.row_number().over(turn_window).cast("long").alias("seq")
    return partitioned_turns.select(
        "conv_id", "turn", seq, F.lit("message").alias("kind"), "role", "text"
    )


def _page_number() -> Column:
    return F.shiftright(F.col("turn").cast("long"), PAGE_BITS)


def _replay_events(events: Iterable[tuple]) -> Iterator[Message]:
    """Replay sorted events and yield the final messages, holding only one in memory at a time."""
    for _, turn_events in groupby(events, itemgetter(2)):
        message = Message()
        for i, (*_, kind, role, text, _) in enumerate(turn_events):
            if i and EVENT_KINDS[kind] == "message":
                yield message
                message = Message()
            message.apply(EVENT_KINDS[kind], role, text)
        yield message


def _render_parts(
    messages: Iterator[Message], template: ChatTemplate
) -> Iterator[tuple]:
    """Render messages in parts split by size, yielding ``(n_turns, formatted, loss_spans)``."""
    while True:
        turns, spans, length = [], [], len(template.start)
        for message in messages:
            prefix, text, suffix = template.render_turn(
                message.role, "".join(message.chunks)
            )
            if message.role == template.learned_role:
                spans.append((length + len(prefix), length + len(prefix) + len(text)))
            turns.append(prefix + text + suffix)
            length += len(turns[-1])
            if length >= MAX_PART_CHARACTERS:
                break
        if not turns:
            return
        yield len(turns), template.start + "".join(turns), spans
