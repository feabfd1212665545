"""Compute digests of formatted chats to verify that rendering neither lost nor added content."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.chat_template import ChatTemplate
from spendscope.llm.frames import map_rows

DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
PART_SCHEMA = "formatted string, loss_spans array<struct<start: long, end: long>>"


def compute_transcript_digests(
    transcripts: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Return one row of digests per conversation in the output of ``chat.format_conversations``.

    Digests use only the formatted text and loss mask. ``turns_sha256`` hashes the role and text of
    each turn parsed by the template, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask.

    Single-row conversations are hashed before the shuffle. Partial SHA-256 hashes cannot be merged,
    so the parts of a longer conversation are shuffled to one task and streamed in order.
    """
    template = template or ChatTemplate()

    def precompute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, is_whole, formatted, spans in rows:
            if is_whole:
                yield *keys, _compute_digests(
                    [(formatted, spans)], template
                ), None, None
            else:
                yield *keys, None, formatted, spans

    def finalize_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, precomputed), parts in groupby(rows, itemgetter(0, 1)):
            digests = (
                precomputed.values()
                if precomputed
                else _compute_digests(map(itemgetter(2, 3), parts), template)
            )
            yield conv_id, *digests

    partial_results = map_rows(
        transcripts.select(
            "conv_id", "page", "part", "is_whole", "formatted", "loss_spans"
        ),
        precompute_digests,
        f"conv_id long, page long, part int, ready struct<{DIGEST_SCHEMA}>, {PART_SCHEMA}",
    )
    sorted_parts = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("page"), "part"
    )
    return map_rows(
        sorted_parts.drop("page", "part"),
        finalize_digests,
        f"conv_id long, {DIGEST_SCHEMA}",
    )


def _compute_digests(
    parts: Iterable[tuple[str, list[dict]]], template: ChatTemplate
) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for formatted, spans in parts:
        formatted_chars += len(formatted)
        for role, text in template.read_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in spans:
            loss_text = template.unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
