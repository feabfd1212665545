"""Line-level deduplication: remove exact and near duplicates of earlier lines.

The similarity search is implemented in ``edit_join``. This module looks up the text of candidate
lines for verification and rewrites the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import with_pushdown_barrier
from spendscope.llm import edit_join
from spendscope.llm.frames import scratch_name, stored, with_optimizer_barrier
from spendscope.llm.texts import document_key, document_text

MAX_EDITS = 2
MIN_LENGTH = 24

WHITESPACE_CHARS = " \t\v\f\r"


def dedup_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every line that is an exact or near duplicate of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Two lines are near
    duplicates if both have at least ``min_length`` code points and their edit distance is at most
    ``max_edits``. Shorter lines must match exactly, since a few edits can change their meaning.
    An earlier line counts as a match even if it is itself removed. Blank lines are always kept.

    Returns every input row with the deduplicated ``text``, the original ``n_lines`` and the
    zero-based numbers of the removed lines: ``repeated_lines`` and ``similar_lines``. Columns with
    those names are overwritten; others are preserved. Null text stays null, and null or empty text
    has zero lines. Null ids sort last. Rows with the same id and text are treated as one document
    and share its result; different texts with the same id are ordered by hash. Empty input gives
    empty output.
    """
    flagged, result_columns, temp_cols = _flag_duplicate_lines(
        documents, max_edits, min_length
    )
    return flagged.withColumns(result_columns).drop(*temp_cols)


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, returning only the input columns.

    A document is dropped if it had non-blank lines and all were removed. If an ``n_chars`` column
    is present, it is recomputed where the text changed.
    """
    flagged, result_columns, temp_cols = _flag_duplicate_lines(
        documents, max_edits, min_length
    )
    deduped_col = scratch_name("remaining")
    cleaned = flagged.withColumn(
        deduped_col, with_pushdown_barrier(result_columns["text"])
    )
    is_unchanged = F.octet_length(deduped_col).eqNullSafe(F.octet_length("text"))
    updates = {"text": F.col(deduped_col)}
    if count_type := dict(documents.dtypes).get("n_chars"):
        char_count = F.length(deduped_col).cast(count_type)
        updates["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
            char_count
        )
    has_lines = F.btrim(deduped_col, F.lit(WHITESPACE_CHARS + "\n")) != ""
    return (
        cleaned.filter(is_unchanged | has_lines)
        .withColumns(updates)
        .drop(deduped_col, *temp_cols)
    )


def _flag_duplicate_lines(
    documents: DataFrame, max_edits: int, min_length: int
) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Return the flagged documents, the result column expressions and the temporary column names."""
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length")
    texts = documents.select(document_key(), document_text().cast("binary")).toDF(
        "key", "text"
    )
    distinct_lines = edit_join.get_distinct_lines(
        texts.select("key.*", "text"), max_edits, min_length
    )
    first_occurrences = stored(distinct_lines, "lines")

    key_col, numbers_col, lines_col = map(scratch_name, ("key", "numbers", "lines"))
    keyed_docs = documents.withColumn(key_col, document_key())
    candidates = _with_line_text(
        edit_join.find_candidates(first_occurrences), keyed_docs, key_col
    )
    near_duplicates = edit_join.find_near_duplicate_positions(candidates, max_edits)

    line_flags = first_occurrences.select(
        *near_duplicates.columns, F.lit(False).alias("is_similar")
    ).union(near_duplicates.withColumn("is_similar", F.lit(True)))
    by_document = line_flags.groupBy(F.struct("order", "variant").alias(key_col)).agg(
        F.struct(
            F.collect_list(F.when(~F.col("is_similar"), F.col("number"))).alias(
                "first"
            ),
            F.collect_set(F.when(F.col("is_similar"), F.col("number"))).alias(
                "similar"
            ),
        ).alias(numbers_col)
    )
    flagged = keyed_docs.join(by_document, key_col, "left").withColumn(
        lines_col, with_pushdown_barrier(_split_lines())
    )
    return (
        flagged,
        _dedup_result_columns(F.col(lines_col), F.col(numbers_col)),
        [key_col, numbers_col, lines_col],
    )


def _with_line_text(
    positions: DataFrame, keyed_docs: DataFrame, key_col: str
) -> DataFrame:
    """Add the ``line`` text at each position. The rewrite step reuses this document shuffle."""
    positions_col = scratch_name("wanted")
    position_list = F.collect_list(
        F.struct(*positions.drop("order", "variant").columns)
    ).alias(positions_col)
    by_document = positions.groupBy(F.struct("order", "variant").alias(key_col)).agg(
        position_list
    )
    doc_lines = with_optimizer_barrier(keyed_docs.join(by_document, key_col)).select(
        key_col, positions_col, _split_lines().alias("lines")
    )
    with_line = F.transform(
        positions_col, lambda pos: pos.withField("line", F.col("lines")[pos["number"]])
    )
    return doc_lines.select(f"{key_col}.*", F.inline(with_line))


def _split_lines() -> Column:
    return F.split(F.make_valid_utf8(document_text()), "\n")


def _dedup_result_columns(lines: Column, line_numbers: Column) -> dict[str, Column]:
    empty_array = F.array().cast("array<int>")
    first_occurrences, near_duplicates = (
        F.coalesce(line_numbers[name], empty_array) for name in ("first", "similar")
    )
    non_blank = F.array_compact(
        F.transform(
            lines,
            lambda line, index: F.when(
                F.btrim(line, F.lit(WHITESPACE_CHARS)) != "", index
            ),
        )
    )
    exact_duplicates = F.array_except(non_blank, first_occurrences)
    retained = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1),
        F.concat(exact_duplicates, near_duplicates),
    )
    deduped_text = F.array_join(F.transform(retained, lambda index: lines[index]), "\n")
    return {
        "text": F.when(F.col("text").isNotNull(), deduped_text),
        "n_lines": F.when(document_text() == "", 0).otherwise(F.size(lines)),
        "repeated_lines": exact_duplicates,
        "similar_lines": F.sort_array(near_duplicates),
    }
