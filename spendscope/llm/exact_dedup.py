"""Exact deduplication using deterministic surrogate keys for text blocks.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer key
(the ``name`` column). Adjacent keys are then paired and keyed in the same way, halving each text
until one key remains. Hashes are used only to partition values, never to compare them, so two
documents share an identity if and only if their texts are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.execution import MAX_BROADCAST_TEXT_BYTES
from spendscope.llm.frames import find_hot_keys, stored, with_group_totals
from spendscope.llm.texts import document_id, document_text, lower_ascii, map_texts

BLOCK_BYTES = 2048
SORT_BUCKETS = 2**24
# A text has fewer than 2**31 blocks, so it needs fewer halving rounds than this.
MAX_LEVELS = 32
# Values with at most this many rows are not worth separate skew handling.
MIN_HOT_ROWS = 256


def find_exact_duplicates(
    documents: DataFrame, ignore_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the
    ``text_sha256`` and ``identity`` from :func:`assign_text_identities`.

    Null and empty texts form one group. Duplicate rows are all counted, and exactly one row per
    group is kept. Null ids rank lowest. Extra columns are ignored; empty input gives empty output.
    """
    groups = with_group_totals(
        assign_text_identities(documents, ignore_case, block_bytes),
        "identity",
        "doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, "copies"),
    )
    exploded = groups.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return exploded.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "identity",
    )


def assign_text_identities(
    documents: DataFrame, ignore_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, text_sha256, copies, identity)`` for each distinct (id, text) pair.

    ``ignore_case`` lowercases ASCII letters first. The identity is a long that is only comparable
    within one call; use the digest to match texts across corpora. Texts are shuffled once, as
    blocks, so a very long text is distributed across tasks. Later levels shuffle only keys.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    max_hot_values = max(1, MAX_BROADCAST_TEXT_BYTES // max(block_bytes, 64))
    nodes = _blocks(documents, ignore_case, block_bytes)
    resolved_dfs = []
    for level in range(MAX_LEVELS):
        keyed = stored(_with_surrogate_keys(nodes, max_hot_values), "block-names")
        identity = (F.col("name") * MAX_LEVELS + level).alias("identity")
        resolved_dfs.append(
            keyed.filter("width = 1").select("doc_id", "digest", "copies", identity)
        )
        unresolved = keyed.filter("width > 1")
        if unresolved.isEmpty():
            break
        nodes = _adjacent_pairs(unresolved)
    return (
        reduce(DataFrame.union, resolved_dfs)
        .groupBy("doc_id", "digest", "identity")
        .agg(F.sum("copies").alias("copies"))
        .select(
            "doc_id",
            F.lower(F.hex("digest")).alias("text_sha256"),
            "copies",
            "identity",
        )
    )


def _blocks(documents: DataFrame, ignore_case: bool, block_bytes: int) -> DataFrame:
    """Split texts into one row per block; ``width`` is the text's block count."""
    text = document_text().cast("binary")
    if ignore_case:
        text = map_texts(lower_ascii, text, "binary")
    texts = documents.select(document_id(), text.alias("text")).withColumns(
        {
            "digest": F.unhex(F.sha2("text", 256)),
            "width": F.greatest(F.ceil(F.length("text") / block_bytes), F.lit(1)).cast(
                "int"
            ),
            "copies": F.lit(1).cast("long"),
        }
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda position: F.substring("text", position * block_bytes + 1, block_bytes),
    )
    exploded = F.posexplode_outer(blocks).alias("position", "value")
    return texts.select("doc_id", "digest", "width", "copies", exploded)


def _adjacent_pairs(keyed: DataFrame) -> DataFrame:
    """Pair adjacent surrogate keys within each text. An unpaired last key is padded with null."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    return keyed.groupBy(
        "doc_id",
        "digest",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def _with_surrogate_keys(nodes: DataFrame, max_hot_values: int) -> DataFrame:
    """Replace ``value`` with a surrogate key, ``name``, that is unique to each distinct value.

    A value found in more than ``1 / max_hot_values`` of the rows would overload the task sorting
    it. There are fewer than ``max_hot_values`` such values, so they are deduplicated, assigned
    negative keys and broadcast-joined back to their rows.
    """
    hashed = nodes.withColumn("hash", F.xxhash64("value"))
    hot_hashes = find_hot_keys(hashed, "hash", max_hot_values, MIN_HOT_ROWS)
    if hot_hashes is None:
        return nodes.withColumn("name", _surrogate_key()).drop("value")

    hot_rows, regular_rows = (
        hashed.join(hot_hashes, "hash", how).drop("hash") for how in ("semi", "anti")
    )
    key_lookup = (
        hot_rows.select("value").distinct().withColumn("name", -_surrogate_key())
    )
    keyed = regular_rows.withColumn("name", _surrogate_key())
    return keyed.unionByName(hot_rows.join(F.broadcast(key_lookup), "value")).drop(
        "value"
    )


def _surrogate_key() -> Column:
    """Encode a value's hash bucket and its dense rank within that bucket as one positive long."""
    bucket = F.pmod(F.xxhash64("value"), F.lit(SORT_BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy("value"))
    return rank.cast("long") * SORT_BUCKETS + bucket
