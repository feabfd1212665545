"""Near-duplicate detection using SimHash fingerprints and BK-trees.

When split into ``k + m`` bit blocks, fingerprints within Hamming distance ``k`` match on at least
``m`` blocks (Manku et al., 2007). Distinct fingerprints are therefore sharded by each combination
of ``m`` blocks, every shard is indexed by a BK-tree, and a fingerprint probes only its own shards.
No matching pair is missed, and ``m`` grows with the corpus to keep shard sizes bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendscope.llm.bk_tree import BITS, BKTree
from spendscope.llm.components import connected_components
from spendscope.llm.frames import (
    scratch_name,
    stored,
    get_shuffle_partitions,
    with_group_totals,
)
from spendscope.llm.texts import document_id, document_key, document_text, map_texts

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

TREE_SIZE = 2048
# Each node takes 20 bytes, so this limits a broadcast forest to about 5 MB.
MAX_BROADCAST_NODES = 250_000
SHINGLES_PER_BATCH = 2**15


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Texts without words have
    fingerprint 0 and are matched normally. Duplicate rows are all returned. A row with a null id
    can connect other rows but never supplies the component id, so a component of only such rows
    has a null id. Extra columns are ignored, and empty input produces empty output.
    """
    fingerprint = simhash(document_text(), shingle_words).alias("fingerprint")
    fingerprints = stored(documents.select(document_id(), fingerprint), "fingerprints")
    groups = fingerprint_groups(fingerprints, max_distance, tree_size)
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component from :func:`find_near_duplicates`, preserving all columns.

    The row with the minimum id is kept. Ties among duplicate or null ids are broken by row hashes.
    """
    key_col = scratch_name("key")
    rank_col = scratch_name("place")
    fingerprint = simhash(document_text(), shingle_words).alias("fingerprint")
    fingerprints = documents.select(
        document_id(), document_key().alias(key_col), fingerprint
    )
    fingerprints = stored(fingerprints, "fingerprints")
    members = fingerprints.join(
        fingerprint_groups(fingerprints, max_distance), "fingerprint"
    )
    retained_keys = (
        members.groupBy("root").agg(F.min(key_col).alias(key_col)).select(key_col)
    )

    retained_df = documents.withColumn(key_col, document_key()).join(
        retained_keys, key_col, "semi"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(documents["*"]).cast("string"))
    )
    ranked_df = retained_df.withColumn(rank_col, F.row_number().over(dedup_window))
    return ranked_df.filter(F.col(rank_col) == 1).drop(key_col, rank_col)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the word shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [_majority_bits(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return map_texts(compute_fingerprints, text, "long")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def fingerprint_groups(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``(fingerprint, root, component_id)`` for each distinct fingerprint.

    The input has columns ``(doc_id, fingerprint)``. ``root`` is the component's minimum fingerprint
    and ``component_id`` is its minimum document id. The result is materialised so that AQE can
    split a skewed join on a hot fingerprint.
    """
    if not 0 <= max_distance < BITS or tree_size < 1:
        raise ValueError(
            f"max_distance must lie in 0..{BITS - 1} and tree_size must be positive"
        )
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(min_ids, "distinct-fingerprints")
    roots = connected_components(
        _find_edges(nodes.select("fingerprint"), max_distance, tree_size)
    )
    with_root_df = nodes.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    components = with_group_totals(
        with_root_df, "root", "fingerprint", component_id=(F.min, "doc_id")
    )
    return stored(
        components.select("fingerprint", "root", "component_id"), "fingerprint-groups"
    )


def _find_edges(nodes: DataFrame, max_distance: int, tree_size: int) -> DataFrame:
    """Return edges ``(a, b)`` that form the same components as all pairs within ``max_distance``.

    The trees are broadcast if the forest's node count is small enough. A larger forest stays on
    the executors, and each tree is shuffled to the tasks that probe it.
    """
    count = nodes.count()
    masks = shard_masks(count, max_distance, tree_size)
    num_forest_nodes = count * len(masks)
    shards = max(1, math.ceil(2 * num_forest_nodes / tree_size))
    partitions = _partition_shards(nodes, masks, shards, tree_size)
    parents = F.arrow_udf(_build_trees, "array<int>")("members")
    forest = stored(partitions.withColumn("parents", parents), "bk-trees")

    probes = forest.select("shard", "part", "members").toDF(
        "shard", "probing", "probes"
    )
    trees = (
        F.broadcast(forest)
        if num_forest_nodes <= MAX_BROADCAST_NODES
        else forest.hint("merge")
    )
    search_pairs = probes.join(trees, "shard").filter("probing <= part")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                queries, members, parent_indices = (
                    column.values.to_numpy() for column in row
                )
                query_indices, node_indices = BKTree(members, parent_indices).search(
                    queries, max_distance
                )
                yield pa.record_batch(
                    [*_spanning_edges(queries[query_indices], members[node_indices])],
                    ["a", "b"],
                )

    repartitioned_df = search_pairs.repartition(
        get_shuffle_partitions(nodes), "shard", "part", "probing"
    )
    return repartitioned_df.select("probes", "members", "parents").mapInArrow(
        search_trees, "a long, b long"
    )


def shard_masks(count: int, max_distance: int, tree_size: int = TREE_SIZE) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``max_distance`` match on at least one.

    Wider masks reduce chance collisions among ``count`` fingerprints, but more masks are needed.
    The width is chosen to minimise tree searches: at distance 2, three 21-bit masks are used up to
    about four billion fingerprints, and six 32-bit masks up to about five trillion.
    """

    def estimate_searches(n_key_blocks: int) -> float:
        fingerprints_per_key = count / 2 ** (
            BITS * n_key_blocks // (max_distance + n_key_blocks)
        )
        return math.comb(max_distance + n_key_blocks, n_key_blocks) * (
            1 + fingerprints_per_key / tree_size
        )

    n_key_blocks = min(range(1, BITS - max_distance + 1), key=estimate_searches)
    n_blocks = max_distance + n_key_blocks
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    unsigned_masks = np.fromiter(
        map(sum, combinations(block_masks, n_key_blocks)), np.uint64
    )
    return unsigned_masks.view(np.int64).tolist()


def _partition_shards(
    nodes: DataFrame, masks: list[int], shards: int, tree_size: int
) -> DataFrame:
    """Return ``(shard, part, members)``, splitting large shards into parts of about ``tree_size``."""
    shard_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    shard_ids = F.array_distinct(
        F.array(*(F.pmod(key, F.lit(shards)) for key in shard_keys))
    )
    sharded_df = nodes.withColumn("shard", F.explode(shard_ids))
    shard_sizes = stored(sharded_df.groupBy("shard").count(), "shard-sizes")
    partition_id = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tree_size))
    # Repartitioning explicitly for the aggregation lets AQE split skewed shards in the preceding join.
    partitioned_df = sharded_df.join(shard_sizes, "shard").select(
        "shard", partition_id.alias("part"), "fingerprint"
    )
    return (
        partitioned_df.repartition("shard", "part")
        .groupBy("shard", "part")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )


def _build_trees(members: pa.Array) -> pa.Array:
    trees = (BKTree.build(partition.values.to_numpy()) for partition in members)
    return pa.array([tree.parents for tree in trees], pa.list_(pa.int32()))


def _spanning_edges(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one search's matches to one edge from each fingerprint to its component's minimum."""
    is_distinct = first != second
    fingerprints, endpoints = np.unique(
        np.stack([first[is_distinct], second[is_distinct]]), return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    roots = np.arange(len(fingerprints))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(fingerprints))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]
