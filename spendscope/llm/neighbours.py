"""Approximate nearest neighbour search by cosine similarity, with one vantage-point tree per shard.

Vector tables have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if
its vector is null, zero or has a null or non-finite component. Rows with the same id and length are
deduplicated, keeping the lexicographically greatest vector. Vectors of different lengths are never
compared. Extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendscope.execution import broadcast_if_small
from spendscope.llm.frames import stored, get_shuffle_partitions
from spendscope.llm.texts import to_lists, to_matrix
from spendscope.llm.vantage_tree import VantageTree

PRUNING_FACTOR = 2.0
# Number of vector components per index shard or query block: 0.5 to 32 MB of doubles.
# Within this range, partition size and count both grow with the square root of the data size:
# larger partitions mean less replication in the shuffle, and more partitions mean more parallelism.
MIN_SHARD_VALUES = 2**16
SHARD_VALUES = 2**22
QUERIES_PER_BATCH = 4096

INDEX_SCHEMA = (
    "length int, shards int, shard int, "
    "ids array<long>, vectors array<double>, vantages array<long>, radii array<double>"
)
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(vectors: DataFrame, shard_values: int = SHARD_VALUES) -> DataFrame:
    """Build an index with one row per shard's tree. It can be saved and searched repeatedly.

    Vectors are hash-partitioned by id, so duplicates and dense clusters are spread evenly.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_deduplicate_vectors(shard))
        arrays = {
            name: to_lists(values.reshape(1, -1))
            for name, values in tree._asdict().items()
        }
        metadata = {
            "length": shard["length"],
            "shards": shard["parts"],
            "shard": shard["part"],
        }
        return pa.table(
            {name: column[:1] for name, column in metadata.items()} | arrays
        )

    shards = _partition_vectors(vectors, shard_values).groupBy("length", "part")
    return shards.applyInArrow(build_shard_tree, INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = PRUNING_FACTOR,
    block_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest vectors found per query.

    The score is the exact cosine similarity in double precision, with ties broken by the smaller id.
    The vector with the query's own id is excluded. With ``factor`` 1 the search is exact. A larger
    value prunes more of each tree, and a result is at most ``factor`` times as far as the true one.

    Every query block is paired with every shard, so neither side is broadcast or must fit in a task.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    query_blocks = _partition_vectors(queries, block_values).withColumnRenamed(
        "part", "block"
    )
    shard_counts = broadcast_if_small(index.select("length", "shards").distinct())
    block_counts = broadcast_if_small(query_blocks.select("length", "parts").distinct())
    trees = index.join(block_counts, "length").select(
        "length", "shard", _explode_range("parts").alias("block"), *VantageTree._fields
    )
    probes = query_blocks.join(shard_counts, "length").select(
        "length",
        _explode_range("shards").alias("shard"),
        "block",
        "vec_id",
        "embedding",
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return RESULT_SCHEMA.empty_table()
        query_ids, query_vectors = _deduplicate_vectors(block)
        tree = VantageTree(
            *(shard[name][0].values.to_numpy() for name in VantageTree._fields)
        )
        tree = tree._replace(vectors=tree.vectors.reshape(len(tree.ids), -1))
        split_points = range(QUERIES_PER_BATCH, len(query_ids), QUERIES_PER_BATCH)
        results = []
        for ids, vectors in zip(
            np.split(query_ids, split_points), np.split(query_vectors, split_points)
        ):
            nearest = tree.search(ids, vectors, k, factor)
            is_match = np.isfinite(nearest.scores)
            columns = [
                ids[is_match.nonzero()[0]],
                nearest.ids[is_match],
                nearest.scores[is_match],
            ]
            results.append(pa.table(columns, schema=RESULT_SCHEMA))
        return pa.concat_tables(results)

    group_keys = ["length", "shard", "block"]
    # Each group is CPU-heavy for its size, so repartition explicitly to prevent AQE coalescing.
    left, right = (
        df.repartition(get_shuffle_partitions(index), *group_keys).groupBy(*group_keys)
        for df in (trees, probes)
    )
    candidates = left.cogroup(right).applyInArrow(
        search_shard, from_arrow_schema(RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = PRUNING_FACTOR,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Index all vectors and search them; see :func:`search_index`."""
    index = stored(build_index(vectors, shard_values), "vantage-trees")
    return search_index(index, queries, k, factor, shard_values)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of an exact search's ``(query_id, vec_id)`` pairs found in ``results``."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.select(*join_keys).join(
        results.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    hit_count, total_count = hits.agg(F.count("hit"), F.count("*")).first()
    return hit_count / total_count if total_count else 1.0


def _partition_vectors(vectors: DataFrame, partition_values: int) -> DataFrame:
    """Drop invalid rows and hash those of each ``length`` into ``parts`` bounded-size partitions."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = typed_df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    with_length_df = valid_df.withColumn("length", F.size("embedding"))
    total_values = F.sum("length")
    target_partitions = F.ceil(
        F.greatest(
            total_values / partition_values, F.sqrt(total_values / MIN_SHARD_VALUES)
        )
    )
    num_partitions = F.least(target_partitions, F.count("*")).cast("int")
    partition_counts = broadcast_if_small(
        with_length_df.groupBy("length").agg(num_partitions.alias("parts"))
    )
    partition_id = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    return with_length_df.join(partition_counts, "length").withColumn(
        "part", partition_id
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids in ascending order with one vector each, independent of input row order."""
    ids = table["vec_id"].to_numpy()
    vectors = to_matrix(table["embedding"].combine_chunks(), table["length"][0].as_py())
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[np.append(ids[order][1:] != ids[order][:-1], True)]
    return ids[order], vectors[order]
