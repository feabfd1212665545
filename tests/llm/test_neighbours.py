import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm import queries
from spendscope.llm.neighbours import PRUNING_FACTOR, nearest_neighbours, recall
from spendscope.llm.vantage_tree import VantageTree
from tests.builders import make_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import read_table_rows, with_conflicting_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_embeddings_df(spark, input_rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in input_rows], SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    def cosine_similarity(a, b):
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)

    neighbours = []
    for query_id in query_ids:
        scores = {
            vec_id: cosine_similarity(vectors[query_id], vectors[vec_id])
            for vec_id in vectors
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return neighbours


def test_sample_recall_meets_threshold(spark, large_dir):
    embedding_rows = read_table_rows(large_dir, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: np.array(vector) for vec_id, vector in embedding_rows}
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    result_df = queries.nearest_embeddings(spark, large_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(result_df, make_df(spark, result_df.schema.toDDL(), ground_truth)) >= 0.9
    )


def test_pruning_factor_one_is_exact_across_shards_blocks_and_ties(spread_spark):
    points = np.random.default_rng(1).normal(size=(900, 3))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    input_df = create_embeddings_df(spread_spark, vectors.items())
    result_df = nearest_neighbours(
        input_df, input_df.filter("vec_id % 4 = 0"), 3, factor=1, shard_values=600
    )
    assert_same_rows(rows(result_df), brute_force_knn(vectors, range(0, 900, 4), 3))


@pytest.mark.parametrize("dimensions", [3, 8, 16])
def test_larger_pruning_factor_trades_recall_for_fewer_comparisons(dimensions):
    points = np.random.default_rng(2).normal(size=(8000, dimensions))
    ids = np.arange(len(points))
    tree = VantageTree.build(ids, points)
    exact, approximate = (
        tree.search(ids[:200], points[:200], 5, factor)
        for factor in (1, PRUNING_FACTOR)
    )
    assert approximate.comparisons < exact.comparisons < 200 * len(points)
    assert (exact.ids[:, :, None] == approximate.ids[:, None, :]).any(
        axis=2
    ).mean() >= 0.9
    assert (1 - approximate.scores <= PRUNING_FACTOR**2 * (1 - exact.scores)).all()


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    input_df = create_embeddings_df(
        spark,
        [
            *enumerate(invalid_embeddings, 10),
            (None, [1.0, 0.0]),
            (1, [1e300, 0.0]),
            (2, [3e-300, 4e-300]),
            (2, [3e-300, 4e-300]),
            (3, [-1.0, -1.0]),
            (3, [-1.0, 0.0]),
            (4, [1.0, 0.0, 0.0]),
        ],
    )
    assert_same_rows(
        rows(nearest_neighbours(input_df, input_df, 5)),
        [
            (1, 1, 2, 0.6),
            (1, 2, 3, -1.0),
            (2, 1, 1, 0.6),
            (2, 2, 3, -0.6),
            (3, 1, 2, -0.6),
            (3, 2, 1, -1.0),
        ],
    )


def test_handles_empty_input(spark):
    empty_df = create_embeddings_df(spark, [])
    assert nearest_neighbours(empty_df, empty_df, 5).collect() == []
