import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spendscope.llm import queries, simhash
from spendscope.llm.bk_tree import BKTree, hamming_distance
from spendscope.llm.components import connected_components
from spendscope.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    find_near_duplicates,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_by_key, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    to_lowercase_bytes,
    create_edge_case_documents_df,
    read_table_rows,
)


def fingerprint(text: str | None) -> int:
    words = to_lowercase_bytes(text).split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def compute_component_ids(fingerprints: list[tuple], max_distance: int = 2) -> dict:
    """Map each fingerprint to the minimum doc ID in its component, using brute-force BFS."""
    unvisited, component_ids = {value for _, value in fingerprints}, {}
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            neighbors = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return component_ids


def generate_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate fingerprints, most a few bit flips from an earlier one, often within one block."""
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits = rng.sample(range(rng.choice([20, 64])), rng.choice([0, 1, 2, 3, 4, 20]))
        fingerprints.append(
            rng.choice(fingerprints[-20:]) ^ sum(1 << bit for bit in bits)
        )
    return fingerprints


def test_simhash_groups_match_brute_force_on_sample(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    component_ids = compute_component_ids(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]
    assert_same_rows(rows(queries.simhash_groups(spark, sample_dir)), expected)


@pytest.mark.parametrize("radius", [0, 2, 5, 63])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.unique(
        [to_signed_int64(value) for value in generate_near_duplicate_fingerprints(600)]
    )
    query_indices, node_indices = BKTree.build(values[::2]).search(values, radius)
    expected = np.argwhere(hamming_distance(values[:, None], values[::2]) <= radius)
    assert sorted(zip(query_indices, node_indices)) == list(map(tuple, expected))


@pytest.mark.parametrize(
    "broadcast_nodes, max_distance", [(simhash.MAX_BROADCAST_NODES, 2), (0, 3)]
)
def test_components_span_shards_and_partitions(
    spread_spark, monkeypatch, broadcast_nodes, max_distance
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    fingerprints = list(
        zip(
            random.Random(1).sample(range(500), 500),
            generate_near_duplicate_fingerprints(500),
        )
    )
    signed_fingerprints = [
        (doc_id, to_signed_int64(value)) for doc_id, value in fingerprints
    ]
    input_df = make_df(
        spread_spark, "doc_id long, fingerprint long", signed_fingerprints
    )
    groups_df = fingerprint_groups(input_df, max_distance, tree_size=16)
    expected = {
        to_signed_int64(value): n
        for value, n in compute_component_ids(fingerprints, max_distance).items()
    }
    assert collect_by_key(groups_df, "fingerprint", "component_id") == expected


@pytest.mark.parametrize("max_distance", [0, 2, 3])
@pytest.mark.parametrize("count", [0, 10**6, 10**11, 10**13])
def test_shard_masks_cover_all_near_duplicates_and_bound_shard_size(
    count, max_distance
):
    masks = [mask % 2**64 for mask in simhash.shard_masks(count, max_distance)]
    for flipped_bits in map(
        sum, combinations([1 << bit for bit in range(64)], max_distance)
    ):
        assert any(not mask & flipped_bits for mask in masks)
    assert count / 2 ** min(map(int.bit_count, masks)) < 4 * simhash.TREE_SIZE


def test_large_corpus_masks_produce_same_groups(spark, monkeypatch):
    large_corpus_masks = simhash.shard_masks(10**11, 2)
    monkeypatch.setattr(simhash, "shard_masks", lambda *_: large_corpus_masks)
    fingerprints = list(enumerate(generate_near_duplicate_fingerprints(200)))
    input_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(n, to_signed_int64(value)) for n, value in fingerprints],
    )
    expected = {
        to_signed_int64(value): n
        for value, n in compute_component_ids(fingerprints).items()
    }
    groups_df = fingerprint_groups(input_df, tree_size=16)
    assert collect_by_key(groups_df, "fingerprint", "component_id") == expected


def test_path_and_star_components_use_minimum_node_as_root(spark):
    path = [(n + 1, n) for n in range(20)]
    star = [(n, 500) for n in range(100, 400)]
    edges_df = make_df(spark, "a long, b long", [*path, *star, *star, (900, 900)])
    expected = dict.fromkeys(range(1, 21), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert collect_by_key(connected_components(edges_df), "node", "root") == expected


def test_deduplication_handles_edge_case_rows(spark):
    near_duplicate = (8, LONG_TEXT + " and a little more")
    fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text, *_ in [*EDGE_CASE_ROWS, near_duplicate]
    ]
    component_ids = compute_component_ids(fingerprints)
    input_df = create_edge_case_documents_df(spark, [near_duplicate])
    expected = [
        (doc_id, to_signed_int64(value), component_ids[value])
        for doc_id, value in fingerprints
    ]
    assert_same_rows(rows(find_near_duplicates(input_df)), expected)

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_same_rows(
        rows(deduplicated_df, "doc_id"), zip([1, 4, 6, 6, None, -7, 2**62, 8, 10])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
