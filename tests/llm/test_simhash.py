"""Tests for SimHash fingerprints, grid-based neighbour search and connected components against an all-pairs reference."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from stayput.llm import queries
from stayput.llm.components import component_roots
from stayput.llm.simhash import (
    SimHashRule,
    grid_masks,
    near_duplicate_groups,
    build_spanning_edges,
    assign_tiles,
)
from stayput.session import session_conf, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)
from tests.support import (
    NO_BROADCAST,
    get_dirty_data_dir,
    read_table,
    collect_sorted_tuples,
)


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(ids, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    roots = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    min_id_by_root = {}
    for doc_id, fingerprint in zip(ids, fingerprints):
        if doc_id is not None:
            min_id_by_root[roots[fingerprint]] = min(
                doc_id, min_id_by_root.get(roots[fingerprint], doc_id)
            )
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]


@pytest.mark.parametrize("n_points", [0, 10**6, 10**11])
def test_any_three_axes_are_excluded_by_at_least_one_grid_mask(n_points):
    masks = grid_masks(n_points, 3)
    for axes in combinations(range(32), 3):
        changed_bits = sum(0b11 << 2 * axis for axis in axes)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize("distance, stripe_points", [(3, 512), (3, 7), (1, 7), (5, 40)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, stripe_points
):
    rng = Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(fingerprint)
    # Skew the data into a few cells, including fingerprints that have equal bit counts but are not near-duplicates.
    fingerprints |= {rng.getrandbits(14) << 50 for _ in range(150)}
    nodes = list(map(signed, fingerprints))
    with session_conf(
        spark, {**NO_BROADCAST, "spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        nodes_df = create_small_df(spark, [(node,) for node in nodes], "node long")
        edges = collect_sorted_tuples(
            build_spanning_edges(
                nodes_df,
                SimHashRule(max_distance=distance, stripe_points=stripe_points),
            )
        )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes, distance)
    )


def test_avoids_all_pairs_comparison_of_distant_fingerprints_with_equal_bit_counts(
    spark,
):
    rng = Random(0)
    rule = SimHashRule(stripe_points=16)
    fingerprints = [
        sum(rng.choice((0b01, 0b10)) << 2 * axis for axis in range(32))
        for _ in range(800)
    ]
    near_duplicates = [
        fingerprint ^ 0b11 << 2 * rng.randrange(32) ^ 1 << rng.randrange(64)
        for fingerprint in fingerprints[:100]
    ]
    nodes = list(map(signed, {*fingerprints, *near_duplicates}))
    nodes_df = create_small_df(spark, [(node,) for node in nodes], "node long")
    assert assign_tiles(nodes_df, rule).count() == len(nodes) * len(
        grid_masks(len(nodes), rule.max_distance)
    )
    assert find_connected_components(
        nodes, collect_sorted_tuples(build_spanning_edges(nodes_df, rule))
    ) == find_connected_components(nodes, find_near_duplicate_pairs(nodes))


def test_component_roots_of_path_and_star_graphs(spark):
    shuffled_nodes = Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        *((leaf, 999) for leaf in range(200, 600)),
    ]
    roots_df = component_roots(
        create_small_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    long_text = generate_text(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\n\nWORDS",
        "a b a b a b",
        long_text,
        f"{long_text} more",
        "without an id",
        "x",
        "x",
    ]
    ids = [*range(len(texts) - 3), None, None, 4]
    expected = [
        (doc_id, signed(fingerprint), min_doc_id)
        for doc_id, fingerprint, min_doc_id in brute_force_groups(ids, texts)
    ]
    assert sorted(
        collect_sorted_tuples(near_duplicate_groups(documents(spark, texts, ids))),
        key=str,
    ) == sorted(expected, key=str)


def test_near_duplicates_query_matches_brute_force(spark):
    docs = read_table(get_dirty_data_dir(), "documents")
    groups = brute_force_groups(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in groups
    )
    assert (
        collect_sorted_tuples(queries.near_duplicates(spark, get_dirty_data_dir()))
        == expected
    )
