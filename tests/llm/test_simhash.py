"""Tests for SimHash fingerprints, the anchor search and connected components."""

import random

import numpy as np
import pytest
import xxhash

from hazeline import settings
from hazeline.llm import queries, simhash
from hazeline.llm.anchors import find_spanning_edges, replicate_to_tiles
from hazeline.llm.components import connected_components
from hazeline.session import temporary_conf, create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    lowercase_ascii,
    make_random_text,
    split_words,
)
from tests.support import LOW_THRESHOLD_CONF


def reference_fingerprint(text):
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using brute-force pairwise checks."""
    roots = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += [
                    other
                    for other in nodes
                    if other not in roots and has_edge(node, other)
                ]
    return roots


def test_query_matches_brute_force_comparison(spark, corpus_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in texts
    }
    assert collect_by_id(queries.near_duplicates(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "limits"), [(4, {}), (4, LOW_THRESHOLD_CONF), (1, {}), (7, {})]
)
def test_anchor_search_matches_brute_force_components(spark, distance, limits):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    while len(fingerprints) < 900:
        base = rng.choice(fingerprints if len(fingerprints) < 800 else fingerprints[:1])
        fingerprints.append(
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), distance + rng.choice([0, 0, 1]))
            )
        )
    signed = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    roots = reference_connected_components(
        signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )
    with temporary_conf(spark, limits):
        edges_df = find_spanning_edges(
            create_small_dataframe(spark, zip(signed), "fingerprint long"), distance
        )
        actual = dict(connected_components(edges_df).collect())
    assert actual == {node: root for node, root in roots.items() if node != root}


def make_colliding_fingerprints(size):
    """Generate fingerprints sharing their first block, in pairs that only that block's anchors can match."""
    rng, fingerprints = random.Random(size), []
    for _ in range(size // 2):
        base, flipped_bits = rng.getrandbits(42) << 22, rng.sample(
            range(22, 43), 2
        ) + rng.sample(range(43, 64), 2)
        fingerprints += [base, base ^ sum(1 << bit for bit in flipped_bits)]
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_skewed_anchor_preserves_components_with_constant_replication_factor(spark):
    replication_factors = []
    with temporary_conf(spark, {settings.SLICE_ROWS.key: 50}):
        for fingerprints in (
            make_colliding_fingerprints(4_000),
            make_colliding_fingerprints(500),
        ):
            df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
            tile_sizes_df = replicate_to_tiles(df, 4).groupBy("tile").count()
            total_rows, max_tile_rows = tile_sizes_df.selectExpr(
                "sum(count)", "max(count)"
            ).first()
            replication_factors.append(total_rows / len(fingerprints))
            assert max_tile_rows <= 100
        actual = dict(connected_components(find_spanning_edges(df, 4)).collect())
    roots = reference_connected_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    )
    assert actual == {node: root for node, root in roots.items() if node != root}
    assert replication_factors[0] == pytest.approx(replication_factors[1], rel=0.02)


def test_chain_and_hub_components_resolve_to_smallest_node(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (2_000, 2_000),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "one long, other long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    first, second, third = (make_random_text(seed, 3_000) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (6, first.upper()),
        (9, first + " more"),
        (None, first),
    ]
    rows += [(5, second), (None, third), (None, third + " "), (8, None), (7, " ")]
    deduplicated = simhash.drop_near_duplicates(
        make_corpus(spark, *list(zip(*rows))[::-1])
    ).collect()
    expected = [(first, 5), (second, 5), (third, None), ("", 7)]
    assert sorted((row.text.strip(), row.doc_id) for row in deduplicated) == sorted(
        expected
    )
