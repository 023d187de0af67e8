import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rankflow.llm.simhash import drop_near_duplicates, cluster_by_simhash
from rankflow.llm.vantage_points import NeighbourIndex, hamming_distances
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_documents,
    connected_component_ids,
    prose,
    tokenize,
)
from tests.support.compare import assert_same_rows


def reference_fingerprint(text):
    words = tokenize(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    adjacency = [
        [j for j, b in enumerate(fingerprints) if (a ^ b).bit_count() <= 2]
        for a in fingerprints
    ]
    return list(
        zip(
            ids,
            np.uint64(fingerprints).view(np.int64).tolist(),
            connected_component_ids(ids, adjacency),
        )
    )


def make_near_duplicate_chains():
    """Build chains of near-duplicates in which each text appends one word to the previous one."""
    texts = [prose(chain, 150 + step) for chain in range(6) for step in range(30)]
    texts += [
        "one",
        "ONE",
        "two\twords",
        "Two  words\n",
        prose(9, 20_000),
        *[texts[0]] * 40,
    ]
    return [
        *zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_radius_search_matches_brute_force(reach):
    rng = np.random.default_rng(reach)
    bit_flips = np.bitwise_xor.reduce(np.int64(1) << rng.integers(64, size=(2, 1500)))
    points = np.unique(rng.integers(-(1 << 63), 1 << 63, 50).repeat(30) ^ bit_flips)
    pair_batches = NeighbourIndex(points, leaf_size=8).pairs(points, reach)
    expected_indices = np.argwhere(hamming_distances(points[:, None], points) <= reach)
    assert (
        sorted([a, b] for batch in pair_batches for a, b in zip(*batch))
        == points[expected_indices].tolist()
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 20_000)
    tree = NeighbourIndex(points).tree
    assert sum(
        len(leaf_queries) for _, leaf_queries in tree.route(points, 2)
    ) < 0.1 * tree.leaves * len(points)


@pytest.mark.parametrize("shard_size", [4, 32_768])
def test_clusters_match_brute_force_across_shard_sizes(spark, shard_size):
    rows = make_near_duplicate_chains()
    expected = reference_duplicate_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    clusters_df = cluster_by_simhash(documents(spark, rows), shard_size=shard_size)
    assert_same_rows(
        clusters_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_dedup_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_chains()
    expected = {
        row
        for row, (doc_id, _, min_id) in zip(rows, reference_duplicate_groups(rows))
        if doc_id == min_id
    }
    assert_same_rows(
        collect_documents(drop_near_duplicates(documents(spark, rows))), expected
    )
