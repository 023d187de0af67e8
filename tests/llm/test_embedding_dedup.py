import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankflow.llm import binary_codes
from rankflow.llm.embedding_dedup import CosineSearchSettings, cluster_embeddings
from tests.llm.corpora import connected_component_ids
from tests.support.compare import assert_same_rows


class AlwaysPartitioned(CosineSearchSettings):
    """Search settings that partition every label into cells, regardless of its size."""

    def cell_bits(self, n_vectors):
        return F.lit(3) + 0 * n_vectors


def make_vector_at_cosine(vector, cosine, rng):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_embedding_rows():
    """Build chains that straddle the cosine threshold, a dense cluster, duplicates and edge cases."""
    rng, rows = np.random.default_rng(1), []
    for chain, current in enumerate(
        binary_codes.normalise(rng.standard_normal((40, 48)))
    ):
        for cosine in (0.9301, 0.9301, 0.9299, 0.95, 0.5):
            rows.append(((current * rng.uniform(0.1, 9)).tolist(), chain % 2))
            current = make_vector_at_cosine(current, cosine, rng)
    rows += [
        (make_vector_at_cosine(current, 0.999, rng).tolist(), 0) for _ in range(120)
    ]
    duplicate = rows[0][0]
    rows += [
        (duplicate, 0),
        (duplicate, 0),
        (duplicate, 7),
        (duplicate, None),
        (duplicate, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows += [(vector, 0) for vector in invalid_vectors * 2]
    rows += [
        ([1e300, 1e300], 0),
        ([1e-300, 1e-300], 0),
        ([1.0], 0),
        ([2.0], 0),
        ([-1.0], 0),
    ]
    ids = rng.permutation(len(rows)).tolist()
    return [(vec_id, *row) for vec_id, row in zip(ids, rows)] + [(ids[3], *rows[3])]


def reference_duplicate_groups(rows):
    def normalise(vector):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            return np.divide(vector, math.hypot(*vector))
        return None

    ids = [row[0] for row in rows]
    unit_vectors = [normalise(row[1]) for row in rows]
    blocking_keys = [
        (label, len(u)) if u is not None else (None,)
        for (*_, label), u in zip(rows, unit_vectors)
    ]
    adjacency = [
        (
            [
                j
                for j in range(len(rows))
                if j != i
                and blocking_keys[j] == key
                and unit_vectors[i] @ unit_vectors[j] >= 0.93
            ]
            if None not in key
            else []
        )
        for i, key in enumerate(blocking_keys)
    ]
    component_ids = connected_component_ids(ids, adjacency)
    return [
        (vec_id, len(edges), min_id, vec_id == min_id)
        for vec_id, edges, min_id in zip(ids, adjacency, component_ids)
    ]


@pytest.mark.parametrize(
    "search",
    [
        CosineSearchSettings(),
        CosineSearchSettings(block_size=50),
        AlwaysPartitioned(block_size=70),
    ],
    ids=repr,
)
def test_neighbour_counts_and_clusters_match_brute_force(spark, search):
    rows = make_embedding_rows()
    ids, embeddings, labels = zip(*rows)
    table = pa.table(
        {"vec_id": ids, "embedding": embeddings, "label": labels, "digest": ids}
    )
    assert_same_rows(
        cluster_embeddings(spark.createDataFrame(table), search),
        reference_duplicate_groups(rows),
    )


def test_cosine_estimates_are_unbiased_and_match_standard_errors():
    rng = np.random.default_rng(0)
    vector = np.eye(20)[0]
    pair = np.array([vector, make_vector_at_cosine(vector, 0.8, rng)])
    estimates = []
    errors = []
    for seed in range(400):
        rotated = pair @ binary_codes.random_rotation(20, seed)
        codes, factors = binary_codes.encode(rotated[:1])
        estimates.append(
            binary_codes.estimate_cosines(codes, factors, rotated[1:]).item()
        )
        errors.append(binary_codes.standard_errors(factors, 64, 0.8).item())
    assert np.mean(estimates) == pytest.approx(0.8, abs=3 * np.mean(errors) / 20)
    assert np.std(estimates) == pytest.approx(np.mean(errors), rel=0.1)


def test_tiles_per_vector_grow_sublinearly_with_label_size(spark):
    search = CosineSearchSettings()
    sizes = [10**3, 10**6, 10**9]
    cell_bits = (
        spark.range(1)
        .select(*(search.cell_bits(F.lit(size)) for size in sizes))
        .first()
    )
    tiles = [
        search.deals(b) * math.ceil(n / (search.block_size << b))
        for n, b in zip(sizes, cell_bits)
    ]
    assert tiles[0] == 1 and tiles[1] < 30 and tiles[2] < 120
