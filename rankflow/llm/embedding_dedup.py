"""Find near-duplicate embeddings within each label using binary codes and exact verification.

Identical vectors are deduplicated first, and each distinct vector is stored with a binary code and
a correction factor. Vectors are then compared in size-bounded tiles, using the codes to estimate
cosine similarity. The exact similarity decides only for candidate pairs whose confidence bound
reaches the threshold. Each tile emits a neighbor count and at most one edge per vector rather than
every matching pair.

When a label is large enough to benefit, its vectors are first bucketed by random-projection
locality-sensitive hashing (LSH) with multiple hash tables, keeping the cost well below quadratic.
The ``deal`` column identifies the hash table and ``cell`` the bucket within it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm import binary_codes
from rankflow.llm.components import contract_to_stars, with_component_ids
from rankflow.llm.staging import store_and_broadcast_if_small, store
from rankflow.operators.joins import join_aggregate

_MAX_CELL_BITS = 30
_ROUNDING_TOLERANCE = 1e-3  # the estimates are computed in single precision
_CELL_KEY = ["space", "deal", "cell"]


@dataclass(frozen=True)
class CosineSearchSettings:
    """Similarity threshold and recall settings for the near-duplicate search."""

    threshold: float = 0.93
    standard_errors: float = (
        5.0  # margin below the threshold within which estimates are verified
    )
    miss_chance: float = (
        1e-4  # LSH false negative rate at the threshold, for any input size
    )
    block_size: int = 2048  # approximate vectors per block; a tile holds two blocks
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    def deals(self, hash_bits: int) -> int:
        """Return the number of hash tables needed to meet ``miss_chance`` at this hash width."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** hash_bits
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))
            if hash_bits
            else 1
        )

    def cell_bits(self, num_vectors: Column) -> Column:
        """Return the hash width, in bits, that minimizes the number of tiles per vector."""
        tile_counts = [
            F.struct(
                self.deals(bits) * F.ceil(num_vectors / (self.block_size << bits)),
                F.lit(bits),
            )
            for bits in range(_MAX_CELL_BITS + 1)
        ]
        return F.least(*tile_counts)["col2"]


def cluster_embeddings(
    embeddings: DataFrame, settings: CosineSearchSettings = CosineSearchSettings()
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows, returning vec_id, n_links, component_id and kept.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity reaches the threshold. ``component_id`` is the minimum vec_id in the connected
    component, and ``kept`` marks the row with that ID. A row has no links if its label or vector is
    null, or if the vector is empty, all zeros, or contains a null or non-finite value. Duplicate
    rows link to each other. IDs do not affect linking, and a component with only null IDs has a
    null component_id. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    )
    hashed = embeddings.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )
    duplicate_groups = store(
        hashed.where("digest IS NOT NULL")
        .groupBy(
            "digest", F.struct("label", F.size("embedding")).alias("space"), "embedding"
        )
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    tile_results = store(
        _find_links_by_tile(_encode_embeddings(duplicate_groups, settings), settings)
    )
    neighbor_counts = tile_results.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    results = (
        with_component_ids(duplicate_groups, tile_results.where("parent < node"))
        .join(neighbor_counts, "node", "left")
        .selectExpr(
            "digest", "component_id", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_aggregate(hashed, results, "digest").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _encode_embeddings(
    duplicate_groups: DataFrame, settings: CosineSearchSettings
) -> DataFrame:
    """Store each distinct vector with its binary code, correction factor and LSH buckets."""
    hash_widths = duplicate_groups.groupBy("space").agg(
        settings.cell_bits(F.count("*")).alias("cell_bits")
    )
    vectors = duplicate_groups.join(
        store_and_broadcast_if_small(hash_widths), "space"
    ).drop("digest", "least_id")
    schema = f"{vectors.schema.toDDL()}, code binary, factor double, cells array<long>"
    return store(vectors.mapInArrow(_TileProcessor(settings).encode, schema))


def _find_links_by_tile(
    encoded: DataFrame, settings: CosineSearchSettings
) -> DataFrame:
    """Return (node, partners, parent) rows per tile, splitting oversized buckets across tiles."""
    processor = _TileProcessor(settings)
    bucketed = encoded.select("*", F.posexplode("cells").alias("deal", "cell"))
    num_blocks = F.ceil(F.count("*") / settings.block_size).alias("blocks")
    large_buckets = store_and_broadcast_if_small(
        bucketed.groupBy(*_CELL_KEY).agg(num_blocks).where("blocks > 1")
    )
    return (
        bucketed.join(large_buckets, _CELL_KEY, "left")
        .fillna(1, subset="blocks")
        .withColumn("cells", F.slice("cells", 1, F.col("deal")))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy(*_CELL_KEY, "low", "high")
        .applyInArrow(
            lambda tile: processor.compare(tile),
            "node long, partners long, parent long",
        )
    )


@dataclass
class _TileProcessor:
    """Executor-side encoding and comparison. The seed gives all tasks the same random matrices."""

    search: CosineSearchSettings
    rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [pc.list_value_length(batch["embedding"]), batch["cell_bits"]]
            )
            for shape in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == shape).all(axis=1))
                unit_vectors = _to_unit_vectors(sub_batch["embedding"])
                codes, factors = binary_codes.encode(self._rotate(unit_vectors))
                new_cols = [
                    list(map(bytes, codes)),
                    factors,
                    self._cells(unit_vectors, int(shape[1])).tolist(),
                ]
                names = [*sub_batch.column_names, "code", "factor", "cells"]
                yield pa.record_batch(
                    [*sub_batch.columns, *map(pa.array, new_cols)], names
                )

    def compare(self, tile: pa.Table) -> pa.Table:
        left, right = self._links(tile)
        nodes = tile["node"].to_numpy()
        group_sizes = tile["copies"].to_numpy()
        neighbor_counts = np.bincount(
            np.r_[left, right], group_sizes[np.r_[right, left]], len(nodes)
        )
        node_order = np.argsort(nodes)
        parents = nodes.copy()
        children, roots = contract_to_stars(nodes[left], nodes[right])
        parents[node_order[np.searchsorted(nodes, children, sorter=node_order)]] = roots
        result = pa.table(
            {
                "node": nodes,
                "partners": neighbor_counts.astype(np.int64),
                "parent": parents,
            }
        )
        return result.filter(neighbor_counts > 0)

    def _links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of linked pairs across a tile's two blocks, or within its only block."""
        low, high, table_idx = (
            tile[name][0].as_py() for name in ("low", "high", "deal")
        )
        unit_vectors = _to_unit_vectors(tile["embedding"])
        block_ids = tile["block"].to_numpy()
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        is_candidate = self._likely(
            tile.select(["code", "factor"]).take(left), unit_vectors[right]
        )
        if low == high:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        cols = np.flatnonzero(is_candidate.any(axis=0))
        left = left[rows]
        right = right[cols]
        is_candidate = is_candidate[np.ix_(rows, cols)]
        # Count each pair only in the first hash table where it collides.
        for prior_buckets in (
            np.asarray(pc.list_flatten(tile["cells"])).reshape(len(tile), table_idx).T
        ):
            is_candidate &= prior_buckets[left, None] != prior_buckets[right]
        rows, cols = np.nonzero(
            is_candidate
            & (unit_vectors[left] @ unit_vectors[right].T >= self.search.threshold)
        )
        return left[rows], right[cols]

    def _likely(self, encoded: pa.Table, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs whose upper confidence bound reaches the threshold."""
        rotated = self._rotate(unit_vectors)
        factors = encoded["factor"].to_numpy()
        bits = rotated.shape[1]
        threshold = self.search.threshold
        codes = np.frombuffer(b"".join(encoded["code"].to_pylist()), np.uint8).reshape(
            -1, bits // 8
        )
        errors = binary_codes.standard_errors(factors, bits, threshold)
        margin = self.search.standard_errors * errors
        cutoffs = (threshold - margin - _ROUNDING_TOLERANCE).astype(np.float32)
        return (
            binary_codes.estimate_cosines(codes, factors, rotated) >= cutoffs[:, None]
        )

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        dimensions = unit_vectors.shape[1]
        if dimensions not in self.rotations:
            self.rotations[dimensions] = binary_codes.random_rotation(
                dimensions, self.search.seed
            )
        return unit_vectors @ self.rotations[dimensions]

    def _cells(self, unit_vectors: np.ndarray, hash_bits: int) -> np.ndarray:
        """Return the LSH bucket of each vector (row) in each hash table (column)."""
        num_tables = self.search.deals(hash_bits)
        rng = np.random.default_rng([self.search.seed, 1])
        signs = (
            unit_vectors
            @ rng.standard_normal((unit_vectors.shape[1], num_tables * hash_bits))
            > 0
        )
        return signs.reshape(len(unit_vectors), num_tables, hash_bits) @ (
            1 << np.arange(hash_bits)
        )


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(embeddings), np.float64)
    return binary_codes.normalise(values.reshape(len(embeddings), -1))
