"""Near-duplicate document detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so exact copies add no search cost. The top levels of a tree,
built from a sample, partition the distinct fingerprints into shards. Each fingerprint also probes
the shards whose boundary is within the search radius. Every shard builds its own subtree and runs
an exact search. The sample affects only the balance of the shards, never the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rankflow.llm.blocks import TokenizedTexts, apply_text_udf, expand_ranges
from rankflow.llm.components import contract_to_stars, with_component_ids
from rankflow.llm.corpus import row_key, join_findings
from rankflow.llm.staging import store, store_with_count
from rankflow.llm.vantage_points import NeighbourIndex, VantagePointTree
from rankflow.operators.joins import join_aggregate

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_BATCH_SIZE = 1 << 18
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 2_000_000


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. A null text, or one without words, has the fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 32_768,
) -> DataFrame:
    """Cluster documents, returning (doc_id, fingerprint, component_id, root, row_key) per row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. A cluster's
    ``component_id`` is its minimum doc_id (null if it has none) and ``root`` is its minimum
    fingerprint. Texts without words are linked like any other. Only fingerprints create links;
    duplicate IDs do not.
    """
    fingerprints = store(
        documents.select(row_key(), fingerprint("text", shingle_words).alias("node"))
    )
    nodes, num_nodes = store_with_count(
        fingerprints.groupBy("node").agg(F.min("row_key.doc_id").alias("least_id"))
    )
    edges = _links(nodes.select("node"), num_nodes, max_distance, shard_size)
    return join_aggregate(
        fingerprints, with_component_ids(nodes, edges), "node", "inner"
    ).select(
        "row_key.doc_id",
        F.col("node").alias("fingerprint"),
        "component_id",
        "root",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum doc_id, per `cluster_by_simhash` cluster."""
    members = store(cluster_by_simhash(documents, shingle_words, max_distance))
    has_min_doc_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    duplicate_clusters = (
        members.groupBy("root")
        .agg(
            F.min(F.when(has_min_doc_id, F.col("row_key"))).alias("keeper"),
            F.count("*").alias("size"),
        )
        .where("size > 1")
    )
    # Join back only the keys that need action: rows to drop, and retained rows with exact copies.
    duplicate_keys = (
        join_aggregate(members, duplicate_clusters, "root", "inner")
        .groupBy("row_key", (F.col("row_key") == F.col("keeper")).alias("keep_once"))
        .count()
        .where("NOT keep_once OR count > 1")
    )
    flagged = join_findings(documents, duplicate_keys.drop("count"))
    deduplicated = flagged.where("keep_once").dropDuplicates(["row_key"])
    return flagged.where("keep_once IS NULL").unionByName(deduplicated).select("row.*")


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    words = TokenizedTexts.split(texts)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(shingle_sizes, shingle_counts)] - 1
    hashes = np.empty(len(starts), "<u8")
    data = words.data
    for batch_start in range(0, len(hashes), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        byte_ranges = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = [
            xxh64_intdigest(data[start:end], _SEED) for start, end in byte_ranges
        ]
    # A histogram of byte values per text is eight times less work than counting individual bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _links(nodes: DataFrame, num_nodes: int, reach: int, shard_size: int) -> DataFrame:
    """Build (node, parent) edges with the same components as all pairs within ``reach`` bits."""
    fraction = min(
        _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / max(num_nodes, 1), 1.0
    )
    sample = nodes.sample(fraction, seed=_SEED).toArrow()["node"].to_numpy()
    routing_tree = VantagePointTree(sample, min(_SAMPLE_PER_SHARD, shard_size))
    return (
        nodes.mapInArrow(
            partial(_route_to_shards, routing_tree, reach),
            "shard int, visiting boolean, nodes binary",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(partial(_search_shards, reach), "node long, parent long")
    )


def _route_to_shards(
    top: VantagePointTree, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its primary shard, and as a probe to shards within ``reach``.

    A cross-shard pair needs only one comparison, so probes go only to higher-numbered shards.
    """
    for batch in batches:
        nodes, rows = batch["node"].to_numpy(), []
        primary_shard = np.empty(len(nodes), int)
        for shard, idx in top.route(nodes):
            primary_shard[idx] = shard
            rows.append((shard, False, nodes[idx].tobytes()))
        for shard, candidate_idx in top.route(nodes, reach):
            if len(probe_idx := candidate_idx[primary_shard[candidate_idx] < shard]):
                rows.append((shard, True, nodes[probe_idx].tobytes()))
        shards, is_probe, packed = zip(*rows)
        yield pa.record_batch(
            {"shard": np.int32(shards), "visiting": is_probe, "nodes": packed}
        )


def _search_shards(
    reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one shard at a time, querying it with its own fingerprints and then batched probes."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        index = NeighbourIndex(np.empty(0, np.int64))
        for is_probe, group in groupby(shard_rows, itemgetter("visiting")):
            for queries in _batch_fingerprints(
                group, limit=_BATCH_SIZE if is_probe else np.inf
            ):
                if not is_probe:
                    index = NeighbourIndex(queries)
                if stars := [
                    contract_to_stars(*pairs) for pairs in index.pairs(queries, reach)
                ]:
                    node, parent = contract_to_stars(*map(np.concatenate, zip(*stars)))
                    yield pa.record_batch({"node": node, "parent": parent})


def _batch_fingerprints(rows: Iterable[dict], limit: float) -> Iterator[np.ndarray]:
    """Yield the rows' fingerprints in arrays of about ``limit`` elements."""
    buffer = bytearray()
    for row in rows:
        buffer += row["nodes"]
        if len(buffer) >= 8 * limit:
            yield np.frombuffer(buffer, np.int64)
            buffer = bytearray()
    yield np.frombuffer(buffer, np.int64)
