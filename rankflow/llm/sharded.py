"""Sharded sums and lookups by integer key, for workloads with one key per corpus token.

A Spark row per token would cost many times more than the token itself. Keys are therefore
deduplicated within each block, then shuffled and written to Parquet in compressed batches: one row
per block and shard. A hot key is sent to its shard once per block, however often it occurs.

With very many shards, those batches would shrink to single keys, so each block's fan-out is capped
at a few hundred destinations. Above that limit the destinations are relays, each of which merges
the keys of many blocks for a range of shards and forwards them in the same way. A ``place`` is the
ID of a destination, either a relay or a shard.

Keys are int64 matrices and values are float64 matrices, both with one column per entry. A
DataFrame of parts has the columns ``part``, a unique ID, and ``data``; every part fits in a single
task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PARTS_SCHEMA = "part long, data binary"
_SHARDS_SCHEMA = f"{PARTS_SCHEMA}, keys long"
_MESSAGES_SCHEMA = "part long, place long, data binary"
_FAN_OUT = 256
_MAX_BUFFERED_ENTRIES = 1 << 21


@dataclass(frozen=True)
class ShardedTable:
    """A key-value table hash-partitioned into shards. Each shard is a part of (keys, values)."""

    parts: DataFrame
    shards: int
    values_per_key: int


@dataclass(frozen=True)
class _ShuffleHop:
    """One shuffle stage. Each range of ``span`` shards has ``lanes`` destinations for its keys.

    In the final hop both are 1, and the destinations are the shards themselves.
    """

    shards: int
    span: int = 1
    lanes: int = 1

    def deal(self, keys: np.ndarray, part: int) -> dict[int, np.ndarray]:
        """Hash-partition a part's keys, returning ascending column indices per destination."""
        lane = int(_hash_keys(np.array([[part]]))[0]) % self.lanes
        shard_ids = _hash_keys(keys) % np.uint64(self.shards)
        range_ids = (shard_ids // np.uint64(self.span)).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(range_ids, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(range_ids[order])) + 1)
        return {
            int(range_ids[idx[0]]) * self.lanes + lane: idx
            for idx in groups
            if len(idx)
        }


def pack_matrices(*matrices: np.ndarray) -> bytes:
    """Serialize and compress int64 or float64 matrices.

    Bytes of equal significance are grouped into byte planes, and all-zero planes are omitted.
    """
    header, planes = [len(matrices)], []
    for matrix in matrices:
        values = matrix.ravel().view(np.int64)
        used_bits = np.bitwise_or.reduce(values)
        header += [matrix.dtype.kind == "f", *matrix.shape, used_bits]
        planes += [
            values.view(np.uint8)[byte::8]
            for byte in _nonzero_byte_positions(used_bits)
        ]
    return zstandard.compress(
        np.concatenate([np.int64(header).view(np.uint8), *planes]), 1
    )


def unpack(data: bytes) -> list[np.ndarray]:
    """Decompress and deserialize the matrices written by `pack_matrices`."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    offset = 8 + 32 * int(raw[:8].view(np.int64)[0])
    matrices = []
    for is_float, num_rows, num_cols, used_bits in (
        raw[8:offset].view(np.int64).reshape(-1, 4)
    ):
        values = np.zeros(num_rows * num_cols, np.float64 if is_float else np.int64)
        for byte in _nonzero_byte_positions(used_bits):
            values.view(np.uint8)[byte::8] = raw[offset : offset + len(values)]
            offset += len(values)
        matrices.append(values.reshape(num_rows, num_cols))
    return matrices


def sum_entries(
    entries: Sequence[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, values) pairs into sorted distinct keys and their summed values."""
    keys, values = map(np.hstack, zip(*entries))
    keys, codes = _factorize_keys(keys)
    return keys, np.array(
        [np.bincount(codes, row, keys.shape[1]) for row in values], float
    )


def sum_by_key(
    parts: DataFrame,
    extract_entries: Callable[[bytes], Sequence[np.ndarray]],
    num_shards: int,
    finalize: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Sum by key the (keys, values) that ``extract_entries`` returns for each part.

    Returns one row per shard, with its key count in ``keys``. The optional ``finalize`` converts a
    shard's sums into the values to store.
    """
    *relay_hops, final_hop = _plan_shuffle_hops(parts, num_shards)
    for hop in relay_hops:
        parts = _sum_via_hop(hop, parts, extract_entries, _identity)
        extract_entries = unpack
    return _sum_via_hop(final_hop, parts, extract_entries, finalize or _identity)


def look_up(
    parts: DataFrame,
    tables: Sequence[ShardedTable],
    extract_keys: Callable[[bytes], Sequence[np.ndarray]],
    finalize: Callable[[int, bytes, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Look up each part's keys in each table and build the part's output with ``finalize``.

    ``extract_keys`` returns one key matrix per table. ``finalize`` receives the part's ID, its data
    and each table's values in the order of the requested keys. Missing keys have the value 0. All
    tables must have the same number of shards.
    """
    hops = _plan_shuffle_hops(parts, tables[0].shards if tables else 1)
    return _look_up_via_hops(hops, parts, tables, extract_keys, finalize, schema)


def _plan_shuffle_hops(parts: DataFrame, num_shards: int) -> list[_ShuffleHop]:
    """Plan the hops from parts to shards so each relay receives about as much as one part sends."""
    hops, span = [_ShuffleHop(num_shards)], _FAN_OUT
    while span < num_shards:
        hops.insert(
            0,
            _ShuffleHop(num_shards, span, lanes=parts.count() * span // num_shards + 1),
        )
        span *= _FAN_OUT
    return hops


def _identity(_: int, sums: np.ndarray) -> np.ndarray:
    return sums


def _sum_via_hop(
    hop: _ShuffleHop, parts: DataFrame, extract_entries: Callable, finalize: Callable
) -> DataFrame:
    def emit_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys, values = sum_entries([extract_entries(row["data"])])
            partitions = hop.deal(keys, row["part"]).items()
            sums = [
                (place, pack_matrices(keys.take(idx, 1), values.take(idx, 1)))
                for place, idx in partitions
            ]
            yield from _to_record_batches(sums, PARTS_SCHEMA)

    def merge_partial_sums(
        place: int, rows: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_pending = [], 0
        for row in rows:
            buffer.append(unpack(row["data"]))
            num_pending += buffer[-1][0].shape[1]
            if num_pending > max(_MAX_BUFFERED_ENTRIES, buffer[0][0].shape[1]):
                buffer, num_pending = [sum_entries(buffer)], 0
        keys, sums = sum_entries(buffer)
        yield from _to_record_batches(
            [(place, pack_matrices(keys, finalize(place, sums)), keys.shape[1])],
            _SHARDS_SCHEMA,
        )

    return _map_groups(
        parts.mapInArrow(emit_partial_sums, PARTS_SCHEMA),
        "part",
        [],
        merge_partial_sums,
        _SHARDS_SCHEMA,
    )


def _look_up_via_hops(
    hops: Sequence[_ShuffleHop],
    parts: DataFrame,
    tables: Sequence[ShardedTable],
    extract_keys: Callable,
    finalize: Callable,
    schema: str,
) -> DataFrame:
    """Run the lookup as request and response messages between parts and destinations.

    A destination's entries for table t are tagged with part -1 - t so they sort before its
    requests. Likewise, a part's own data is tagged with place -1 so it sorts before its responses.
    """
    (hop, *remaining_hops), widths = hops, [table.values_per_key for table in tables]

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys = [
                _factorize_keys(raw_keys)[0] for raw_keys in extract_keys(row["data"])
            ]
            requests = defaultdict(lambda: [matrix[:, :0] for matrix in keys])
            for table_idx, matrix in enumerate(keys):
                for place, idx in hop.deal(matrix, row["part"]).items():
                    requests[place][table_idx] = matrix.take(idx, 1)
            yield from _to_record_batches(
                [(row["part"], p, pack_matrices(*requests[p])) for p in requests],
                _MESSAGES_SCHEMA,
            )

    def merge_responses(part: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        data, values_by_table = next(rows)["data"], []
        responses = {row["place"]: unpack(row["data"]) for row in rows}
        for table_idx, (raw_keys, width) in enumerate(zip(extract_keys(data), widths)):
            keys, codes = _factorize_keys(raw_keys)
            values = np.empty((width, keys.shape[1]))
            for place, idx in hop.deal(keys, part).items():
                for row, response_row in zip(values, responses[place][table_idx]):
                    row[idx] = response_row
            values_by_table.append(values.take(codes, 1))
        yield finalize(part, data, values_by_table)

    requests = parts.mapInArrow(emit_requests, _MESSAGES_SCHEMA)
    if remaining_hops:
        relays = _map_groups(requests, "place", [], _merge_requests, PARTS_SCHEMA)
        table_entries = [
            _look_up_via_hops(
                remaining_hops,
                relays,
                tables,
                unpack,
                _build_response_batch,
                _MESSAGES_SCHEMA,
            )
        ]
    else:
        table_entries = [
            t.parts.selectExpr(f"{-1 - i}L", "part", "data")
            for i, t in enumerate(tables)
        ]
    requests_with_entries = reduce(DataFrame.union, table_entries, requests)
    responses = _map_groups(
        requests_with_entries,
        "place",
        ["part"],
        partial(_serve_requests, widths),
        _MESSAGES_SCHEMA,
    )
    responses_with_parts = responses.union(parts.selectExpr("part", "-1L", "data"))
    return _map_groups(responses_with_parts, "part", ["place"], merge_responses, schema)


def _merge_requests(place: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    keys_by_table = zip(*(unpack(row["data"]) for row in rows))
    return _to_record_batches(
        [
            (
                place,
                pack_matrices(
                    *(_factorize_keys(np.hstack(keys))[0] for keys in keys_by_table)
                ),
            )
        ],
        PARTS_SCHEMA,
    )


def _build_response_batch(
    place: int, data: bytes, found: list[np.ndarray]
) -> pa.RecordBatch:
    messages = [
        (-1 - t, place, pack_matrices(*entries))
        for t, entries in enumerate(zip(unpack(data), found))
    ]
    return next(_to_record_batches(messages, _MESSAGES_SCHEMA))


def _serve_requests(
    widths: Sequence[int], place: int, rows: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Load one destination's entries into memory and stream responses to its requests."""
    lookups = {}

    def get_values(table_idx: int, keys: np.ndarray) -> np.ndarray:
        return (
            lookups[table_idx](keys)
            if table_idx in lookups
            else np.zeros((widths[table_idx], keys.shape[1]))
        )

    for row in rows:
        matrices = unpack(row["data"])
        if row["part"] >= 0:
            response = pack_matrices(
                *(
                    get_values(table_idx, keys)
                    for table_idx, keys in enumerate(matrices)
                )
            )
            yield from _to_record_batches(
                [(row["part"], place, response)], _MESSAGES_SCHEMA
            )
        elif matrices[0].size:
            lookups[-1 - row["part"]] = _build_key_lookup(*matrices)


def _build_key_lookup(
    keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the values of query keys, or 0 for missing keys.

    ``keys`` must be sorted and distinct. The lookup runs one binary search per key row, using the
    index of a key's prefix to find the index of the next longer prefix.
    """
    levels = []
    prefix_ids = np.zeros(keys.shape[1], np.int64)
    for row in keys:
        radix = int(row.max()) + 1 if levels else 0
        encoded = prefix_ids * radix + row
        is_group_start = np.concatenate([[True], encoded[1:] != encoded[:-1]])
        levels.append((radix, encoded[is_group_start]))
        prefix_ids = np.cumsum(is_group_start) - 1

    def get_values(query_keys: np.ndarray) -> np.ndarray:
        idx = np.zeros(query_keys.shape[1], np.int64)
        for (radix, prefixes), row in zip(levels, query_keys):
            idx = np.minimum(
                np.searchsorted(prefixes, idx * radix + row), len(prefixes) - 1
            )
        return np.where(
            (keys.take(idx, 1) == query_keys).all(axis=0), values.take(idx, 1), 0
        )

    return get_values


def _map_groups(
    rows: DataFrame, by: str, order: list[str], func: Callable, schema: str
) -> DataFrame:
    """Call ``func`` with each group's key and sorted rows, streamed to limit memory use."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(_iter_rows(batches), itemgetter(by)):
            yield from func(key, group)

    return (
        rows.repartition(by)
        .sortWithinPartitions(by, *order)
        .mapInArrow(process_partition, schema)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(rows: Sequence[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch(
            list(zip(*rows)), [column.split()[0] for column in schema.split(",")]
        )


def _nonzero_byte_positions(used_bits: np.int64) -> list[int]:
    return [position for position, byte in enumerate(used_bits.tobytes()) if byte]


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(keys.shape[1], np.uint64)
    for row in keys.view(np.uint64):
        hashes = (hashes ^ row) * np.uint64(
            0x9E3779B97F4A7C15
        )  # 2 ** 64 / golden ratio
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index among them.

    Multi-row keys must be non-negative, because their rows are encoded as one integer for sorting.
    """
    if len(keys) == 1 and keys.size and 0 <= keys.min() and keys.max() < 8 * keys.size:
        # Fast path: small integers can be indexed directly, without sorting.
        present = np.zeros(keys.max() + 1, bool)
        present[keys[0]] = True
        uniques = np.flatnonzero(present)
        code_by_key = np.empty(len(present), np.int32)
        code_by_key[uniques] = np.arange(len(uniques))
        return uniques[None], code_by_key.take(keys[0])
    encoded = keys[0]
    for row in keys[1:]:
        radix = int(row.max(initial=0)) + 1
        if (int(encoded.max(initial=0)) + 1) * radix >= 1 << 63:
            _, encoded = np.unique(encoded, return_inverse=True)
        encoded = encoded * radix + row
    uniques, codes = np.unique(encoded, return_inverse=True)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return keys.take(unique_idx, axis=1), codes
