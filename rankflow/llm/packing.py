"""Pack tokenized documents into training sequences, splitting only those too long for one."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.bin_completion import complete_bins
from rankflow.llm.blocks import binary_array, iter_text_blocks, expand_ranges
from rankflow.llm.corpus import unwrap_row
from rankflow.llm.tokenizing import ByteLevelTokenizer
from rankflow.runtime import materialize_with_metric

# Each distinct word is encoded once per block, so larger blocks avoid more repeated work.
_BLOCK_BYTES = 8 << 20
_MIN_SEARCH_STEPS = 100_000


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents and return their chunks as (doc_id, piece, start, length, token_ids).

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than
    ``capacity`` are split into chunks of that size; only the first chunk may be shorter. ``start``
    is the chunk's token offset in the document, and ``token_ids`` holds little-endian unsigned
    32-bit integers. A null or empty text encodes to ``end_id`` alone. Each row is treated as a
    separate document, even if its id is null or duplicated.
    """
    tokenizer = ByteLevelTokenizer.from_file(tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                yield _build_chunk_batch(
                    batch["doc_id"][rows], *tokenizer.encode(texts, end_id), capacity
                )

    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    chunk_schema = "piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(
        tokenize_and_chunk, f"doc_id {dict(texts.dtypes)['doc_id']}, {chunk_schema}"
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = 1024,
    group_size: int = 32_768,
    steps_per_chunk: int = 40,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, whose ``length`` must be 1 to ``capacity``.

    A full-length chunk forms its own sequence and is not shuffled. Shorter chunks are
    hash-partitioned evenly, regardless of their ids, into groups of up to roughly ``group_size``,
    and each group is packed by bin completion. ``steps_per_chunk`` sets the search budget; every
    chunk is assigned even if it runs out. Chunks in a sequence are contiguous from offset 0. Other
    columns are unchanged.
    """
    is_short = F.col("length") < capacity
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(
        F.raise_error(F.lit(f"the length of a piece must be between 1 and {capacity}"))
    )
    wrapped = chunks.select(
        F.struct("*").alias("row"),
        validated_length.alias("length"),
        F.monotonically_increasing_id().alias("number"),
    )
    # Materialize so that the generated ids are stable across task retries.
    with_ids, num_short_chunks = materialize_with_metric(wrapped, F.count_if(is_short))
    num_groups = max(-(-num_short_chunks // group_size), 1)
    full_chunks = with_ids.where(~is_short).selectExpr(
        "row", "number AS sequence_id", "0L AS offset"
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("number"), capacity, steps_per_chunk)

    short_chunks = (
        with_ids.where(is_short)
        .withColumn("group", F.pmod(F.xxhash64("number"), F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack, full_chunks.schema)
    )
    packed_chunks = full_chunks.unionByName(short_chunks)
    return unwrap_row(
        packed_chunks, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, length, token_ids, segments).

    ``segments`` lists (offset, doc_id, piece) in order, and can be used to build attention masks.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "token_ids"))
    )
    empty_bytes = F.lit(b"")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.token_ids", empty_bytes, lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "segments"
            ),
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        offsets[doc_indices + 1]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    bounds = np.concatenate([[0], ends])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_indices],
            "length": np.diff(bounds),
            "token_ids": binary_array(
                token_ids.astype("<u4", copy=False), 4 * bounds
            ).cast(pa.binary()),
        }
    )


def _pack_group(group: pa.Table, capacity: int, steps_per_chunk: int) -> pa.Table:
    """Bin-pack one group, using the ``number`` of each sequence's first chunk as its id."""
    lengths = group["length"].to_pylist()
    chunk_ids = group["number"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    max_steps = max(steps_per_chunk * len(lengths), _MIN_SEARCH_STEPS)
    for sequence in complete_bins(lengths, capacity, max_steps):
        sequence_id = chunk_ids[rows_by_length[sequence[0]][-1]]
        offset = 0
        for length in sequence:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    return pa.table(
        {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
