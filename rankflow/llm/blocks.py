"""Utilities for processing text in size-bounded blocks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
SPACE = ord(" ")
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and larger batches bring no benefit here.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) blocks, treating null texts as empty.

    Texts are never split, so a block exceeds ``block_bytes`` only if it is a single oversized text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        row_slice = slice(start, max(stop, start + 1))
        yield row_slice, texts[row_slice].to_pylist()
        start = row_slice.stop
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    block_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``block_fn`` to blocks of texts as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(block) for _, block in iter_text_blocks(texts, block_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased."""

    data: bytes  # concatenated words, each followed by one space
    offsets: np.ndarray  # byte offset of each word, followed by the data length
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def split(
        cls, texts: list[bytes], separators: bytes = b" \t\n\v\f\r"
    ) -> TokenizedTexts:
        """Tokenize texts on the given ASCII separators, which must include the space character."""
        separator_table = bytes.maketrans(separators, b" " * len(separators))
        translation_table = bytes(range(256)).lower().translate(separator_table)
        joined = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        keep_mask = joined != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = joined[keep_mask]
        return cls(
            data.tobytes(),
            np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
            np.searchsorted(
                word_ends, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words as (vocabulary, word IDs). Entries keep their trailing space."""
        encoded = binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
