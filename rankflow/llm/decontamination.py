"""Detect and remove training documents that overlap with a benchmark.

The search requires no shuffle. Each task splits its documents into shards, builds a word-level
suffix array per shard, and binary-searches it for every suffix of every benchmark item. A word is
a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.blocks import (
    TokenizedTexts,
    iter_text_blocks,
    lengths_to_offsets,
    apply_text_udf,
    expand_ranges,
)
from rankflow.llm.corpus import row_key, unwrap_row, join_findings
from rankflow.llm.staging import store
from rankflow.llm.suffix_array import SuffixArray

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SHARD_BYTES = 4 << 20
_BENCHMARK_BYTES = 4 << 20


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items encoded as word IDs. Each word starts one suffix."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @property
    def item_of_suffix(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))


class _DocumentShard:
    """A suffix array over a shard of documents, with the longest match for each item suffix."""

    def __init__(self, texts: list[bytes], items: _BenchmarkBlock) -> None:
        tokenized = TokenizedTexts.split(texts, _SEPARATORS)
        vocabulary, word_ids = tokenized.numbered()
        # End each document with a unique sentinel so that matches cannot span documents.
        sentinels = len(vocabulary) + np.arange(len(texts))
        self.index = SuffixArray(np.insert(word_ids, tokenized.bounds[1:], sentinels))
        self.word_counts = tokenized.counts
        shard_word_ids = (
            pc.index_in(items.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        self.queries = shard_word_ids[items.words]
        starts = np.arange(len(items.words))
        suffix_lengths = items.bounds[items.item_of_suffix + 1] - starts
        self.longest, self.positions = self.index.longest_matches(
            self.queries, starts, suffix_lengths
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to (document index, word offset within the document)."""
        bounds = lengths_to_offsets(self.word_counts + 1)
        doc_idx = np.searchsorted(bounds, positions, "right") - 1
        return doc_idx, positions - bounds[doc_idx]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BENCHMARK_BYTES,
) -> DataFrame:
    """Add n_words, n_hit, hits, item_ids and contaminated columns to the documents.

    A window is ``window`` consecutive words of a benchmark item (item_id, text), or the whole item
    if it is shorter. ``hits`` lists the (start, end) word spans covered by matching windows,
    ``n_hit`` counts the covered words, and ``item_ids`` holds the sorted, distinct matching IDs.

    Null texts have no words, and items without words never match. Each row is evaluated on its own
    text. Item IDs need not be unique; items with a null ID produce hits but are omitted from
    ``item_ids``. Other columns are preserved. A benchmark larger than ``block_bytes`` takes one
    pass per block; the extra passes store only their matches, which are joined back once.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_schema = f"n_words long, hits array<struct<start: long, end: long>>, item_ids array<{id_type}>"

    def search(items: _BenchmarkBlock, text_col: str) -> Column:
        return apply_text_udf(
            partial(_find_overlaps, items, window),
            result_schema,
            text_col,
            _SHARD_BYTES,
        )

    item_blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    first_result = search(next(item_blocks), "row.text")
    results = _join_search_results(
        documents, (search(items, "text") for items in item_blocks)
    )
    results = results.withColumn(
        "finds", F.concat(F.array(first_result), F.coalesce("finds", F.array()))
    )
    hits = F.sort_array(F.array_distinct(F.flatten("finds.hits")))
    return unwrap_row(
        results,
        n_words=F.col("finds")[0]["n_words"],
        n_hit=_count_covered_words(hits),
        hits=hits,
        item_ids=F.sort_array(
            F.array_compact(F.array_distinct(F.flatten("finds.item_ids")))
        ),
        contaminated=F.size(hits) > 0,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    wrapped = documents.select(F.struct("*").alias("document"), "doc_id", "text")
    annotated = find_contamination(wrapped, benchmark, window)
    return annotated.where("NOT contaminated").select("document.*")


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = _BENCHMARK_BYTES
) -> DataFrame:
    """Find the longest exact corpus match starting at each word of each benchmark item.

    Returns (item_id, item_word, length, doc_id, doc_word), with lengths and zero-based offsets in
    words. Ties yield a single match. Words that appear in no document produce no row.
    """

    def search(
        items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        max_lengths = np.zeros(len(items.words), np.int64)
        for batch in batches:
            for row_slice, texts in iter_text_blocks(batch["text"], _SHARD_BYTES):
                shard = _DocumentShard(texts, items)
                improved = np.flatnonzero(shard.longest > max_lengths)
                max_lengths[improved], item_idx = (
                    shard.longest[improved],
                    items.item_of_suffix[improved],
                )
                doc_idx, word_offsets = shard.locate(shard.positions[improved])
                item_cols = [
                    items.ids.take(item_idx),
                    improved - items.bounds[item_idx],
                ]
                match_cols = [
                    max_lengths[improved],
                    batch["doc_id"][row_slice].take(doc_idx),
                    word_offsets,
                ]
                yield pa.record_batch([*item_cols, *match_cols], list(column_types))

    column_types = {
        "item_id": benchmark.schema["item_id"].dataType.simpleString(),
        "item_word": "long",
        "length": "long",
        "doc_id": documents.schema["doc_id"].dataType.simpleString(),
        "doc_word": "long",
    }
    texts = documents.select("doc_id", "text")
    schema = ", ".join(map(" ".join, column_types.items()))
    block_results = [
        texts.mapInArrow(partial(search, items), schema)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("item_id", "item_word")
        .agg(F.max(F.struct("length", "doc_id", "doc_word")).alias("best"))
        .select("item_id", "item_word", "best.*")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the benchmark into blocks of about ``block_bytes`` to send to the tasks."""
    non_null_items = benchmark.where(F.col("text").isNotNull())
    items = non_null_items.select("item_id", F.col("text").cast("binary")).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        tokenized = TokenizedTexts.split(block["text"].to_pylist(), _SEPARATORS)
        yield _BenchmarkBlock(
            block["item_id"].combine_chunks(), *tokenized.numbered(), tokenized.bounds
        )


def _join_search_results(
    documents: DataFrame, search_cols: Iterable[Column]
) -> DataFrame:
    """Return each document as ``row``, with its matching search results in ``finds`` (or null)."""
    block_results = (
        documents.select(row_key(), col.alias("found")) for col in search_cols
    )
    stored_matches = [store(df.where("size(found.hits) > 0")) for df in block_results]
    if not stored_matches:
        return documents.select(F.struct("*").alias("row"), F.lit(None).alias("finds"))
    matches_by_row = reduce(DataFrame.union, stored_matches).groupBy("row_key")
    return join_findings(
        documents, matches_by_row.agg(F.collect_set("found").alias("finds"))
    )


def _find_overlaps(items: _BenchmarkBlock, window: int, texts: list[bytes]) -> pa.Array:
    """Return a struct of (n_words, hits, item_ids) for each text.

    Occurrences are enumerated only for suffixes whose longest match covers a full window.
    """
    shard = _DocumentShard(texts, items)
    item_of_suffix = items.item_of_suffix
    widths = np.minimum(np.diff(items.bounds), window)[item_of_suffix]
    suffixes = np.flatnonzero(shard.longest >= widths)
    matches = (
        *shard.index.occurrences(shard.queries, suffixes, widths[suffixes]),
        widths[suffixes],
    )
    (first_ranks, counts, window_widths), window_of_suffix = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = shard.index.order[expand_ranges(first_ranks, counts)]
    window_of_position = np.repeat(np.arange(len(first_ranks)), counts)

    doc_windows = _distinct(
        document=shard.locate(positions)[0], window=window_of_position
    )
    item_windows = _distinct(item=item_of_suffix[suffixes], window=window_of_suffix)
    joined = doc_windows.join(
        item_windows, "window", join_type="inner", use_threads=False
    )
    pairs = _distinct(document=joined["document"], item=joined["item"]).sort_by(
        "document"
    )
    item_ids = items.ids.take(pairs["item"].to_numpy())

    starts, ends = _merge_intervals(
        positions, window_widths[window_of_position], len(shard.index.tokens)
    )
    doc_idx, word_offsets = shard.locate(starts)
    hits = pa.StructArray.from_arrays(
        [word_offsets, word_offsets + ends - starts], ["start", "end"]
    )

    def group_by_document(sorted_doc_idx: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(sorted_doc_idx, np.arange(len(texts) + 1)), values
        )

    columns = group_by_document(doc_idx, hits), group_by_document(
        pairs["document"].to_numpy(), item_ids
    )
    return pa.StructArray.from_arrays(
        [shard.word_counts, *columns], ["n_words", "hits", "item_ids"]
    )


def _distinct(**columns: np.ndarray | pa.ChunkedArray) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _merge_intervals(starts: np.ndarray, widths: np.ndarray, size: int) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return their starts and ends."""
    coverage_delta = np.bincount(starts, minlength=size) - np.bincount(
        starts + widths, minlength=size
    )
    return (
        np.flatnonzero(np.diff(np.cumsum(coverage_delta) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words in the union of sorted spans. Spans from different blocks may overlap."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"),
            max_end.cast("long").alias("reached"),
        )

    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc.reached, hit.end)
        return make_state(
            acc.words + max_end - F.greatest(acc.reached, hit.start), max_end
        )

    return F.aggregate(hits, make_state(F.lit(0), F.lit(0)), merge_hit)["words"]
