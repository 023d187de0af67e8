"""An n-gram language model with Good-Turing discounts and backoff; see Katz (1987).

    P(word | context) = discount(count) * count / total(context)      if the n-gram was seen
                      = weight(context) * P(word | shorter context)   otherwise

The backoff weight redistributes exactly the discounted probability mass to words unseen in that
context. Unigrams back off to a single event for all out-of-vocabulary words. N-grams are never
pruned, and only the discounts are collected or broadcast: the vocabulary, counts and weights are
`sharded` tables.

Texts are split on ASCII whitespace, with ASCII letters lowercased and an end token appended.
Words are identified by 64-bit hashes and then mapped to integer IDs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rankflow.llm.blocks import TokenizedTexts, iter_text_blocks, lengths_to_offsets
from rankflow.llm.sharded import (
    PARTS_SCHEMA,
    ShardedTable,
    look_up,
    pack_matrices,
    sum_by_key,
    sum_entries,
    unpack,
)
from rankflow.llm.staging import releasing_shuffles, store
from rankflow.runtime import stored_briefly

_UNKNOWN_ID = 0
_BOUNDARY_ID = (
    1  # end-of-text token, also used to left-pad contexts at the start of a text
)
_FIRST_WORD_ID = 2
_BLOCK_BYTES = 6 << 20
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KatzSettings:
    """Settings for fitting a Katz backoff model."""

    order: int = 2  # maximum n-gram length
    max_discounted: int = (
        5  # larger counts are considered reliable and are not discounted
    )
    shard_tokens: int = 2_000_000  # training tokens per table shard

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("the order must be at least 1")


@dataclass(frozen=True)
class KatzModel:
    """The stored tables of a Katz model. Each list has one entry per n-gram order, starting at 1."""

    vocabulary: ShardedTable  # word hash -> word ID
    tokens: int
    different_tokens: int
    counts: list[ShardedTable] = field(default_factory=list)  # n-gram -> count
    contexts: list[ShardedTable] = field(
        default_factory=list
    )  # context -> total, backoff weight
    discounts: list[np.ndarray] = field(
        default_factory=list
    )  # by count, clipped to the last entry


def fit_katz_model(
    documents: DataFrame, settings: KatzSettings = KatzSettings()
) -> KatzModel:
    """Fit a Katz backoff model on all n-grams in the documents, treating null texts as empty.

    A count is discounted only if its Good-Turing estimate is lower. A context with no discounted
    counts reserves one extra count for unseen words.
    """
    with _encode_corpus(
        documents, F.lit(True), partial(_build_vocabulary, settings)
    ) as corpus_and_model:
        return _build_ngram_tables(*corpus_and_model, settings)


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score each document, returning doc_id, n_tokens, n_known, base_score and score.

    ``score`` is the log10 probability of the whole text. ``base_score`` is a baseline from a unigram
    model with add-one smoothing. A null or empty text consists of just the end token. Rows are
    scored independently, even if their integer IDs are null or duplicated. If the model was fitted
    on an empty corpus, every token is unknown and both scores are 0.
    """
    with _encode_corpus(documents, F.lit(False), lambda _: model) as corpus_and_model:
        return _score_corpus(*corpus_and_model)


def fit_and_score(
    documents: DataFrame, training: Column, settings: KatzSettings = KatzSettings()
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the ``training`` rows and score all rows, reading the texts only once."""
    with _encode_corpus(documents, training, partial(_build_vocabulary, settings)) as (
        corpus,
        model,
    ):
        model = _build_ngram_tables(corpus, model, settings)
        return model, _score_corpus(corpus, model)


def _build_ngram_tables(
    corpus: DataFrame, model: KatzModel, settings: KatzSettings
) -> KatzModel:
    """Add tables one order at a time, since backoff weights depend on the lower-order model."""
    num_shards = model.vocabulary.shards
    for length in range(1, settings.order + 1):
        counts = store(
            sum_by_key(corpus, partial(_emit_ngram_counts, length), num_shards)
        )
        discounts = _compute_good_turing_discounts(
            _counts_of_counts(counts, settings.max_discounted + 1)
        )
        contexts = _compute_backoff_weights(model, counts, discounts)
        model.counts.append(ShardedTable(counts, num_shards, 1))
        model.contexts.append(ShardedTable(contexts, num_shards, 2))
        model.discounts.append(discounts)
    return model


def _score_corpus(corpus: DataFrame, model: KatzModel) -> DataFrame:
    order = len(model.counts)
    discounts = model.discounts
    add_one_total = model.tokens + model.different_tokens + 1

    def extract_keys(data: bytes) -> list[np.ndarray]:
        return _get_lookup_keys(_TokenBlock(*unpack(data)).grams(order))

    def score_block(
        _: int, data: bytes, lookup_results: list[np.ndarray]
    ) -> pa.RecordBatch:
        block, (unigram_counts,) = _TokenBlock(*unpack(data)), lookup_results[0]
        doc_ids, has_id, lengths, _ = block.documents
        sum_by_document = partial(
            np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1]
        )
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=has_id == 0),
                "n_tokens": lengths,
                "n_known": sum_by_document(unigram_counts > 0, dtype=np.int64),
                "base_score": sum_by_document(
                    np.log10((unigram_counts + 1) / add_one_total)
                ),
                "score": sum_by_document(
                    np.log10(_compute_backoff_probabilities(lookup_results, discounts))
                ),
            }
        )

    return store(
        look_up(
            corpus, _get_lookup_tables(model), extract_keys, score_block, _SCORES_SCHEMA
        )
    )


def _compute_backoff_probabilities(
    lookup_results: Sequence[np.ndarray], discounts: Sequence[np.ndarray]
) -> np.ndarray:
    """Recursively compute the Katz backoff probability of each n-gram.

    ``lookup_results`` holds the values for `_get_lookup_keys` in `_get_lookup_tables`.
    """
    if not discounts:
        return np.ones(1)
    *lower_order, (count,), (total, weight) = lookup_results
    # An unseen context backs off with weight 1.
    backoff_probs = np.where(total > 0, weight, 1) * _compute_backoff_probabilities(
        lower_order, discounts[:-1]
    )
    discounted_count = count * _get_discounts(count, discounts[-1])
    return np.divide(discounted_count, total, out=backoff_probs, where=count > 0)


def _get_lookup_tables(model: KatzModel) -> list[ShardedTable]:
    return [
        table
        for table_pair in zip(model.counts, model.contexts)
        for table in table_pair
    ]


def _get_lookup_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the n-gram suffixes, shortest first, each followed by its context."""
    suffixes = [ngrams[-length:] for length in range(1, len(ngrams) + 1)]
    return [keys for suffix in suffixes for keys in (suffix, _get_contexts(suffix))]


def _get_contexts(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[:-1] if len(ngrams) > 1 else np.zeros_like(ngrams)


def _get_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts.take(counts.astype(np.int64), mode="clip")


def _compute_backoff_weights(
    lower_order: KatzModel, counts: DataFrame, discounts: np.ndarray
) -> DataFrame:
    """Compute the total count and backoff weight of each context.

    Both derive from three sums over the context's n-grams: counts, mass freed by discounting, and
    lower-order probabilities. Partial aggregation means no task needs all n-grams of a context.
    """
    lower_order_discounts = list(lower_order.discounts)

    def extract_keys(data: bytes) -> list[np.ndarray]:
        return _get_lookup_keys(unpack(data)[0][1:])

    def sum_terms(
        part_id: int, data: bytes, lookup_results: list[np.ndarray]
    ) -> pa.RecordBatch:
        ngrams, (count,) = unpack(data)
        probs = (
            _compute_backoff_probabilities(lookup_results, lower_order_discounts)
            if lookup_results
            else np.zeros_like(count)
        )
        terms = np.array([count, count * (1 - _get_discounts(count, discounts)), probs])
        return _build_part_batch(
            part_id, *sum_entries([(_get_contexts(ngrams), terms)])
        )

    def finalize_weights(_: int, sums: np.ndarray) -> np.ndarray:
        total, freed_mass, lower_order_mass = sums
        reserved = freed_mass == 0
        return np.array(
            [
                total + reserved,
                (freed_mass + reserved) / (total + reserved) / (1 - lower_order_mass),
            ]
        )

    with stored_briefly(
        look_up(
            counts,
            _get_lookup_tables(lower_order),
            extract_keys,
            sum_terms,
            PARTS_SCHEMA,
        )
    ) as partial_sums:
        return store(
            sum_by_key(
                partial_sums, unpack, lower_order.vocabulary.shards, finalize_weights
            )
        )


def _counts_of_counts(counts: DataFrame, max_count: int) -> np.ndarray:
    """Return the number of n-grams with each count from 0 to ``max_count``."""

    def compute_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for data in (data for batch in batches for data in batch["data"]):
            _, (count,) = unpack(data.as_py())
            histogram = np.bincount(
                count[count <= max_count].astype(int), minlength=max_count + 1
            )
            yield pa.record_batch(
                {"count": np.arange(max_count + 1), "grams": histogram}
            )

    histograms = counts.mapInArrow(compute_histograms, "count long, grams long")
    totals = dict(histograms.groupBy("count").sum("grams").collect())
    return np.array([totals.get(count, 0) for count in range(max_count + 1)], float)


def _compute_good_turing_discounts(histogram: np.ndarray) -> np.ndarray:
    """Compute the discount for each count, rescaled so that larger counts need no discount."""
    max_count = len(histogram) - 1
    counts = np.arange(1, len(histogram) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = max_count * histogram[max_count] / histogram[1]
        good_turing_ratios = (
            (counts + 1) * histogram[counts + 1] / (counts * histogram[counts])
        )
        discounts = (good_turing_ratios - cutoff_correction) / (1 - cutoff_correction)
    is_valid = (cutoff_correction < 1) & (discounts > 0) & (discounts < 1)
    return np.concatenate([[1], np.where(is_valid, discounts, 1), [1]])


class _TokenBlock(NamedTuple):
    """A block of whole, tokenized documents. Word IDs are block-local until mapped to the model's."""

    documents: np.ndarray  # rows: document ID, has-ID flag, token count, training flag
    tokens: np.ndarray  # single row
    word_hashes: (
        np.ndarray
    )  # single row; empty once tokens are mapped to the model's word IDs

    @property
    def learned(self) -> np.ndarray:
        """A mask of the tokens that belong to training documents."""
        return np.repeat(self.documents[3] > 0, self.documents[2])

    def grams(self, length: int) -> np.ndarray:
        """Return a matrix with one column per token, holding the n-gram that ends at that token."""
        starts = lengths_to_offsets(self.documents[2])[:-1]
        rows = [self.tokens[0]]
        for _ in range(length - 1):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][starts] = _BOUNDARY_ID
        return np.array(rows)


@contextmanager
def _encode_corpus(
    documents: DataFrame, training: Column, model_for: Callable[[DataFrame], KatzModel]
) -> Iterator[tuple[DataFrame, KatzModel]]:
    """Yield (corpus, model), encoding documents with the vocabulary of the ``model_for`` model.

    Each corpus part holds one `_TokenBlock`. Parts are stored so they stay stable on executor loss.
    """
    with releasing_shuffles(documents.sparkSession), ExitStack() as stack:
        with stored_briefly(_tokenize_documents(documents, training)) as words:
            model = model_for(words)
            corpus = stack.enter_context(
                stored_briefly(_encode_blocks(words, model.vocabulary))
            )
        yield corpus, model


def _tokenize_documents(documents: DataFrame, training: Column) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                tokenized = TokenizedTexts.split(texts)
                doc_ids = batch["doc_id"][row_slice]
                vocabulary, word_ids = tokenized.numbered()
                hashes = np.fromiter(
                    map(xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
                )
                tokens = np.insert(
                    word_ids + np.int64(_FIRST_WORD_ID),
                    tokenized.bounds[1:],
                    _BOUNDARY_ID,
                )
                is_training = np.asarray(batch["learned"][row_slice])
                lengths = tokenized.counts + 1
                metadata = np.array(
                    [doc_ids.fill_null(0), doc_ids.is_valid(), lengths, is_training],
                    np.int64,
                )
                data = pack_matrices(
                    metadata, tokens[None], hashes.view(np.int64)[None]
                )
                yield pa.record_batch(
                    {"data": [data], "learned": [lengths[is_training].sum()]}
                )

    training_flag = training.eqNullSafe(True).alias("learned")
    texts = documents.select(F.col("doc_id").cast("long"), "text", training_flag)
    parts = texts.mapInArrow(tokenize, "data binary, learned long")
    return parts.withColumn("part", F.monotonically_increasing_id())


def _build_vocabulary(settings: KatzSettings, words: DataFrame) -> KatzModel:
    """Build a vocabulary-only model. Frequent words get small IDs, which compress best."""
    num_tokens = words.agg(F.sum("learned")).first()[0] or 0
    num_shards = num_tokens // settings.shard_tokens + 1

    def count_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        block = _TokenBlock(*unpack(data))
        counts = np.bincount(block.tokens[0][block.learned])[_FIRST_WORD_ID:]
        return (
            block.word_hashes.take(np.flatnonzero(counts), 1),
            counts[None, counts > 0],
        )

    def assign_word_ids(shard_id: int, counts: np.ndarray) -> np.ndarray:
        return (
            np.argsort(np.argsort(-counts)) * float(num_shards)
            + shard_id
            + _FIRST_WORD_ID
        )

    word_ids = store(sum_by_key(words, count_words, num_shards, assign_word_ids))
    vocabulary_size = word_ids.agg(F.sum("keys")).first()[0] or 0
    return KatzModel(
        ShardedTable(word_ids, num_shards, 1),
        num_tokens,
        vocabulary_size + (num_tokens > 0),
    )


def _encode_blocks(words: DataFrame, vocabulary: ShardedTable) -> DataFrame:
    """Map block-local word IDs to vocabulary IDs. Out-of-vocabulary words map to 0 (unknown)."""

    def remap_ids(
        part_id: int, data: bytes, lookup_results: list[np.ndarray]
    ) -> pa.RecordBatch:
        block = _TokenBlock(*unpack(data))
        id_map = np.concatenate(
            [[_UNKNOWN_ID, _BOUNDARY_ID], lookup_results[0][0]]
        ).astype(np.int64)
        return _build_part_batch(
            part_id, block.documents, id_map[block.tokens], block.word_hashes[:, :0]
        )

    return look_up(
        words, [vocabulary], lambda data: unpack(data)[-1:], remap_ids, PARTS_SCHEMA
    )


def _emit_ngram_counts(length: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    block = _TokenBlock(*unpack(data))
    ngrams = block.grams(length).compress(block.learned, axis=1)
    return ngrams, np.ones((1, ngrams.shape[1]))


def _build_part_batch(part_id: int, *matrices: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": [part_id], "data": [pack_matrices(*matrices)]})
