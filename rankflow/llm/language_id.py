"""Language identification using byte-level prediction by partial matching (PPM).

Each language has a tree of contexts of up to ``order`` bytes. A byte is encoded in its longest known
context. If it is unseen there, the model escapes to the next shorter context and excludes the bytes
already ruled out (method C; Moffat, 1990). Counts are fixed after training, and the language with
the shortest code length is predicted.

Each n-gram is packed into one integer, nine bits per byte, with the last byte in the lowest bits.
Bytes are stored as value + 1, so zero marks padding before the start of the text and n-grams of
different lengths never collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.blocks import iter_text_blocks, lengths_to_offsets, apply_text_udf
from rankflow.llm.sampling import compute_text_metadata, fetch_texts, sample_by_label

UNDETERMINED = "und"
MAX_ORDER = 6
_BITS = 9
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ContextTree:
    """Code lengths, in bits, of one language's n-grams and escapes."""

    grams: np.ndarray  # sorted; each is a context plus a byte observed after it
    gram_bits: np.ndarray
    contexts: np.ndarray  # sorted
    escape_bits: np.ndarray  # net of the bits saved by exclusion in the shorter context

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build the tree from sorted n-grams of all lengths and their counts."""
        contexts, context_indices, successor_counts = np.unique(
            grams >> _BITS, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts) + successor_counts
        excluded_counts = np.bincount(
            context_indices, counts[np.searchsorted(grams, _drop_first_byte(grams))]
        )
        remaining_mass = (
            1
            - excluded_counts
            / totals[np.searchsorted(contexts, _drop_first_byte(contexts))]
        )
        remaining_mass[0] = 1 - successor_counts[0] / 256
        return cls(
            grams,
            np.log2(totals[context_indices] / counts),
            contexts,
            np.log2(totals / successor_counts * remaining_mass),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            indices, gram_found = _search_sorted_keys(self.grams, grams)
            bits[pending[gram_found]] += self.gram_bits[indices[gram_found]]
            pending = pending[~gram_found]
            grams = grams[~gram_found]
            indices, context_found = _search_sorted_keys(self.contexts, grams >> _BITS)
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
            grams = _drop_first_byte(grams)
            bits[pending[grams == 0]] += 8
            pending = pending[grams > 0]
            grams = grams[grams > 0]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM language classifier with one context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the total code length of each text in bits, indexed by language and text."""
        totals = np.zeros((len(self.trees), len(texts)))
        for grams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            gram_indices = encoded.indices.to_numpy()
            sort_order = np.argsort(unique_grams)
            non_empty = np.flatnonzero(np.diff(offsets))
            bits = np.empty(len(unique_grams))
            for total, tree in zip(totals, self.trees.values()):
                bits[sort_order] = tree.code_lengths(unique_grams[sort_order])
                total[non_empty] += np.add.reduceat(
                    bits.take(gram_indices), offsets[non_empty]
                )
        return totals

    def identify(self, texts: list[bytes]) -> pa.Array:
        """Return the predicted (lang, score) for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = [
            any(map(str.isalpha, text.decode(errors="ignore"))) for text in texts
        ]
        if self.trees:
            bits = self.code_lengths(texts)[:, has_letters]
            languages[has_letters] = np.array(list(self.trees), object)[
                bits.argmin(axis=0)
            ]
            scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])


def fit_language_model(
    documents: DataFrame,
    order: int = 4,
    max_examples: int = 4000,
    max_sample_bytes: int = 32 << 20,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows that lack either.

    The training sample is limited to ``max_examples`` distinct texts per language and
    ``max_sample_bytes`` in total. This also bounds the size of the trees, which every task loads.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for _, texts in iter_text_blocks(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    for grams, counts in _count_ngrams(texts, order):
                        columns = [pa.repeat(label, len(grams)), grams, counts]
                        yield pa.record_batch(columns, ["label", "gram", "n"])

    labelled = compute_text_metadata(documents, "lang").withColumnRenamed(
        "lang", "label"
    )
    counts = (
        fetch_texts(
            documents, sample_by_label(labelled, max_examples, max_sample_bytes)
        )
        .mapInArrow(count_ngrams_by_label, "label string, gram long, n long")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for language in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("label") == language).sort_by("gram")
        trees[language] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the most likely ``lang`` and its probability, ``score``.

    Probabilities are normalized over the model's languages, and ties are broken alphabetically.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages.
    """
    return apply_text_udf(
        model.identify, "lang string, score double", text, _SLICE_BYTES
    )


def _iter_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per slice, the packed n-gram ending at each byte and the text offsets in the slice."""
    data = np.frombuffer(bytes(order) + b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    for start in range(0, offsets[-1], _SLICE_BYTES):
        symbols = data[start : start + _SLICE_BYTES + order].astype(np.int16) + 1
        size = len(symbols) - order
        grams = symbols[:size].astype(np.int64)
        for shift in range(1, order + 1):
            grams <<= _BITS
            grams |= symbols[shift : shift + size]
        for depth in range(order):
            positions = offsets[:-1] - start + depth
            grams[positions[(positions >= 0) & (positions < size)]] &= (
                1 << _BITS * (depth + 1)
            ) - 1
        yield grams, np.clip(offsets - start, 0, size)


def _count_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts for n-grams of all lengths."""
    for longest_grams, _ in _iter_ngrams(texts, order):
        grams, counts = np.unique(longest_grams, return_counts=True)
        while len(grams):
            yield grams, counts
            suffixes, suffix_indices = np.unique(
                _drop_first_byte(grams), return_inverse=True
            )
            counts = np.bincount(suffix_indices, counts).astype(np.int64)[suffixes > 0]
            grams = suffixes[suffixes > 0]


def _drop_first_byte(grams: np.ndarray) -> np.ndarray:
    """Remove the first byte from each packed n-gram."""
    limits = 1 << _BITS * np.arange(MAX_ORDER + 1)
    return grams & (limits[np.searchsorted(limits[1:], grams, "right")] - 1)


def _search_sorted_keys(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return indices, keys[indices] == lookup_keys
