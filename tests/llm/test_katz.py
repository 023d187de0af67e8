import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from rankflow.llm import sharded
from rankflow.llm.katz import (
    KatzSettings,
    fit_and_score,
    fit_katz_model,
    score_documents,
)
from rankflow.llm.sharded import pack_matrices, sum_entries, unpack
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, tokenize
from tests.support.compare import assert_same_rows

START, END, UNKNOWN = " start", " end", " unknown"


def make_zipf_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n_words))


def extract_ngrams(text, length):
    tokens = [START] * (length - 1) + tokenize(text) + [END]
    return list(zip(*(tokens[i:] for i in range(length))))


def reference_katz_model(texts, order):
    """Return a function for P(word | context), deriving backoff weights by summing over unseen words."""
    next_word_counts = defaultdict(dict)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, length)
        )
        for ngram, count in counts.items():
            next_word_counts[ngram[:-1]][ngram[-1]] = count
        n = Counter(counts.values())
        for r in (r for r in range(1, 6) if n[r] and 6 * n[6] < n[1]):
            correction = 6 * n[6] / n[1]
            discount = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
            if 0 < discount < 1:
                discounts[length - 1, r] = discount
    vocabulary = [*next_word_counts[()], UNKNOWN]

    @cache
    def get_distribution(context):
        counts = next_word_counts[context]
        discounted = {
            word: c * discounts.get((len(context), c), 1) for word, c in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        backoff = get_distribution(context[1:]) if context else {UNKNOWN: 1}
        unseen = [word for word in vocabulary if word not in counts]
        weight = (1 - sum(discounted.values()) / total) / sum(
            backoff[word] for word in unseen
        )
        return {w: c / total for w, c in discounted.items()} | {
            w: weight * backoff[w] for w in unseen
        }

    return lambda ngram: get_distribution(ngram[:-1])[
        ngram[-1] if ngram[-1] in next_word_counts[()] else UNKNOWN
    ]


def reference_scores(training, rows, order):
    texts = [text for _, text in training]
    probability = reference_katz_model(texts, order)
    counts = Counter(token for text in texts for token in extract_ngrams(text, 1))
    for doc_id, text in rows:
        token_counts = [counts[token] for token in extract_ngrams(text, 1)]
        unigram_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        katz_score = sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
        )
        yield doc_id, len(token_counts), sum(
            c > 0 for c in token_counts
        ), unigram_score, katz_score


@pytest.mark.parametrize(
    ("order", "fan_out"), [(2, 2), (3, 256)], ids=["relayed", "direct"]
)
def test_scores_match_normalised_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(sharded, "_FAN_OUT", fan_out)
    training = [(i, make_zipf_text(i, 3 * i)) for i in range(50)] + [
        (50, "w1 " * 3000),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = training + [(-i, make_zipf_text(100 + i, 40)) for i in range(1, 10)]
    is_training = ~(F.col("doc_id") < 0).eqNullSafe(True)
    settings = KatzSettings(order, shard_tokens=1500)
    model, scores = fit_and_score(documents(spark, rows), is_training, settings)
    assert all(0 < discounts[1] < 1 for discounts in model.discounts)
    assert_same_rows(scores, reference_scores(training, rows, order))


@pytest.mark.parametrize("training", [[], [(1, None)], [(1, "a b")] * 9], ids=str)
def test_scores_all_documents_when_corpus_has_no_rare_words(spark, training):
    rows = [(1, "a b"), (2, "b a c"), (3, None)]
    scores = score_documents(
        documents(spark, rows), fit_katz_model(documents(spark, training))
    )
    assert_same_rows(scores, reference_scores(training, rows, order=2))


@given(
    st.lists(
        arrays(
            st.sampled_from([np.int64, np.float64]),
            array_shapes(min_dims=2, max_dims=2, min_side=0),
        )
    )
)
def test_matrix_packing_round_trips_exactly(matrices):
    for original, unpacked in zip(
        matrices, unpack(pack_matrices(*matrices)), strict=True
    ):
        np.testing.assert_array_equal(unpacked, original, strict=True)


def test_wide_composite_keys_do_not_collide():
    keys = np.random.default_rng(0).choice([0, 1, 1 << 32, 1 << 40], size=(4, 2000))
    distinct_keys, (counts,) = sum_entries([(keys, np.ones((1, 2000)))])
    expected = sorted(Counter(map(tuple, keys.T.tolist())).items())
    assert list(zip(map(tuple, distinct_keys.T.tolist()), counts)) == expected
