import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from rankflow.llm.staging import store
from rankflow.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    collect_documents,
    prose,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

QUESTION = prose(1, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    *[(9, " ".join(QUESTION[5:16]))] * 2,
    (2, "Short: é item!"),
    (3, "la " * 40),
    (None, "nameless words"),
    (4, "?!"),
    (5, None),
]
CORPUS = [
    (1, "Intro. " + ", ".join(QUESTION[3:20]).upper() + "\nend"),
    (2, " ".join(QUESTION[:9] + ["x"] + QUESTION[10:19])),
    (3, " ".join(QUESTION[:5])),
    (4, " ".join(QUESTION[5:10])),
    *[(5, "a short é_item, and a SHORT é ITEM, but no short É item")] * 2,
    (6, "la " * 5000 + prose(2, 500) + " " + " ".join(QUESTION[-10:])),
    (7, "nameless words"),
    *EDGE_CASE_DOCUMENTS,
]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def common_prefix_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def reference_contamination(text):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split(text)) for item_id, text in BENCHMARK_ITEMS if split(text)
    ):
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.fixture
def benchmark_items(spark):
    return make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(-1, 2), min_size=1)
)
def test_suffix_array_order_and_search_match_brute_force(body, query):
    tokens, starts = [*body, 3], np.arange(len(query))
    index = SuffixArray(np.array(tokens))
    search_args = (np.array(query), starts, len(query) - starts)
    assert index.order.tolist() == sorted(range(len(tokens)), key=lambda i: tokens[i:])
    results = zip(
        starts, *index.longest_matches(*search_args), *index.occurrences(*search_args)
    )
    for start, length, position, first, count in results:
        lcp_lengths = [
            common_prefix_length(tokens[i:], query[start:]) for i in range(len(tokens))
        ]
        assert length == max(lcp_lengths) == lcp_lengths[position]
        full_matches = [
            i for i, size in enumerate(lcp_lengths) if size == len(query) - start
        ]
        assert sorted(index.order[first : first + count]) == full_matches


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_contamination_matches_brute_force(spark, benchmark_items, block_bytes):
    result_df = find_contamination(
        documents(spark, CORPUS), benchmark_items, block_bytes=block_bytes
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [(doc_id, *reference_contamination(text)) for doc_id, text in CORPUS],
    )
    assert result_df.where("doc_id = 5").first().hits == [(1, 4), (6, 9)]


def test_multi_block_benchmark_stages_matches_without_text(spark, benchmark_items):
    with mock.patch("rankflow.llm.decontamination.store", wraps=store) as store_spy:
        find_contamination(documents(spark, CORPUS), benchmark_items, block_bytes=200)
    staged_dfs = [call.args[0] for call in store_spy.call_args_list]
    assert staged_dfs and all(df.columns == ["row_key", "found"] for df in staged_dfs)
    assert {row.row_key.doc_id for df in staged_dfs for row in df.collect()} <= {
        1,
        5,
        6,
        7,
    }


def test_drops_only_contaminated_documents(spark, benchmark_items):
    corpus = documents(spark, CORPUS)
    clean_rows = [row for row in CORPUS if row[0] not in (1, 5, 6, 7)]
    assert_same_rows(
        collect_documents(drop_contaminated(corpus, benchmark_items)), clean_rows
    )
    assert_same_rows(
        collect_documents(drop_contaminated(corpus, benchmark_items.limit(0))), CORPUS
    )


def test_longest_matches_are_found_across_shards(spark, benchmark_items):
    doc_words = {doc_id: split(text) for doc_id, text in CORPUS[:4]}
    matches = longest_matches(documents(spark, CORPUS[:4]), benchmark_items).where(
        "item_id = 10"
    )
    matches = {row.item_word: row for row in matches.collect()}
    for start in range(len(QUESTION)):
        suffix = QUESTION[start:]
        max_length = max(
            common_prefix_length(t[i:], suffix)
            for t in doc_words.values()
            for i in range(len(t))
        )
        if row := matches.get(start):
            assert (
                row.length
                == max_length
                == common_prefix_length(doc_words[row.doc_id][row.doc_word :], suffix)
            )
        else:
            assert max_length == 0
