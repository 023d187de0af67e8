import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankflow.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from rankflow.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from rankflow.llm.tokenizing import ByteLevelTokenizer
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support.tables import make_df

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *" \n\t  \x85'sa1é漢😀.\0",
    "  ",
    " " * 99,
    "'ll",
    " the",
    "<|endoftext|>",
    "<|end",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_tokenizers():
    return ByteLevelTokenizer.from_file(get_tokenizer_path()), Tokenizer.from_file(
        get_tokenizer_path()
    )


def ids_of(text):
    return [
        *both_tokenizers()[1].encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count by trying each item in every open bin and in a new one."""
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, states))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = both_tokenizers()[0].encode(
        [text.encode() for text in texts], EOS_TOKEN_ID
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encodes_long_whitespace_runs():
    ids, _ = both_tokenizers()[0].encode([b" " * 1_100_000 + b"x"], EOS_TOKEN_ID)
    space_id, *suffix_ids = ids_of("  x")
    assert ids.tolist() == [space_id] * 1_099_999 + suffix_ids


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=12)
    | st.lists(st.integers(6, 16), max_size=14)
)
def test_bin_completion_is_optimal(sizes):
    bins = complete_bins(sizes, 30, max_steps=1_000_000)
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        bin_count_lower_bound(Counter(sizes), 30)
        <= len(bins)
        == optimal_bin_count(sizes, 30)
    )


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (
        len(best_fit_decreasing(Counter(sizes), 100))
        == len(complete_bins(sizes, 100, 0))
        == 110
    )
    assert len(complete_bins(sizes, 100, 100_000)) == 90
    for max_steps in range(1, 400, 7):
        packed = Counter(
            size
            for bin_items in complete_bins(sizes, 100, max_steps)
            for size in bin_items
        )
        assert packed == Counter(sizes)


def test_documents_round_trip_through_packed_sequences(spark):
    text_at_capacity = "a" + " a" * 62
    rows = [(i, prose(i, i)) for i in range(60)] + [
        (70, text_at_capacity),
        (71, prose(0, 30_000)),
    ]
    rows += EDGE_CASE_DOCUMENTS
    pieces_df = chunk_documents(
        documents(spark, rows), get_tokenizer_path(), EOS_TOKEN_ID, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, group_size=30)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64

    actual, next_offsets = Counter(), defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == next_offsets[row.sequence_id]
        next_offsets[row.sequence_id] += row.length
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, *ids.tolist()] += 1

    expected = Counter()
    for doc_id, text in rows:
        ids = ids_of(text)
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end]] += 1
    assert actual == expected


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="between 1 and 8"):
        pack_pieces(make_df(spark, "length bigint", [(9,)]), capacity=8)
