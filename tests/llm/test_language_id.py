import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from rankflow.llm import language_id
from rankflow.llm.language_id import fit_language_model, identify_language
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support.tables import make_df

ORDER = 3
SYLLABLES = {"aa": "ba ne ri to ul", "bb": "ba ne ri tö lu é", "cc": "漢 字 仮 名 ba"}
TRAINING = [
    (prose(i, 60, parts), lang) for lang, parts in SYLLABLES.items() for i in range(10)
]


def reference_code_length(training_texts, text):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusions."""
    next_byte_counts = defaultdict(Counter)
    for training_text in training_texts:
        for i, byte in enumerate(training_text):
            for depth in range(min(i, ORDER) + 1):
                next_byte_counts[training_text[i - depth : i]][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        excluded = set()
        for depth in range(min(i, ORDER), -1, -1):
            if counts := next_byte_counts[text[i - depth : i]]:
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
                excluded |= counts.keys()
            if byte in excluded:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING,
        TRAINING[0],
        (None, "dd"),
        ("", "ee"),
        ("no language given", None),
    ]
    return fit_language_model(make_df(spark, "text string, lang string", rows), ORDER)


@pytest.mark.parametrize("slice_bytes", [7, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, slice_bytes):
    monkeypatch.setattr(language_id, "_SLICE_BYTES", slice_bytes)
    texts = [
        "",
        "b",
        "ba",
        "",
        "zebra\0 😀",
        *(prose(77, 30, parts) for parts in SYLLABLES.values()),
        "",
    ]
    texts = [text.encode() for text in texts]
    assert list(model.trees) == list(SYLLABLES)
    for lang, bits in zip(model.trees, model.code_lengths(texts)):
        training_texts = [text.encode() for text, label in TRAINING if label == lang]
        assert bits == pytest.approx(
            [reference_code_length(training_texts, text) for text in texts]
        )


@pytest.mark.parametrize("start", [b"", b"ba", b"bane ri", b"xyz", b"xyzb"])
def test_next_byte_probabilities_sum_to_one(model, start):
    bits = model.code_lengths([start, *(start + bytes([byte]) for byte in range(256))])
    assert np.exp2(bits[:, :1] - bits[:, 1:]).sum(axis=1) == pytest.approx([1, 1, 1])


def test_classifies_unseen_text_and_marks_non_linguistic_text_undetermined(
    spark, model
):
    expected = {
        prose(500 + i, 25, SYLLABLES[lang]): lang
        for lang in SYLLABLES
        for i in range(20)
    }
    expected[prose(1, 2000, SYLLABLES["aa"]) + prose(2, 400_000, SYLLABLES["cc"])] = (
        "cc"
    )
    expected |= dict.fromkeys([None, "", " \t\n\r\v\f", "12 + 3 = 15 😀"], "und")
    corpus = documents(spark, [*enumerate(expected), *EDGE_CASE_DOCUMENTS])
    for text, (lang, score) in corpus.select(
        "text", identify_language(model)
    ).collect():
        assert lang == expected.get(text, lang)
        assert score == 0 if lang == "und" else 1 / 3 <= score <= 1
