import numpy as np
import pytest

from rankflow.llm.quality import drop_low_quality, fit_quality_model, quality_score
from rankflow.llm.sampling import sample_by_label
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, collect_documents, prose
from tests.support.tables import make_df


def junk(seed, words):
    """Generate low-quality text using one of three corruption patterns."""
    tokens = prose(seed, words).split()
    return ["!! ".join(tokens).upper(), "### ".join(tokens), " | ".join(tokens)][
        seed % 3
    ]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (prose if i % 4 else junk)(i, 50 + i % 200)) for i in range(400)]
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    edge_case_labels = [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (901, 0),
        (902, 1),
        (12345, 1),
    ]
    return fit_quality_model(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_classifies_unseen_text_regardless_of_length(spark, model):
    good_rows = [
        (i, prose(i, words))
        for i, words in enumerate([2, 9, 40, 300, 100_000] * 3, 1000)
    ]
    bad_rows = [
        (i, junk(i, words))
        for i, words in enumerate([40, 300, 1000, 100_000] * 3, 2000)
    ]
    assert (
        collect_documents(
            drop_low_quality(documents(spark, good_rows + bad_rows), model)
        )
        == good_rows
    )


def test_weights_start_and_end_of_text_equally(model):
    texts = [
        prose(1, 5000),
        prose(1, 5000) + junk(1, 10_000),
        junk(1, 10_000) + prose(1, 5000),
    ]
    clean_gain, junk_suffix_gain, junk_prefix_gain = model.gains(
        [text.encode() for text in texts]
    )
    assert (
        junk_suffix_gain == pytest.approx(junk_prefix_gain, abs=0.01)
        and junk_suffix_gain < clean_gain
    )


def test_edge_case_documents_get_valid_probabilities(spark, model):
    scores = (
        documents(spark, EDGE_CASE_DOCUMENTS).select(quality_score(model)).collect()
    )
    assert all(0 <= score <= 1 for (score,) in scores)
    assert scores[0] == scores[1]


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    fitted_model = fit_quality_model(
        documents(spark, [(0, "a"), (1, "b")]), make_labels_df(spark, marks)
    )
    assert np.allclose(fitted_model.probabilities([b"", b"anything"]), expected)


def test_fits_with_one_example_per_class(spark):
    rows = [(0, junk(0, 200)), (1, prose(1, 200))]
    fitted_model = fit_quality_model(
        documents(spark, rows), make_labels_df(spark, [(0, 0), (1, 1)])
    )
    bad_score, good_score = fitted_model.probabilities(
        [text.encode() for _, text in rows]
    ).to_pylist()
    assert bad_score < 0.5 < good_score


def test_sample_respects_row_and_byte_limits(spark):
    rows = [("tiny", i, 1) for i in range(50)] + [
        ("large", i, 40) for i in range(50)
    ] * 2
    examples = make_df(
        spark, "label string, text_hash bigint, size int", [("large", -1, 101), *rows]
    )
    sample = sample_by_label(examples, max_rows=10, max_bytes=200)
    assert dict(sample.groupBy("label").count().collect()) == {"tiny": 10, "large": 2}
