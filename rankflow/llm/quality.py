"""A text quality classifier that compares compressed sizes under two zstandard dictionaries."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.blocks import apply_text_udf
from rankflow.llm.sampling import compute_text_metadata, fetch_texts, sample_by_label

_COMPRESSION_LEVEL = 3
# A dictionary helps only at the start of a frame, so every window of a text gets its own frame.
_WINDOW_BYTES = 512
# Short texts are noisy, so gains are smoothed towards the median with a prior of this many bytes.
_PRIOR_BYTES = 128
_CALIBRATION_STEP = 3


@dataclass(frozen=True)
class QualityModel:
    """One dictionary per class, and a logistic mapping from compression gain to probability."""

    good_dictionary: bytes
    bad_dictionary: bytes
    typical_gain: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def gains(self, texts: list[bytes]) -> np.ndarray:
        """Return the smoothed savings of the good dictionary over the bad one, per byte of text."""
        bytes_saved = _compute_compressed_sizes(
            texts, self.bad_dictionary
        ) - _compute_compressed_sizes(texts, self.good_dictionary)
        lengths = np.array([len(text) for text in texts])
        return (bytes_saved + self.typical_gain * _PRIOR_BYTES) / (
            lengths + _PRIOR_BYTES
        )

    def probabilities(self, texts: list[bytes]) -> pa.Array:
        """Return the probability that each text is good."""
        return pa.array(_logistic(self.slope * self.gains(texts) + self.intercept))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_sample_bytes: int = 24 << 20,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit a model on (doc_id, quality) labels, where 1 is good and 0 is bad.

    The sample is limited to ``max_examples`` distinct texts per class and ``max_sample_bytes`` in
    total. Two thirds of it train the dictionaries and the rest calibrates the score, weighted to
    match the class distribution of all labels. Other label values, null ids and empty texts are
    excluded from the sample; a text with both labels is used for both classes. If either class has
    no examples, the model always predicts the prior of the good class, or 0.5 without any labels.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "quality AS label")
        .where("label IN (0, 1)")
        .distinct()
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    good_prior = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
    labelled = compute_text_metadata(documents, "doc_id").join(valid_labels, "doc_id")
    sample = fetch_texts(
        documents, sample_by_label(labelled, max_examples, max_sample_bytes)
    )
    rows = sorted(
        sample.select("text_hash", "label", F.col("text").cast("binary")).collect()
    )
    bad, good = (
        [bytes(text) for _, label, text in rows if label == target] for target in (0, 1)
    )
    if not bad or not good:
        return QualityModel(
            b"", b"", intercept=float(np.log(good_prior / (1 - good_prior)))
        )
    return _fit_calibrated_model(good, bad, good_prior, dictionary_bytes)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is good. Null or empty texts use the median gain."""
    return apply_text_udf(model.probabilities, "double", text)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged and without a shuffle."""
    return documents.where(quality_score(model) >= min_score)


def _fit_calibrated_model(
    good: list[bytes], bad: list[bytes], good_prior: float, dict_size: int
) -> QualityModel:
    (good_train, good_holdout), (bad_train, bad_holdout) = _split_train_calibration(
        good
    ), _split_train_calibration(bad)
    model = QualityModel(
        _train_dictionary(good_train, dict_size),
        _train_dictionary(bad_train, dict_size),
    )
    holdout = good_holdout + bad_holdout
    counts = np.array([len(good_holdout), len(bad_holdout)])
    weights = np.repeat([good_prior, 1 - good_prior] / counts, counts) * len(holdout)
    median_gain = np.quantile(
        model.gains(holdout), 0.5, weights=weights, method="inverted_cdf"
    )
    model = replace(model, typical_gain=float(median_gain))
    targets = np.repeat([counts[0] + 1, 1] / (counts + 2), counts)
    slope, intercept = _fit_platt_scaling(model.gains(holdout), targets, weights)
    return replace(model, slope=slope, intercept=intercept)


def _split_train_calibration(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Split texts into training and calibration sets. If there is only one text, both use it."""
    train_texts = [text for i, text in enumerate(texts) if i % _CALIBRATION_STEP]
    return train_texts or texts, texts[::_CALIBRATION_STEP]


def _split_into_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + _WINDOW_BYTES]
        for start in range(0, len(text), _WINDOW_BYTES)
    ]


def _train_dictionary(texts: list[bytes], dict_size: int) -> bytes:
    """Train a dictionary, falling back to the raw examples if there are too few to train on."""
    windows = [window for text in texts for window in _split_into_windows(text)]
    try:
        return zstandard.train_dictionary(
            dict_size, windows, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b"", *texts])[:dict_size]


def _compute_compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_into_windows(text)))) for text in texts]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(
    gains: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit slope and intercept by Newton's method with step halving (Lin, Lin and Weng, 2007)."""
    features = np.column_stack([gains, np.ones(len(gains))])

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(50):
        probs = _logistic(features @ params)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        params = min(
            [params, *(params + step / 2**halvings for halvings in range(12))],
            key=log_loss,
        )
    return params.tolist()
