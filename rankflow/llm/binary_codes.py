"""Binary quantization of randomly rotated vectors, to estimate inner products with a known error.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (2024).
"""

import numpy as np

_WORD_BITS = 64


def code_bits(dimensions: int) -> int:
    """Return the code length in bits: ``dimensions`` rounded up to whole machine words."""
    return -(-dimensions // _WORD_BITS) * _WORD_BITS


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random map from ``dimensions`` to `code_bits`, preserving inner products."""
    samples = np.random.default_rng(seed).standard_normal(
        (code_bits(dimensions), dimensions)
    )
    q, r = np.linalg.qr(samples)
    return (q * np.sign(np.diag(r))).T


def normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by a power of two to avoid overflow and underflow."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponent)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and the correction factor of each rotated unit vector.

    The factor is the cosine similarity between a vector and its sign vector.
    """
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates between codes (rows) and rotated unit vectors (columns)."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    signs /= (factors * np.sqrt(signs.shape[1]))[:, None]
    return signs @ rotated.T.astype(np.float32)


def standard_errors(factors: np.ndarray, bits: int, cosine: float) -> np.ndarray:
    """Return the standard error of each code's estimates at the given cosine similarity."""
    tangents = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
    return tangents * np.sqrt((1 - cosine**2) / (bits - 1))
