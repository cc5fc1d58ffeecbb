"""Texts as vectors of hashed letter trigrams, and small linear models."""

from __future__ import annotations

import numpy as np

BUCKETS = 4096
# Temporary copies of a matrix are made for so many rows at a time.
ROWS_AT_ONCE = 256
# Lower-cased UTF-8 bytes: ASCII other than letters counts as a space.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's trigrams occur in the whole text."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    letters = _LETTERS[raw]
    codes = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    codes = codes[codes != 0x202020]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def normalised(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; rows of zeros stay so."""
    length = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a multinomial logistic regression, by accelerated gradient
    descent; the last row is the intercept.  Classes weigh as they occur."""
    return fit_softmax_to(np.hstack([x, np.ones((len(x), 1), x.dtype)]), y, classes, steps, penalty)


def fit_softmax_to(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """``fit_softmax`` without a copy of ``x``, whose last column holds ones."""
    wanted = np.eye(classes, dtype=x.dtype)[y]
    weights = ahead = np.zeros((x.shape[1], classes), x.dtype)
    squares = [(x[i : i + ROWS_AT_ONCE] ** 2).sum(axis=1) for i in range(0, max(len(x), 1), ROWS_AT_ONCE)]
    rate = 2 / max(float(np.concatenate(squares).mean()), 1e-9)
    for step in range(steps):
        slope = x.T @ (softmax(x @ ahead) - wanted) / len(x) + penalty * ahead
        last, weights = weights, ahead - rate * slope
        ahead = weights + step / (step + 3) * (weights - last)
    return weights
