"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over their whole range."""
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted by hash.

    Words are split at ASCII white space after lower-casing A-Z.  A text of
    fewer words is one shingle as a whole; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < width:
        return np.array([xxh64_intdigest(b" ".join(words), 7)] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = hashes[: len(words) - width + 1].copy()
    for k in range(1, width):
        runs = mix(runs * _ODD) + hashes[k : len(words) - width + 1 + k]
    return np.unique(mix(runs))
