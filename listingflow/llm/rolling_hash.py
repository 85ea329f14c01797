"""Prefix polynomial hashes over bytes, modulo 2**64: any stretch is hashed from two prefix values."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers, kept for the next call."""
    have = _powers[base]
    while len(have) < count:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:count]


def prefixes(data: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of an array of bytes, the empty one first."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(data)), out=out[1:])
    return out


def stretches(prefix: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[begin:end], the same for equal stretches wherever they lie."""
    return (prefix[ends] - prefix[begins]) * _powers_of(_INVERSE, len(prefix))[begins]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
