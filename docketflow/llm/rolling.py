"""Polynomial hashes of substrings, computed for a whole byte string at once.

A prefix hash is the sum of per-byte random numbers times growing powers of an
odd base, modulo 2**64.  The base has an inverse, so the hash of any substring
comes from two prefixes without looking at its bytes again.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1), kept for the next text."""
    if len(_powers[base]) < n:
        steps = np.full(1 << int(n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every prefix of a byte array, the empty one first."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def substring_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end] for arrays of starts and ends, well mixed."""
    return mixed((prefixes[ends] - prefixes[starts]) * _power(_INVERSE, len(prefixes))[starts])


def window_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all substrings of one length, in order of their start."""
    n = max(len(prefixes) - length, 0)
    return mixed((prefixes[length:] - prefixes[:n]) * _power(_INVERSE, n)) if n else np.zeros(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
