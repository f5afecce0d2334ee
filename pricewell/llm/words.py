"""Words of many texts at once, as arrays of positions and 64-bit hashes.

A word is a maximal run of bytes other than space and the control characters
9 to 13; A-Z count as a-z. Both rules concern ASCII only, so they can be
applied to the UTF-8 bytes of an Arrow column without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.Generator(np.random.PCG64(20240607))
_LETTER = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]


@dataclass
class Words:
    """Words of consecutive texts. ``text``: index of each word's text; ``start`` and
    ``end``: byte positions in ``data``; ``hash``: of the lower-cased word;
    ``counts``: words per text; ``first``: each text's first byte in ``data``."""

    data: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray
    _sums: np.ndarray
    _scale: np.ndarray

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes, distinct from whole words' hashes."""
        return _mix((self._sums[np.minimum(self.start + length, self.end)] - self._sums[self.start]) * self._scale + np.uint64(length))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def pieces(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``, with their first row."""
    lengths = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0)).astype(np.int64)
    group = np.cumsum(lengths) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def find_words(texts: pa.Array) -> Words:
    """The words of a string column; null texts have none."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts]) if texts.offset else texts
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = (np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8))[offsets[0]:offsets[-1]]
    first = offsets - offsets[0]
    space = _SPACE[data]
    before = np.concatenate([[True], space])
    before[first] = True
    start = np.flatnonzero(before[:-1] & ~space)
    after = np.concatenate([space, [True]])
    after[first] = True
    end = np.flatnonzero(after[1:] & ~space) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _powers(_BASE, len(data)), out=sums[1:])
    scale = _powers(pow(_BASE, -1, 2**64), len(data))[start]
    text = np.searchsorted(first, start, "right") - 1
    return Words(data, first[:-1], text, start, end, _mix((sums[end] - sums[start]) * scale),
                 np.bincount(text, minlength=len(texts)), sums, scale)
