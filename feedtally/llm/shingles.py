"""Word shingles of texts as 64-bit hashes, computed for many rows at once.

Words are runs of anything but ASCII white space; letters A-Z are lower-cased first. Hashes do not
depend on the process, so every executor gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .arrow import row_slices, text_buffer

_RANDOM = np.random.default_rng(20210127)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones * np.uint64(_BASE), ones * np.uint64(pow(_BASE, -1, 2**64))
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each row has."""
    inside = ~_SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    starting, ending = bounds[:-1], bounds[1:]
    filled = starting < ending
    before[starting[filled]] = False
    after = np.concatenate([inside[1:], [False]])
    after[ending[filled] - 1] = False
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    words = mix((total[last + 1] - total[first]) * down[first])
    return words, np.diff(np.searchsorted(first, bounds))


def _shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's shingles in order, and how many each row has."""
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(begins, sizes)
    held = np.repeat(np.minimum(counts, width), sizes)
    total = held.astype(np.uint64)
    for k in range(width):
        total += np.where(k < held, padded[at + k] * _PLACE[k], np.uint64(0))
    return mix(total), sizes


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of rows: the first row, the rows' distinct shingle hashes (ascending within each
    row) and how many each row has.

    A row with fewer words than ``width`` has its whole word sequence as one shingle; a row
    without words, or null, has none.
    """
    data, bounds = text_buffer(column)
    for first, last in row_slices(bounds):
        part = bounds[first : last + 1]
        words, counts = _word_hashes(data[part[0] : part[-1]], part - part[0])
        hashes, sizes = _shingles(words, counts, width)
        ends = np.cumsum(sizes)
        for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[(ends - sizes)[sizes > 0]] = True
        kept = np.concatenate([[0], np.cumsum(new)])
        yield first, hashes[new], kept[ends] - kept[ends - sizes]
