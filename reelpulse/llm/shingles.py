"""Sets of word shingles as 64-bit hashes, computed for whole columns of texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every byte with A-Z as a-z, which bytes are white space, and the last powers that were needed."""
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return mix((letters + np.uint64(1)) * STEP), space, np.empty(0)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts that lie end to end in ``data``, and how many each text has."""
    letters, spaces, _ = _tables()
    space = spaces[data]
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    starts = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | border[:-1]))
    stops = np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | border[1:])) + 1
    # A word's hash is a polynomial in its bytes, built up in steps that all words take together.
    hashes, left, at = np.zeros(len(starts), np.uint64), np.arange(len(starts)), 0
    while len(left):
        hashes[left] = hashes[left] * STEP + letters[data[starts[left] + at]]
        at += 1
        left = left[stops[left] - starts[left] > at]
    counts = np.diff(np.searchsorted(starts, ends))
    return mix(hashes), counts


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted within it, and the offsets between texts.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer words than a shingle has them all as one
    shingle; one without words, or null, has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    sets, sizes = [], []
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        ends = offsets[first : last + 1] - offsets[first]
        hashes, counts = word_hashes(data[offsets[first] : offsets[last]], ends)
        joined, short = hashes.copy(), 0
        for k in range(1, words):
            joined[:-k] = mix(joined[:-k] * STEP + hashes[k:]) if len(hashes) > k else joined[:-k]
        for start, count in zip(np.cumsum(counts) - counts, counts):
            if count >= words:
                own = np.sort(joined[start : start + count - words + 1])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif count:
                own = hashes[start : start + 1]
                for k in range(1, count):
                    own = mix(own * STEP + hashes[start + k])
                own = mix(own + np.uint64(count))
            else:
                own = hashes[:0]
            sets.append(own)
            sizes.append(len(own))
        first = last
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.cumsum([0, *sizes])
