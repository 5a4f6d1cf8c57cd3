"""Fingerprints of texts by consistent weighted sampling of their words.

Each sample draws one word of a text with a chance that follows its count, and
draws the same one for another text as often as their counts overlap. The share
of equal samples therefore estimates the generalised Jaccard similarity, the sum
of smaller counts over the sum of larger counts. The draws come from gamma and
uniform variables that a hash of the word and the sample's number fixes, so they
are computed once for each distinct word of many texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.chunks import ChunkCache, in_slices

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Samples of a fingerprint: a likeness then has a standard error of 0.0625 at most.
SAMPLES = 64
#: Words of many texts that are sampled together.
SLICE_WORDS = 1 << 19
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def _rotated(bits: np.ndarray, by: int) -> np.ndarray:
    return bits << np.uint64(by) | bits >> np.uint64(64 - by)


def _finished(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> np.uint64(33)) * PRIMES[1]
    bits = (bits ^ bits >> np.uint64(29)) * PRIMES[2]
    return bits ^ bits >> np.uint64(32)


def _seeds(count: int) -> np.ndarray:
    """XXH64 of the 32-bit numbers from 0, as ``xxhash64`` in SQL gives."""
    bits = np.uint64(42 + 4) + PRIMES[4] ^ np.arange(count, dtype=np.uint64) * PRIMES[0]
    return _finished(_rotated(bits, 23) * PRIMES[1] + PRIMES[2])


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The part of a 64-bit number's XXH64 that doesn't depend on the seed."""
    return _rotated(numbers * PRIMES[1], 31) * PRIMES[0]


def _hashed(spread: np.ndarray, seed: np.ndarray) -> np.ndarray:
    return _finished(_rotated(seed + (PRIMES[4] + np.uint64(8)) ^ spread, 27) * PRIMES[0] + PRIMES[3])


def _uniform(bits: np.ndarray, shift: int = 0) -> np.ndarray:
    """Numbers strictly between 0 and 1 from 31 bits of a hash."""
    return ((bits >> np.uint64(shift) & np.uint64(0x7FFFFFFF)).astype(np.float64) + 0.5) / float(1 << 31)


def _ranks(r: np.ndarray, log_c: np.ndarray, b: np.ndarray, t) -> np.ndarray:
    return ((np.clip(log_c - r * (t - b + 1), -1000.0, 20.0) + 1000.0) * float(1 << 20)).astype(np.int64)


def _drawn(terms: pa.Array, samples: int) -> pa.Array:
    """Fingerprints of texts given as lists of their words' hashes.

    With r and c from Gamma(2, 1) and b uniform, a word of weight w draws
    t = floor(ln w / r + b) and ranks by ln c - r (t - b + 1). A sample is a
    hash of the word of least rank and its t.
    """
    ends = terms.offsets.to_numpy()
    coded = terms.flatten().dictionary_encode()
    vocabulary = _spread(coded.dictionary.to_numpy().view(np.uint64))
    texts = np.repeat(np.arange(len(terms)), np.diff(ends))
    found, counts = np.unique(texts * len(vocabulary) + coded.indices.to_numpy(), return_counts=True)
    texts, words = np.divmod(found, max(len(vocabulary), 1))
    starts = np.flatnonzero(np.diff(texts, prepend=-1))
    sizes = np.diff(starts, append=len(texts))
    log_weights, repeated = np.log(counts), np.flatnonzero(counts > 1)
    often, of_often = words[repeated], log_weights[repeated]
    names, seeds = _hashed(vocabulary, np.array([42], np.uint64)), _seeds(3 * samples)[:, None]
    out = np.empty((len(terms), samples), ">u4")
    for k in range(samples if len(terms) else 0):
        first, second, third = (_hashed(vocabulary, seed) for seed in seeds[3 * k : 3 * k + 3])
        r = -np.log(_uniform(first) * _uniform(first, 32))
        log_c = np.log(-np.log(_uniform(second) * _uniform(second, 32)))
        b = _uniform(third)
        ranks = _ranks(r, log_c, b, 0)[words]
        ranks[repeated] = _ranks(r[often], log_c[often], b[often], np.floor(of_often / r[often] + b[often]))
        least = np.flatnonzero(ranks == np.repeat(np.minimum.reduceat(ranks, starts), sizes))
        of = words[least]
        t = np.floor(log_weights[least] / r[of] + b[of]).astype(np.int64).view(np.uint64)
        samples_drawn = _hashed(_spread(t), names[of]) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat(samples_drawn, np.flatnonzero(np.diff(texts[least], prepend=-1)))
    return pa.array([row.tobytes().hex() for row in out], pa.string())


def fingerprints(df: DataFrame, keys: Sequence[str], text_col: str = "text", samples: int = SAMPLES, clustered: bool = False) -> DataFrame:
    """``keys`` and ``fingerprint``: ``samples`` numbers of eight hexadecimal digits each.

    ``keys`` name a text; rows with equal keys count as one text. With
    ``clustered`` the rows of equal keys are known to lie in one partition by
    some of the keys, else they are brought together first. Either way the
    words never leave their partition. A null text counts as empty; a text
    without words has one empty word.
    """

    def draw(terms: pa.Array) -> pa.Array:
        ChunkCache.release()
        return in_slices(lambda part: _drawn(part, samples), terms, SLICE_WORDS)

    keys = list(keys)
    placed = df if clustered else df.repartition(*keys)
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), WORD_BREAK)
    terms = placed.select(*keys, F.transform(words, lambda word: F.xxhash64(word)).alias("terms"))
    whole = terms.groupBy(*keys).agg(F.flatten(F.collect_list("terms")).alias("terms"))
    return whole.select(*keys, F.arrow_udf(draw, "string").asNondeterministic()("terms").alias("fingerprint"))


def likeness(a, b, samples: int = SAMPLES):
    """Share of equal samples of two fingerprints, from 0 to 1."""
    same = [F.when(F.substring(a, 8 * k + 1, 8) == F.substring(b, 8 * k + 1, 8), 1.0).otherwise(0.0) for k in range(samples)]
    return sum(same[1:], same[0]) / samples
