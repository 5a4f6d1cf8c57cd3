"""Compute something once per distinct chunk of text instead of once per occurrence.

Running text repeats its words. When a computation never looks across the
place where white space follows a word (subword tokenizers don't), a text's
result is the sequence of its chunks' results. A chunk is a word with the white
space before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = re.compile(r"\s*\S+|\s+$")
#: White space that isn't a single space between two words, or characters on which definitions of white space differ.
IRREGULAR = r"^$|^[\s\x0b]|[\s\x0b]$|[\s\x0b] |[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SLICE_BYTES = 4 << 20
#: What remembering a chunk takes beside its characters and values, about.
ENTRY_BYTES = 200


def in_slices(compute: Callable[[pa.Array], pa.Array], column: pa.Array, most: int = SLICE_BYTES) -> pa.Array:
    """``compute`` over parts of a column with about ``most`` bytes of text or list items each, one row at least.

    Memory that the parts needed goes back to the system, since Spark keeps a
    worker for later stages.
    """
    lists = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    sizes = pc.fill_null(pc.list_value_length(column) if lists else pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    if len(starts) < 2:
        found = compute(column)
    else:
        found = pa.concat_arrays([compute(column.slice(i, j - i)) for i, j in zip(starts, [*starts[1:], len(column)])])
    pa.default_memory_pool().release_unused()
    return found


class ChunkCache:
    """Values of texts, put together from the values of their chunks.

    ``compute`` takes distinct chunks and returns a sequence of numbers for
    each, of the array type ``kind`` ("i" or "f"). Each text is read with
    ``lead`` before it, unless it is empty. ``split`` cuts texts with unusual
    white space into chunks.

    Chunks used last are remembered, but no more than ``most_bytes`` of them,
    whatever the vocabulary, and none longer than ``longest`` characters. Only
    the cache in use remembers anything: a process that goes on to another
    operator's texts forgets those of the one before.
    """

    in_use: ChunkCache | None = None

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[Sequence]],
        kind: str,
        lead: str = "",
        split: Callable[[str], list[str]] = CHUNK.findall,
        most_bytes: int = 64 << 20,
        longest: int = 64,
    ):
        self.compute, self.kind, self.lead, self.split = compute, kind, lead, split
        self.most_bytes, self.longest = most_bytes, longest
        self.forget()

    def forget(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.recent_bytes = 0

    @classmethod
    def release(cls) -> None:
        """Forget what this process remembers of other texts, before work that needs the room."""
        if cls.in_use:
            cls.in_use.forget()
            cls.in_use = None

    def _remember(self, key: str, value: bytes) -> None:
        """Keep a value for later; half of the room is for those used since the last change of generation."""
        size = len(key) + len(value) + ENTRY_BYTES
        if len(key) <= self.longest and self.recent_bytes + size <= self.most_bytes // 2:
            self.recent[key] = value
            self.recent_bytes += size

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' values in order, and the offsets between texts. Null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        odd = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False)
        if not len(texts):
            return np.empty(0, self.kind), np.zeros(1, np.int64)
        parts = []
        if not odd.all():
            parts.append((~odd, *self._values(*self._plain_keys(texts.filter(pa.array(~odd))))))
        if odd.any():
            cut = [[f" {c}" for c in self.split(self.lead + t)] if t else [] for t in texts.filter(pa.array(odd)).to_pylist()]
            keys = pa.array([c for t in cut for c in t], pa.large_string())
            parts.append((odd, *self._values(keys, np.cumsum([0, *map(len, cut)]))))
        if len(parts) == 1:
            return parts[0][1:]
        lengths = np.zeros(len(texts), np.int64)
        for rows, _, ends in parts:
            lengths[rows] = np.diff(ends)
        out = np.empty(lengths.sum(), parts[0][1].dtype)
        for rows, values, _ in parts:
            out[np.repeat(rows, lengths)] = values
        return out, np.cumsum([0, *lengths])

    def _plain_keys(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Keys leave out the space before a chunk; one that starts with a space holds its chunk as it is."""
        words = pc.split_pattern(texts, " ")
        keys, starts = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
        if self.lead != " ":
            first = np.zeros(len(keys), bool)
            first[starts[:-1]] = True
            first = pa.array(first)
            lead = pa.scalar(f" {self.lead}", pa.large_string())
            heads = pc.binary_join_element_wise(lead, keys.filter(first), pa.scalar("", pa.large_string()))
            keys = pc.replace_with_mask(keys, first, heads)
        return keys, starts

    def _values(self, keys: pa.Array, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if ChunkCache.in_use is not self:
            ChunkCache.release()
            ChunkCache.in_use = self
        if self.recent_bytes > self.most_bytes // 4:
            self.older, self.recent, self.recent_bytes = self.recent, {}, 0
        coded = keys.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        each = [self.recent.get(key) for key in distinct]
        missing = []
        for i, value in enumerate(each):
            if value is None:
                each[i] = value = self.older.get(distinct[i])
                if value is None:
                    missing.append(i)
                else:
                    self._remember(distinct[i], value)
        for first in range(0, len(missing), 20_000):
            part = missing[first : first + 20_000]
            found = self.compute([k[1:] if k[:1] == " " else f" {k}" for k in map(distinct.__getitem__, part)])
            for i, values in zip(part, found):
                each[i] = array(self.kind, values).tobytes()
                self._remember(distinct[i], each[i])
        dtype = np.dtype(self.kind)
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // dtype.itemsize
        lists = pa.LargeListArray.from_arrays(np.cumsum([0, *lengths]), pa.array(np.frombuffer(b"".join(each), dtype)))
        taken = lists.take(coded.indices)
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[starts]


class ChunkTable(ChunkCache):
    """A ``ChunkCache`` for vocabularies of millions of chunks: it keeps them in Arrow arrays and takes no Python step for each.

    ``compute`` takes keys, chunks without the space before them or any other
    chunk with an extra space, and returns a large list for each. Once they
    take ``most_bytes``, only those of the texts at hand are remembered.
    """

    def forget(self) -> None:
        self.keys = pa.array([], pa.large_string())
        self.lists = pa.array([], pa.large_list(pa.from_numpy_dtype(self.kind)))

    def _values(self, keys: pa.Array, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if ChunkCache.in_use is not self:
            ChunkCache.release()
            ChunkCache.in_use = self
        coded = keys.dictionary_encode()
        places = pc.index_in(coded.dictionary, value_set=self.keys)
        new = places.is_null()
        missing = coded.dictionary.filter(new)
        lists = pa.concat_arrays([self.lists, self.compute(missing)])
        places = pc.replace_with_mask(places, new, pa.array(np.arange(len(self.keys), len(lists), dtype=np.int32)))
        known = pa.concat_arrays([self.keys, missing])
        self.keys, self.lists = known, lists
        for only in (places, places.filter(pc.less_equal(pc.binary_length(coded.dictionary), self.longest)), places.slice(0, 0)):
            if self.keys.nbytes + self.lists.nbytes <= self.most_bytes:
                break
            self.keys, self.lists = known.take(only), lists.take(only)
        taken = lists.take(places.take(coded.indices))
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[starts]
