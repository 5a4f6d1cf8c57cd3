"""SentencePiece encoding of whole texts by backtracking, and decoding.

A merge-type (BPE) model defines its result by merges in order of score. The
same result comes from one pass over the text: take the longest piece, check
that it can stand beside the piece before it, and on failure go on with shorter
pieces or step back. Two pieces can stand side by side when merging their joint
text gives them back. Positions that failed are marked and never tried again,
which keeps the work linear in the length of the text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelpulse.llm.chunks import ChunkCache, in_slices

SPACE = "▁"


class PieceEncoder:
    """Encodes text with the pieces of a BPE model with byte fallback.

    The model must keep its text as it is (identity normalisation with a
    space put before it), and none of its pieces may have a space after
    another character; other models are refused.
    """

    def __init__(self, model_file: str, remembered_pairs: int = 300_000):
        self.model = model = _model(model_file)
        self.size = size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if model.unk_id() in self.bytes or any(SPACE in p.lstrip(SPACE) or "\0" in p for p in self.ids):
            raise ValueError(f"{model_file}: only BPE models with byte fallback and pieces within words are supported")
        self.pairs: dict[int, bool] = {}
        self.remembered_pairs = remembered_pairs
        # Built over reversed pieces and run over reversed text, it finds the longest piece at each start.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece[::-1])
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """The model's definition: join the neighbours with the best score, the first of equals, until none are left."""
        parts, scores = list(text), self.scores
        found = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
        while (best := max((s for s in found if s is not None), default=None)) is not None:
            i = found.index(best)
            if len(parts) == 2:
                self.halves.setdefault(text, (parts[0], parts[1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i:
                found[i - 1] = scores.get(parts[i - 1] + parts[i])
            if i < len(found):
                found[i] = scores.get(parts[i] + parts[i + 1])
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two pieces, given by id, gives both back."""
        key = left * self.size + right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= self.remembered_pairs:
                self.pairs.clear()
            known = self.pairs[key] = self._stay_apart(self.model.id_to_piece(left), self.model.id_to_piece(right))
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Undo the merges next to the border, the last one first, and look for one across it that would have come before."""
        scores, halves, undone, pair = self.scores, self.halves, float("-inf"), (left, right)
        while (across := scores.get(left + right, float("-inf"))) <= undone:
            ends = scores[left] if len(left) > 1 else None, scores[right] if len(right) > 1 else None
            if across == undone != float("-inf") or ends[0] == ends[1] is not None:
                # Among equal scores the order in the text decides.
                return self.merge("".join(pair)) == [*pair]
            if ends == (None, None):
                return True
            if ends[1] is None or ends[0] is not None and ends[0] < ends[1]:
                undone, left = ends[0], halves[left][1]
            else:
                undone, right = ends[1], halves[right][0]
        return False

    def find(self, text: str) -> list[int]:
        """Ids of the pieces of a text in which ``▁`` stands for a space.

        A character outside the vocabulary stands alone, as minus its code point less one.
        """
        n, ids, pairs, size = len(text), self.ids, self.pairs, self.size
        longest = bytearray(n + 1)
        for end, length in self.automaton.iter(text[::-1]):
            if length > longest[n - 1 - end]:
                longest[n - 1 - end] = length
        failed, found, pos, last = bytearray(n + 1), [], 0, -1
        length = longest[0]
        while pos < n:
            if not longest[pos]:
                last = -1 - ord(text[pos])
                found.append(last)
                pos += 1
                length = longest[pos]
                continue
            while length:
                end = pos + length
                if not failed[end] and (piece := ids.get(text[pos:end])) is not None:
                    if last < 0 or pairs.get(last * size + piece) or self.compatible(last, piece):
                        found.append(piece)
                        pos, last, length = end, piece, longest[end]
                        break
                length -= 1
            else:
                failed[pos] = 1
                length = len(self.model.id_to_piece(found.pop()))
                pos -= length
                length -= 1
                last = found[-1] if found else -1
        return found

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text as it is: nothing is put before it, and no begin or end ids are added."""
        # One pass over all texts, kept apart by a character outside the vocabulary.
        found, out, start = self.find("".join(f"{t}\0" for t in texts).replace(" ", SPACE)), [], 0
        for text in texts:
            end = found.index(-1, start)
            for _ in range(text.count("\0")):
                end = found.index(-1, end + 1)
            ids, start = found[start:end], end + 1
            if ids and min(ids) < 0:
                ids = [x for i in ids for x in ([i] if i >= 0 else map(self.bytes.__getitem__, chr(-1 - i).encode()))]
            out.append(ids)
        return out


@lru_cache(maxsize=1)
def _model(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=1)
def _cache(model_file: str) -> tuple[PieceEncoder, ChunkCache]:
    encoder = PieceEncoder(model_file)
    chunks = ChunkCache(encoder.encode_all, "i", lead=" ", split=re.compile(r" *[^ ]+| +$").findall)
    return encoder, chunks


def piece_ids(texts: pa.Array, model_file: str) -> pa.ListArray:
    """Ids of each text with the model's begin and end ids. Null counts as empty."""
    encoder, chunks = _cache(model_file)
    values, ends = chunks(texts)
    ends = ends + 2 * np.arange(len(ends))
    out, inner = np.empty(ends[-1], np.int32), np.ones(ends[-1], bool)
    inner[ends[:-1]] = inner[ends[1:] - 1] = False
    out[ends[:-1]], out[ends[1:] - 1], out[inner] = encoder.model.bos_id(), encoder.model.eos_id(), values
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(out))


def encode(text, model_file: str):
    """Column of the ids (``array<int>``) of each whole text, with begin and end ids.

    Equal to what the sentencepiece library gives without sampling. A null
    text counts as empty and has only the begin and the end id.
    """
    ids = F.arrow_udf(lambda texts: in_slices(lambda part: piece_ids(part, model_file), texts), "array<int>")
    # Spark repeats a deterministic function for every use of its result.
    return ids.asNondeterministic()(text)


def decode(ids, model_file: str):
    """Column of the text that each row's ids stand for; null ids give an empty text."""

    def texts(part: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(part), 0).to_pylist()
        values = iter(part.flatten().to_numpy(zero_copy_only=False).tolist())
        lists = [list(islice(values, n)) for n in lengths]
        return pa.array(_model(model_file).decode(lists, num_threads=1), pa.string())

    return F.arrow_udf(lambda column: in_slices(texts, column, 1 << 19), "string")(ids)
