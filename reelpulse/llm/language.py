"""Language identification by unigram piece models summed over all segmentations.

Every language has a probability for each piece of one fixed public
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, found with the forward algorithm, so no single segmentation has to be
right. Expectation maximisation learns the probabilities from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelpulse.llm.chunks import ChunkCache, in_slices

UNDETERMINED = "und"
#: Keeps products of probabilities within the range of a double: about one over the probability of a character.
PER_CHARACTER = 16.0
#: Characters after which sums over a longer word are scaled anew: few enough for the range of a double where every character is rare.
BLOCK = 32
#: Characters in which pieces are looked for at a time; a longer word is read whole.
SLICE_CHARACTERS = 1 << 18


class Vocabulary:
    """Finds all pieces in words; the last index stands for characters without a piece."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        pieces = {model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
        pieces = sorted(p for p in pieces if p == p.lower())
        self.lengths = np.array([*map(len, pieces), 1])
        self.size = len(self.lengths)
        #: A piece reaches back into one earlier block at most.
        self.block = max(BLOCK, int(self.lengths.max()))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    def matches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where words start in their joint text (and its end), and start, end and index of every piece, by distance from the word's start."""
        text, size = "".join(f"{w}\0" for w in words), self.size
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        coded = np.fromiter((end * size + piece for end, piece in self.automaton.iter(text)), np.int64)
        ends, pieces = coded // size + 1, coded % size
        alone = np.ones(len(text) + 1, bool)
        alone[0] = alone[starts[1:]] = False
        alone[ends[self.lengths[pieces] == 1]] = False
        alone = np.flatnonzero(alone)
        ends, pieces = np.concatenate([ends, alone]), np.concatenate([pieces, np.full(len(alone), size - 1)])
        depth = ends - starts[np.searchsorted(starts, ends, "left") - 1]
        order = np.lexsort((ends, depth))
        ends, pieces = ends[order], pieces[order]
        return starts, ends - self.lengths[pieces], ends, pieces

    def forward(self, words: list[str], weights: np.ndarray, keep_shares: bool = False) -> tuple[np.ndarray, tuple]:
        """Scaled probability of every beginning of every word (rows: places in the joint text) under each language.

        Sums start anew at 1 after each ``block`` characters of a word; the
        logarithm of what they had reached is added to its row of ``logs``.
        Returns the sums and ``starts``, ``logs``, the pieces' ``begin``,
        ``end`` and index and, on request, the share of the sum at its end that
        comes through each piece.
        """
        starts, begin, end, piece = self.matches(words)
        sums = np.zeros((starts[-1] + 1, weights.shape[1]))
        sums[starts[:-1]] = 1
        logs, factors = np.zeros((len(words), weights.shape[1])), np.ones((len(words), weights.shape[1]))
        shares = np.empty((len(piece), weights.shape[1])) if keep_shares else None
        word = np.searchsorted(starts, end, "left") - 1
        depth = end - starts[word]
        cuts = np.flatnonzero(np.diff(depth, prepend=0, append=0))
        for i, j in zip(cuts, cuts[1:]):
            places, into = np.flatnonzero(np.diff(end[i:j], prepend=-1)), int(depth[i]) % self.block
            flows = sums[begin[i:j]] * weights[piece[i:j]]
            if 0 < into < depth[i]:
                earlier = np.flatnonzero(self.lengths[piece[i:j]] > into)
                flows[earlier] *= factors[word[i:j][earlier]]
            reached = np.add.reduceat(flows, places)
            if keep_shares:
                shares[i:j] = flows / np.repeat(reached, np.diff(places, append=j - i), 0)
            if not into:
                ended = word[i:j][places]
                logs[ended] += np.log(reached)
                factors[ended] = 1 / reached
                reached = 1.0
            sums[end[i:j][places]] = reached
        return sums, (starts, logs, begin, end, piece, shares)

    def log_totals(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Logarithm of every word's scaled probability under each language."""
        sums, (starts, logs, *_) = self.forward(words, weights)
        return logs + np.log(sums[starts[1:] - 1])

    def expected(self, words: list[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of every piece by language, given how often each language has each word.

        From a word's end backwards, the uses of each place are dealt out to
        the pieces that end there by their shares.
        """
        sums, (starts, _, begin, end, piece, shares) = self.forward(words, weights, keep_shares=True)
        uses = np.zeros_like(sums)
        uses[starts[1:] - 1] = counts
        depth = end - starts[np.searchsorted(starts, end, "left") - 1]
        cuts = np.flatnonzero(np.diff(depth, prepend=0, append=0))[::-1]
        for j, i in zip(cuts, cuts[1:]):
            shares[i:j] *= uses[end[i:j]]
            # Pieces with one end have different beginnings.
            uses[begin[i:j]] += shares[i:j]
        return np.stack([np.bincount(piece, shares[:, k], self.size) for k in range(weights.shape[1])], 1)


def _slices(words: list[str]) -> Iterator[slice]:
    """Parts of a list with about ``SLICE_CHARACTERS`` characters each."""
    cuts = np.flatnonzero(np.diff(np.cumsum([*map(len, words)]) // SLICE_CHARACTERS, prepend=-1, append=-1))
    return map(slice, cuts, cuts[1:])


@lru_cache(maxsize=1)
def _vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of pieces (rows) in each language (columns)."""

    model_file: str
    languages: tuple[str, ...]
    probabilities: bytes

    def weights(self) -> np.ndarray:
        """Probabilities times the scale of each piece's length."""
        p = np.frombuffer(self.probabilities).reshape(-1, len(self.languages))
        return p * PER_CHARACTER ** _vocabulary(self.model_file).lengths[:, None]


def _normalised(counts: np.ndarray) -> np.ndarray:
    """Smooth counts with the mean of all languages, so that no piece is impossible in any."""
    shares = (counts + 1e-3) / (counts + 1e-3).sum(0)
    return 0.95 * shares + 0.05 * shares.mean(1, keepdims=True)


def train(
    df: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 1000, rounds: int = 3
) -> LanguageModel:
    """Learn a model from labelled rows.

    About ``rows_per_language`` rows of each language are used, chosen by a
    hash of their text; this bounds the work. Words are counted by Spark, and
    each round adds up expected piece counts over those words. Rows without a
    label or text are left out; without any labelled row every text is
    undetermined.
    """
    rows = df.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel(model_file, (), b"")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | ((F.col("lang") == name) & (draw < int(1_000_000 * rows_per_language / size) + 1))
    word = F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")
    words = rows.filter(chosen).select("lang", word).filter(F.length("word") > 0).groupBy("word", "lang").count().persist()
    model = None
    try:
        for _ in range(rounds + 1):
            counts = np.zeros((_vocabulary(model_file).size, len(languages)))
            found = words.mapInArrow(_expected_counts(model_file, languages, model), "piece int, lang int, uses double")
            for r in found.groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toLocalIterator():
                counts[r["piece"], r["lang"]] = r["uses"]
            model = LanguageModel(model_file, languages, _normalised(counts).tobytes())
    finally:
        words.unpersist()
    return model


def _expected_counts(model_file: str, languages: tuple[str, ...], model: LanguageModel | None):
    """Per task: expected uses of pieces; at first, every piece found in a word counts as used."""

    def sums(batches):
        vocabulary, total = _vocabulary(model_file), 0
        for batch in batches:
            every = [f" {w}" for w in batch.column("word").to_pylist()]
            found = np.zeros((len(every), len(languages)))
            found[np.arange(len(every)), pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy()] = batch.column("count").to_numpy()
            for part in _slices(every):
                words, counts = every[part], found[part]
                if model:
                    total = total + vocabulary.expected(words, counts, model.weights())
                else:
                    starts, _, end, piece = vocabulary.matches(words)
                    uses = counts[np.searchsorted(starts, end, "left") - 1]
                    total = total + np.stack([np.bincount(piece, uses[:, k], vocabulary.size) for k in range(len(languages))], 1)
        if not isinstance(total, int):
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(total[piece, lang])], ["piece", "lang", "uses"])

    return sums


@lru_cache(maxsize=1)
def _scores(model: LanguageModel) -> ChunkCache:
    vocabulary, weights = _vocabulary(model.model_file), model.weights()

    def score(chunks: list[str]) -> np.ndarray:
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        logs = np.concatenate([vocabulary.log_totals(chunks[part], weights) for part in _slices(chunks)])
        return (logs - np.log(PER_CHARACTER) * lengths[:, None]).astype("f")

    return ChunkCache(score, "f", lead=" ")


def identify(text, model: LanguageModel):
    """Column ``struct<lang: string, score: double>`` for whole texts.

    ``score`` is the language's probability given the text, all languages being
    equally likely beforehand. A text that is null or has no letter is ``und``
    with score 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        k = len(model.languages)
        values, ends = _scores(model)(pc.utf8_lower(texts))
        sums = np.concatenate([np.zeros((1, k)), np.cumsum(values.reshape(-1, k), 0, dtype=float)])
        logs = sums[ends[1:] // k] - sums[ends[:-1] // k]
        shares = np.exp(logs - logs.max(1, keepdims=True))
        shares /= shares.sum(1, keepdims=True)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        lang = pc.if_else(known, pa.array(model.languages).take(pa.array(shares.argmax(1))), UNDETERMINED)
        return pa.StructArray.from_arrays([lang, pc.if_else(known, pa.array(shares.max(1)), 0.0)], ["lang", "score"])

    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    found = F.arrow_udf(lambda texts: in_slices(predict, texts), "struct<lang: string, score: double>")
    return found.asNondeterministic()(text)
