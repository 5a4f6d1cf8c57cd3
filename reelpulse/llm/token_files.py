"""Token ids stored as Parquet lists, readable by column and by range.

A row holds a document's id, its number of tokens and the tokens themselves.
Token lists are dictionary-encoded, the two numbers delta-encoded; row groups
and pages are kept small enough for their statistics to be useful, so a reader
that wants a few documents or only their lengths touches little of a file.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.chunks import ChunkTable, in_slices

PARQUET = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}


#: Bytes of text encoded at once, and of words remembered: looking words up costs less in large parts.
SLICE_BYTES, REMEMBERED_BYTES = 8 << 20, 64 << 20
#: Words encoded as one text, and texts encoded at once: the tokenizer needs about a hundred times a text's room.
WORDS_TOGETHER, TEXTS_TOGETHER = 1000, 64


class WordEncoder:
    """Ids of single words at the price of running text.

    Many words are encoded as one text. As a byte-level token stands for a known
    number of bytes, the words' ends show which ids belong to which.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        added = self.tokenizer.get_added_tokens_decoder()
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token.encode()) if i in added else len(token)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """A list of ids for each key of a ``ChunkTable``."""
        alone = pc.starts_with(keys, " ").to_numpy(zero_copy_only=False)
        words = keys.filter(pa.array(~alone))
        ids, ends = self._together(words)
        if ends is None:
            alone[:] = True
            ids, ends = np.empty(0, np.int32), np.empty(0, np.int64)
        each = self._encode([k[1:] if k[:1] == " " else f" {k}" for k in keys.filter(pa.array(alone)).to_pylist()])
        both = pa.LargeListArray.from_arrays(
            np.cumsum([0, *np.diff(ends, prepend=0), *map(len, each)], dtype=np.int64), pa.array(np.concatenate([ids, *each]).astype(np.int32, copy=False))
        )
        order = np.empty(len(keys), np.int64)
        order[np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])] = np.arange(len(keys))
        return both.take(pa.array(order))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = (texts[i : i + TEXTS_TOGETHER] for i in range(0, len(texts), TEXTS_TOGETHER))
        return [np.array(e.ids, np.int32) for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray | None]:
        """Ids of all words with a space before each, and where each word's end; no ends if a token spans two words."""
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        borders = pa.array([*range(0, len(words), WORDS_TOGETHER), len(words)], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(borders, words.cast(pa.string())), " ")
        ids = np.concatenate(self._encode([f" {text}" for text in joined.to_pylist()]))
        ends = np.cumsum(self.widths[ids])
        stops = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        last = np.searchsorted(ends, stops)
        whole = len(ends) and ends[-1] == stops[-1] and (ends[last] == stops).all()
        return ids, last + 1 if whole else None


@lru_cache(maxsize=1)
def _cache(tokenizer_file: str, special_as_text: bool) -> ChunkTable:
    return ChunkTable(WordEncoder(tokenizer_file, special_as_text), "i", most_bytes=REMEMBERED_BYTES)


def token_lists(texts: pa.Array, tokenizer_file: str, end_id: int, special_as_text: bool = False) -> pa.ListArray:
    """Ids of each text and ``end_id`` after them. Null counts as empty."""
    values, ends = _cache(tokenizer_file, special_as_text)(texts)
    ends = ends + np.arange(len(ends))
    out, inner = np.full(ends[-1], end_id, np.int32), np.ones(ends[-1], bool)
    inner[ends[1:] - 1] = False
    out[inner] = values
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(out))


def write_tokens(
    df: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    special_as_text: bool = False,
) -> None:
    """Encode every whole text with a byte-level BPE tokenizer and store the ids in order of ``id_col``.

    Texts are range-partitioned by id and encoded afterwards, so ids are never
    shuffled. A special token's string inside a text becomes that token, as in
    the tokenizers library, or ordinary text with ``special_as_text``. Null ids
    come first; an empty table gives files without rows.
    """
    encode = F.arrow_udf(lambda texts: in_slices(lambda part: token_lists(part, tokenizer_file, end_id, special_as_text), texts, SLICE_BYTES), "array<int>")
    options = PARQUET | {"parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes)}
    (
        df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", encode.asNondeterministic()("text").alias("tokens"))
        .select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")
        .write.options(**options)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``tokens`` and the ``file`` of each document; only selected columns are read."""
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"))


def checksums(tokens):
    """Column of the CRC-32 of each row's ids as little-endian 32-bit integers."""

    def of(lists: pa.Array) -> pa.Array:
        values, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy()
        ends = ends - ends[0]
        return pa.array([zlib.crc32(values[i:j]) for i, j in zip(ends, ends[1:])], pa.int64())

    return F.arrow_udf(of, "long")(tokens)


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``: how many tokens stand before a document in the whole series.

    Sums within files come first, so the only window over everything sees one
    row per file.
    """
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("in_file"), F.min("doc_id").alias("first_id"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before_file"))
    others = [c for c in documents.columns if c not in ("doc_id", "file")]
    earlier = Window.partitionBy("file").orderBy("doc_id", *others).rowsBetween(Window.unboundedPreceding, -1)
    within = documents.withColumn("in_file_before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return within.join(offsets, "file").select(
        "doc_id", (F.col("before_file") + F.col("in_file_before")).alias("start"), *others
    )
