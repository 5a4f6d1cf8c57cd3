"""Jobs over a tables folder: each applies one operator to a whole table.

The folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import exact_copies as copies
from reelpulse.llm import language, mixing, page_text, sentencepieces, token_files, warc
from reelpulse.llm import near_copies as near
from reelpulse.llm import nearest_vectors as vectors
from reelpulse.session import checkpoint_root, workspace
from reelpulse.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the document that stays for its text and how many share it."""
    found = copies.exact_copies(_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size in words and how many of them the mix of sources takes."""
    checkpoint_root(spark)
    sizes = mixing.document_sizes(_table(spark, tables_dir, "documents"), "doc_id", "text", "source").checkpoint()
    plan = mixing.mix_plan(sizes)
    return sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * mixing.times_taken(sizes["hash"], plan)).alias("taken"),
    )


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _list_digests(lists: pa.Array) -> pa.Array:
    values, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy()
    ends = ends - ends[0]
    return pa.array([hashlib.sha256(values[i:j]).hexdigest() for i, j in zip(ends, ends[1:])], pa.string())


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and the digest of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = _table(spark, tables_dir, "documents").select("doc_id", sentencepieces.encode("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_list_digests, "string")("ids").alias("ids_sha256"),
        F.sha2(sentencepieces.decode("ids", model), 256).alias("decoded_sha256"),
    )


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as token ids, then return each one's place, length and checksum from the files."""
    path = workspace(spark, "token_files")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    stored = token_files.read_tokens(spark, path)
    return token_files.with_starts(stored.select("file", "doc_id", "n_tokens", token_files.checksums("tokens").alias("ids_crc32")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language and the prediction's probability.

    One document in five, by a checksum of its id, is held out of the training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _table(spark, tables_dir, "documents")
    model = language.train(documents.filter(~held_out), tokenizer_file("piece_bpe_32k.model"))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the group of near copies it belongs to, by pairs of neighbouring words."""
    found = near.near_copies(_table(spark, tables_dir, "documents"), words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads of 100 bytes or more only once, and list the records read back."""
    folder = workspace(spark, "page_archive")
    pages = _table(spark, tables_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"), F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest")
    )
    long = pages.filter(F.octet_length("payload") >= 100)
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    revisit = F.when(F.col("page_id") != F.col("first"), F.col("first").cast("string"))
    records = pages.join(firsts, "digest", "left").select(F.col("page_id").cast("string").alias("record_id"), "url", revisit.alias("refers_to"), "payload")
    return warc.read_warc(warc.write_warc(records, folder)).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    return _table(spark, tables_dir, "pages").select("page_id", "url", page_text.visible_text(F.col("html")).alias("text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For one vector in twenty, the 20 others with the largest inner products, out of all."""
    rows = _table(spark, tables_dir, "embeddings")
    return vectors.nearest_vectors(rows, rows.filter("vec_id % 20 = 0"), k=20).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
