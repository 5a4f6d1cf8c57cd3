"""Prepare the documents of a tables folder for training: identify, deduplicate, mix and tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import language, mixing, sentencepieces
from reelpulse.llm.exact_copies import exact_copies
from reelpulse.llm.jobs import tokenizer_file
from reelpulse.llm.near_copies import near_copies
from reelpulse.llm.selection import keep_rows
from reelpulse.session import workspace


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or below even odds go.

    Where no document has a language label, none can be learned, and only those
    without letters go.
    """
    model = language.train(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language.identify(F.col("text"), model).alias("found"))
    return found.filter((F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= 0.5)).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return keep_rows(docs, exact_copies(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return keep_rows(docs, near_copies(docs).filter("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids in place of its text."""
    ids = sentencepieces.encode(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids"))


STAGES = [
    ("language ID", keep_identified),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it stored."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
