"""Exact copies of texts, found by sorting the content itself.

Texts are range-partitioned by their normalised content with splitters that
Spark samples, sorted externally, and each is compared in full with its
neighbour. Equal texts stand next to each other, so no fingerprint decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_copies(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot_share: int = 1000, runs: int = 64
) -> DataFrame:
    """One row per row of ``df`` with the copy that stands for its text.

    Texts are equal when they match after white space is deleted; null counts
    as empty. The row with the most characters stays, then the smallest id (a
    null id sorts first); of fully repeated rows one stays. Returns ``id``,
    ``text_key`` (hash of the original text), ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text).

    A range cannot end inside a run of equal texts, so a text held by more
    than ``1 / hot_share`` of all rows is dealt into ``runs`` runs by id. There
    are fewer than ``hot_share`` such texts, which bounds what is merged and
    broadcast afterwards.
    """
    checkpoint_root(df.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("text_key"),
        F.length(text).alias("chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
    )
    counts = rows.groupBy(F.xxhash64("content").alias("key")).count()
    total = df.count()
    hot = [r["key"] for r in counts.filter(F.col("count") * hot_share > F.lit(total)).select("key").collect()]
    run = F.when(F.xxhash64("content").isin(hot), F.pmod(F.xxhash64("id"), F.lit(runs)) + 1).otherwise(0)

    # Splitters are sampled from short keys: the start of a text, then a hash for texts that start alike.
    same = Window.partitionBy("head", "tail", "content", "run")
    first = same.orderBy(F.desc("chars"), "id")
    sorted_runs = (
        rows.select("*", run.alias("run"), F.substring("content", 1, 16).alias("head"), F.xxhash64("content").alias("tail"))
        .repartitionByRange("head", "tail", "run")
        .select(
            "id",
            "text_key",
            "run",
            F.sha2("content", 256).alias("text_sha256"),
            F.row_number().over(first).alias("position"),
            F.struct((-F.first("chars").over(first)).alias("order"), F.first("id").over(first).alias("id")).alias("best"),
            F.count(F.lit(1)).over(same).alias("size"),
        )
        .checkpoint()
    )
    merged = (
        sorted_runs.filter((F.col("run") > 0) & (F.col("position") == 1))
        .groupBy("text_sha256")
        .agg(F.min("best").alias("merged_best"), F.sum("size").alias("merged_size"))
    )
    keep = F.coalesce("merged_best", "best")["id"]
    return sorted_runs.join(F.broadcast(merged), "text_sha256", "left").select(
        "id",
        "text_key",
        keep.alias("keep_id"),
        F.coalesce("merged_size", "size").alias("group_size"),
        ((F.col("position") == 1) & keep.eqNullSafe(F.col("id"))).alias("kept"),
        "text_sha256",
    )
