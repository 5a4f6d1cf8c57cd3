"""Mix sources to target weights by thresholds on a hash of each document.

Every source has a budget of words. Whole passes over a source fill as much of
it as they can; the rest comes from the documents whose hash lies below the
source's threshold. The threshold is found from sums of words by hash bucket:
each level refines only the bucket in which the budget ends, so no document is
sorted, and taking part depends on nothing but a document's own hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
LEVEL_BITS = 12
LEVELS = 2
#: Sources up to which a plan is broadcast to the documents; beyond, the two are shuffled.
FEW_SOURCES = 100_000


def document_hash(id_col: str, text_col: str):
    """A stable hash of a row, from 0 to 2^60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)


def document_sizes(df: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Per row: ``id``, ``source``, ``size`` in words (null text: 0) and ``hash``."""
    return df.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        document_hash(id_col, text_col).alias("hash"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words.

    Weights go to the sources in code point order, null last, and repeat. They
    share ``total_share`` of all words; a target stops at ``max_repeat`` times
    its source's size and the excess is shared by weight among the others. The
    windows see one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"))
    shared = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
    )
    # From the first source that its share doesn't overfill, all take the same words per weight.
    place = F.struct("ratio", F.col("source").isNull(), "source")
    level = F.min_by("level", F.when(F.col("level") <= F.col("ratio"), place)).over(everything)
    reached = F.min(F.when(F.col("level") <= F.col("ratio"), F.col("ratio"))).over(everything)
    return shared.select(
        "source",
        "source_size",
        F.when(reached.isNull() | (F.col("ratio") < reached), F.col("most")).otherwise(F.least("most", level * F.col("weight"))).alias("target"),
    )


def mix_plan(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, max_repeat: float = 2.0
) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``passes`` over all its documents and the hash ``threshold`` of one more.

    A document takes part once more when its hash is at most the threshold
    (-1: none). The taken words are as near the target as whole documents
    allow in hash order. Equal rows have equal hashes and stay together.
    """
    checkpoint_root(sizes.sparkSession)
    targets = source_targets(sizes, weights, total_share, max_repeat)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (
        targets.withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumnRenamed("source", "of")
        .checkpoint()
    )
    few = F.broadcast if plan.count() <= FEW_SOURCES else lambda df: df
    ends = plan.select("of", "rest", F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("below"))
    for level in range(LEVELS):
        inside, bits = HASH_BITS - LEVEL_BITS * level, HASH_BITS - LEVEL_BITS * (level + 1)
        buckets = (
            _inside(sizes, few(ends), inside)
            .groupBy("of", "rest", "below", F.shiftright("hash", bits).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("reached", F.col("below") + F.sum("words").over(Window.partitionBy("of").orderBy("bucket")))
        )
        over = F.col("reached") > F.col("rest")
        ends = buckets.groupBy("of", "rest").agg(
            F.min(F.when(over, F.col("bucket"))).alias("prefix"),
            F.coalesce(F.max(F.when(~over, F.col("reached"))), F.first("below")).alias("below"),
        )
    last = HASH_BITS - LEVEL_BITS * LEVELS
    steps = (
        _inside(sizes, few(ends), last)
        .groupBy("of", "rest", "below", "prefix", "hash")
        .agg(F.sum("size").alias("words"))
        .withColumn("reached", F.col("below") + F.sum("words").over(Window.partitionBy("of").orderBy("hash")))
    )
    thresholds = steps.groupBy("of").agg(
        F.min(F.struct(F.abs(F.col("reached") - F.col("rest")).alias("off"), F.col("hash").alias("at"))).alias("up_to"),
        F.first(F.struct(F.abs(F.col("below") - F.col("rest")).alias("off"), (F.shiftleft("prefix", last) - 1).alias("at"))).alias("before"),
    ).select("of", F.when(F.col("before.off") <= F.col("up_to.off"), F.col("before.at")).otherwise(F.col("up_to.at")).alias("threshold"))
    found = thresholds.withColumnRenamed("of", "found")
    whole = plan.join(found, plan["of"].eqNullSafe(found["found"]), "left")
    return few(whole.select(F.col("of").alias("source"), "source_size", "target", "passes", F.coalesce("threshold", F.lit(-1)).alias("threshold")))


def _inside(sizes: DataFrame, ends: DataFrame, bits: int) -> DataFrame:
    """Documents in the hash bucket in which their source's budget ends."""
    return sizes.join(ends, sizes["source"].eqNullSafe(ends["of"]) & (F.shiftright(sizes["hash"], bits) == ends["prefix"]))


def times_taken(hash_value, plan: DataFrame):
    """How often the mix takes a document with this hash."""
    return (plan["passes"] + F.when(hash_value <= plan["threshold"], 1).otherwise(0)).cast("int")


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **targets) -> DataFrame:
    """The rows of ``df`` as often as the mix takes them, columns unchanged.

    The plan has one row per source. Unless there are very many it is broadcast,
    so no text is shuffled and a large source is spread over all tasks. Empty input gives an empty mix.
    """
    checkpoint_root(df.sparkSession)
    plan = mix_plan(document_sizes(df, id_col, text_col, source_col).checkpoint(), **targets)
    taken = df.select(F.struct("*").alias("row"), document_hash(id_col, text_col).alias("hash"))
    joined = taken.join(plan, taken[f"row.{source_col}"].eqNullSafe(plan["source"]))
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times_taken(F.col("hash"), plan)))).select("row.*")
