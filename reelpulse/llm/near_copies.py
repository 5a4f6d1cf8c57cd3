"""Near copies: texts whose sets of word shingles overlap by a given share.

MinHash values are combined into keys of hash tables in two steps. Two small
collections of partial keys are computed, and every pair of one from each makes
a table's key: ``halves`` squared tables for the price of ``2 * halves`` partial
keys. Texts that meet in a table are candidates; their full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.chunks import ChunkCache, in_slices
from reelpulse.llm.shingles import STEP, mix, shingle_sets
from reelpulse.operators.components import connected_components
from reelpulse.session import checkpoint_root, shuffles_dropped_early

#: MinHash values in each partial key, and partial keys in each of the two collections.
VALUES, HALVES = 3, 10
#: Classes in which shingles are counted to tell rare from frequent ones; the driver holds one number for each.
COUNTERS = 1 << 16
#: In how many different orders tables choose the node that all others are compared with.
ORDERS = 8
#: 64-bit numbers that hold a set's marks.
MARKS = 16


def _sketches(texts: pa.Array, words: int) -> pa.Array:
    ChunkCache.release()
    sets, ends = shingle_sets(texts, words)
    sizes, full = np.diff(ends), np.diff(ends) > 0
    starts = ends[:-1][full]
    keys = np.zeros(len(sizes), np.uint64)
    least = np.zeros((len(sizes), 2 * HALVES * VALUES), np.uint32)
    if len(starts):
        keys[full] = np.add.reduceat(mix(sets ^ STEP), starts)
        for k in range(least.shape[1]):
            factor = mix(np.array([k + 1], np.uint64)) | np.uint64(1)
            least[full, k] = np.minimum.reduceat(sets * factor, starts) >> np.uint64(32)
    values = pa.FixedSizeListArray.from_arrays(pa.array(least.ravel().view(np.int32)), least.shape[1]).cast(pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys.view(np.int64)), values], ["size", "key", "least"])


def _sets(texts: pa.Array, words: int) -> pa.Array:
    sets, ends = shingle_sets(texts, words)
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(sets.view(np.int64)))


def _marks(sets: pa.Array) -> pa.Array:
    """1024 bits for each set: whether it has an odd number of shingles in a class.

    Each bit in which two sets differ stands for a shingle that only one of them has.
    """
    shingles, ends = sets.flatten().to_numpy().view(np.uint64), sets.offsets.to_numpy()
    places = np.repeat(np.arange(len(sets)), np.diff(ends)) * MARKS + (shingles >> np.uint64(60)).astype(np.int64)
    bits = np.uint64(1) << (shingles >> np.uint64(54) & np.uint64(63))
    out, starts = np.zeros(len(sets) * MARKS, np.uint64), np.flatnonzero(np.diff(places, prepend=-1))
    if len(starts):
        out[places[starts]] = np.bitwise_xor.reduceat(bits, starts)
    return pa.ListArray.from_arrays(np.arange(0, len(out) + 1, MARKS, dtype=np.int32), pa.array(out.view(np.int64)))


def _close(percent: int):
    """Column that is false only where marks prove that two sets overlap too little."""
    differing = [F.bit_count(F.col("marks_a")[i].bitwiseXOR(F.col("marks_b")[i])) for i in range(MARKS)]
    return sum(differing[1:], differing[0]) * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)


def _partial_keys(collection: int):
    """Column of the partial keys of one collection."""
    at = lambda i: [F.col("least")[(collection * HALVES + i) * VALUES + v] for v in range(VALUES)]
    return F.array(*[F.xxhash64(F.lit(i), *at(i)) for i in range(HALVES)])


def near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by ``100 * intersection >= percent * union`` of their shingle sets.

    Returns per row ``id``, ``text_key`` (hash of the text), ``n_shingles``,
    ``component_id`` (smallest id reachable over links, a null id first) and
    ``kept`` (the row with that id). Words are compared without regard to the
    case of A-Z. A text without words, or null, has no shingles and is linked
    with nothing.

    Texts with equal sets are one node from the start. Each table has one node
    that stands for it. A node is first compared with the one it meets in most
    tables, then with those of its other tables that are not in its group yet,
    so a large group of copies costs comparisons in proportion to its size.
    Where a table still holds several groups, its nodes are compared with those
    of other groups that share one of their rarest shingles, as any two sets
    with enough overlap do. So no link is lost between candidates, and a passage
    that many texts share makes no pairs. Sets that differ too much are told by
    their marks before they make a pair, so texts just short of a large group's
    overlap make none with its members. Two texts at exactly 80 percent share
    no table with probability 0.0015, at 85 percent 0.00015.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_dropped_early(df.sparkSession):
        text = F.coalesce(F.col(text_col), F.lit(""))
        sketch = F.arrow_udf(
            lambda texts: in_slices(lambda part: _sketches(part, words), texts), "struct<size: long, key: long, least: array<int>>"
        ).asNondeterministic()
        rows = (
            df.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key")).alias("row"), sketch(text).alias("sketch"))
            .select("row", "sketch.*")
            .checkpoint()
        )
        nodes = rows.filter("size > 0").groupBy("key").agg(F.min("row").alias("first"), F.first("size").alias("size"), F.first("least").alias("least"))
        nodes = nodes.checkpoint()

        halves = nodes.select("key", F.explode(_partial_keys(0)).alias("one"), _partial_keys(1).alias("others"))
        placed = halves.select("key", "one", F.explode("others").alias("other")).select("key", F.xxhash64("one", "other").alias("bucket"))
        order = F.xxhash64(F.pmod("bucket", F.lit(ORDERS)))
        ranked = placed.groupBy("bucket").agg(F.min(F.col("key").bitwiseXOR(order)).alias("least"), F.max(F.col("key").bitwiseXOR(order)).alias("most"))
        shared = ranked.filter("least != most").select("bucket", F.col("least").bitwiseXOR(order).alias("centre"))
        meetings = placed.join(shared, "bucket").checkpoint()

        involved = meetings.select("key").distinct().join(nodes, "key")
        sets = F.arrow_udf(lambda texts: in_slices(lambda part: _sets(part, words), texts), "array<long>")
        full = (
            df.select(F.col(id_col).alias("id"), text.alias("text"))
            .join(involved, F.col("id").eqNullSafe(F.col("first.id")) & (F.xxhash64("text") == F.col("first.text_key")))
            .dropDuplicates(["key"])
            .select("key", "size", "least", sets("text").alias("set"))
            .select("*", F.arrow_udf(lambda sets: in_slices(_marks, sets), "array<long>")("set").alias("marks"))
            .checkpoint()
        )
        met = meetings.filter("key != centre").groupBy("key", "centre").count()
        nearest = met.groupBy("key").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre"))
        links = _confirmed(nearest.select(F.least("centre", "key").alias("a"), F.greatest("centre", "key").alias("b")).distinct(), full, percent)
        groups = connected_components(links.checkpoint()).checkpoint()
        strange = _mixed(meetings, groups, "max(key = centre)").filter("group != main")
        links = _confirmed(strange.select(F.least("centre", "key").alias("a"), F.greatest("centre", "key").alias("b")).distinct(), full, percent)
        groups = connected_components(_stars(groups).union(links).checkpoint()).checkpoint()

        apart = _mixed(meetings, groups).select("key").distinct().join(full.select("key", "size", "set", "marks"), "key").checkpoint()
        rare = _rarest_first(apart, percent)
        postings = apart.select("key", "size", F.posexplode(rare("set")).alias("before", "bucket"))
        postings = _mixed(postings, groups).join(apart.select("key", "marks"), "key").checkpoint()
        side = lambda x: postings.select("bucket", *[F.col(c).alias(f"{c}_{x}") for c in ("key", "group", "main", "size", "before", "marks")])
        within_reach = F.least(F.col("size_a") - F.col("before_a"), F.col("size_b") - F.col("before_b")) * (100 + percent)
        missed = (
            side("a")
            .filter("group_a != main_a")
            .join(side("b"), "bucket")
            .filter((F.col("group_a") != F.col("group_b")) & ((F.col("group_b") == F.col("main_b")) | (F.col("key_a") < F.col("key_b"))))
            .filter((within_reach >= (F.col("size_a") + F.col("size_b")) * percent) & _close(percent))
            .select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b"))
            .distinct()
        )
        groups = connected_components(_stars(groups).union(_confirmed(missed, full, percent)).checkpoint())

    members = nodes.select("key", "first").join(groups, nodes["key"] == groups["node"], "left").select("key", "first", F.coalesce("component", "key").alias("group"))
    firsts = members.groupBy("group").agg(F.min("first").alias("best"))
    classes = members.join(firsts, "group").select("key", "best")
    best = F.when(F.col("size") > 0, F.col("best")).otherwise(F.col("row"))
    return rows.select("row", "size", "key").join(classes, "key", "left").select(
        "row.id", "row.text_key", F.col("size").alias("n_shingles"), best["id"].alias("component_id"), best.eqNullSafe(F.col("row")).alias("kept")
    )


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that overlap enough.

    Sizes, marks and MinHash values sort out pairs first: of 60 values, less than
    27 agree at 80 percent overlap with a probability below one in a million.
    """
    side = lambda x: full.select(F.col("key").alias(x), F.col("size").alias(f"size_{x}"), F.col("least").alias(f"least_{x}"), F.col("marks").alias(f"marks_{x}"))
    agree = F.size(F.filter(F.zip_with("least_a", "least_b", lambda x, y: x == y), lambda same: same))
    likely = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter((F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent) & _close(percent))
        .filter(agree >= 2 * HALVES * VALUES * (percent - 35) // 100)
        .select("a", "b")
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    joint = F.size("set_a") + F.size("set_b") - common
    of = lambda x: full.select(F.col("key").alias(x), F.col("set").alias(f"set_{x}"))
    return likely.join(of("a"), "a").join(of("b"), "b").filter(common * 100 >= joint * percent).select("a", "b")


def _stars(groups: DataFrame) -> DataFrame:
    """Groups as links: each node with the one that names its group."""
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _mixed(rows: DataFrame, groups: DataFrame, weight: str = "count(*)") -> DataFrame:
    """Rows whose ``bucket`` holds nodes of several groups, with the node's ``group`` and the bucket's ``main`` one, that of most ``weight``."""
    within = rows.join(groups, rows["key"] == groups["node"], "left").select(rows["*"], F.coalesce("component", "key").alias("group"))
    weights = within.groupBy("bucket", "group").agg(F.expr(weight).alias("weight"))
    main = F.max_by("group", F.struct("weight", "group")).alias("main")
    return within.join(weights.groupBy("bucket").agg(main, F.count(F.lit(1)).alias("groups")).filter("groups > 1").drop("groups"), "bucket")


def _rarest_first(nodes: DataFrame, percent: int):
    """Function that cuts a set down to its rarest shingles, so many that any set with enough overlap has one of them.

    The order must be the same for all sets, but needs no exact counts:
    shingles are counted in ``COUNTERS`` classes, by hash.
    """
    counted = nodes.select(F.explode("set").alias("shingle")).groupBy(F.pmod("shingle", F.lit(COUNTERS)).alias("at")).count()
    counts = np.zeros(COUNTERS, np.int64)
    for at, count in counted.collect():
        counts[at] = count

    def cut(sets: pa.Array) -> pa.Array:
        shingles, ends = sets.flatten().to_numpy(), sets.offsets.to_numpy()
        sizes = np.diff(ends)
        order = np.lexsort((shingles, counts[shingles % COUNTERS], np.repeat(np.arange(len(sizes)), sizes)))
        lengths = sizes - (sizes * np.int64(percent) + 99) // 100 + (sizes > 0)
        first = np.arange(len(shingles)) - np.repeat(ends[:-1] - ends[0], sizes) < np.repeat(lengths, sizes)
        return pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), pa.array(shingles[order][first]))

    return F.arrow_udf(lambda sets: in_slices(cut, sets), "array<long>")
