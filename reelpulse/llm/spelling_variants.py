"""Group spelling variants: words of a vocabulary that differ by one character.

Three finite-state machines are composed: an acceptor of the vocabulary, a
transducer that inserts, deletes or replaces one character, and the acceptor
again. The composition accepts exactly the pairs of near words. It is never
built for the whole vocabulary. Two near words agree on one half of the shorter
one, so words are dealt out by the state that their common half leads to, and
each part composes only what lies between.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root, shuffles_dropped_early

#: Words that one composition takes at most; larger parts are split once more.
PART_WORDS = 100
#: Characters that may lie between the common ends of a part's words.
PART_CHARS = 64
PART = ["shorter", "head", "tail", "start", "end"]


class Acceptor:
    """The minimal deterministic acceptor of some strings, and its composition with one edit.

    A state is a number; ``arcs`` holds its characters and next states. States
    from which the same strings are accepted are one state.
    """

    def __init__(self, strings: Sequence[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.near: dict[int, list[tuple[str, str]]] = {}
        self.start = self._state(sorted(set(strings)), 0)

    def _state(self, strings: list[str], depth: int) -> int:
        """The state that accepts what follows the first ``depth`` characters of sorted strings."""
        final, arcs, at = len(strings[0]) == depth, {}, 0
        at += final
        while at < len(strings):
            char, first = strings[at][depth], at
            while at < len(strings) and strings[at][depth] == char:
                at += 1
            arcs[char] = self._state(strings[first:at], depth + 1)
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[key]

    def common(self, one: int, other: int) -> list[str]:
        """Strings accepted from both states: what may follow the edit."""
        key = (one, other) if one < other else (other, one)
        if key not in self.shared:
            others = self.arcs[other]
            found = [""] if self.final[one] and self.final[other] else []
            for char, state in self.arcs[one].items():
                if char in others:
                    found += [char + rest for rest in self.common(state, others[char])]
            self.shared[key] = found
        return self.shared[key]

    def pairs(self, state: int) -> list[tuple[str, str]]:
        """Pairs accepted from a state of the composition before the edit; the shorter string comes first."""
        if state not in self.near:
            arcs, found = [*self.arcs[state].items()], []
            for i, (char, after) in enumerate(arcs):
                found += [(char + a, char + b) for a, b in self.pairs(after)]
                found += [(rest, char + rest) for rest in self.common(state, after)]
                for other, then in arcs[i + 1 :]:
                    found += [(char + rest, other + rest) for rest in self.common(after, then)]
            self.near[state] = found
        return self.near[state]


def _part_pairs(parts: pa.Array) -> pa.Array:
    """Near pairs of each part, given by its number of characters between the common ends and its words' strings there."""
    lists, ends = [], [0]
    for part in parts.to_pylist():
        acceptor = Acceptor(part["middles"])
        # Two longer words are near by another part.
        lists += {p for p in acceptor.pairs(acceptor.start) if len(p[0]) == part["length"]}
        ends.append(len(lists))
    sides = [pa.array([p[i] for p in lists], pa.string()) for i in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["a", "b"]))


def _halved(words: DataFrame) -> DataFrame:
    """Each word in two smaller parts: one shares half of what was between the common ends, one the other half."""
    between = F.col("shorter") - F.col("head") - F.col("tail")
    first = F.floor(between / 2).cast("int")
    halves = F.array(
        F.struct((F.col("head") + first).alias("head"), F.col("tail").alias("tail")),
        F.struct(F.col("head").alias("head"), (F.col("tail") + between - first).alias("tail")),
    )
    split = words.select("word", "shorter", F.explode(halves).alias("by")).select("word", "shorter", "by.*")
    return split.select("*", F.expr("left(word, head)").alias("start"), F.expr("right(word, tail)").alias("end"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct words that one inserted, deleted or replaced character makes equal, each pair once.

    ``words`` has a column ``word`` without repeats, nulls or empty strings.
    Parts of more than ``PART_WORDS`` words are halved until they are small; a
    part whose words differ in a single place can't be, and is no larger than
    the alphabet allows.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    length = F.length("word")
    zero = F.lit(0)
    whole = words.select("word", F.explode(F.array(length, length - 1)).alias("shorter"), zero.alias("head"), zero.alias("tail"))
    parts = _halved(whole)
    size = F.count(F.lit(1)).alias("size")
    between = F.col("shorter") - F.col("head") - F.col("tail")
    found = None
    while True:
        sizes = parts.groupBy(*PART).agg(size).filter("size > 1")
        large = sizes.filter((between > 1) & ((F.col("size") > PART_WORDS) | (between > PART_CHARS))).drop("size").checkpoint()
        more = not large.isEmpty()
        small = parts.join(large, PART, "left_anti") if more else parts
        middle = F.expr("substring(word, head + 1, length(word) - head - tail)")
        grouped = small.groupBy(*PART).agg(F.collect_list(middle).alias("middles")).filter(F.size("middles") > 1)
        pairs = F.arrow_udf(_part_pairs, "array<struct<a: string, b: string>>")
        near = grouped.select("start", "end", F.explode(pairs(F.struct(between.alias("length"), "middles"))).alias("pair"))
        near = near.select(*[F.concat("start", f"pair.{side}", "end").alias(side) for side in ("a", "b")])
        found = near if found is None else found.union(near)
        if not more:
            return found.distinct()
        parts = _halved(parts.join(large, PART, "left_semi")).checkpoint()


def count_words(runs: DataFrame, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """Words of the column ``word`` that are long and frequent enough, with their number ``n``."""
    return (
        runs.filter(F.length("word") >= least_chars)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= least_count)
    )


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Trace every word of a vocabulary (``word``, ``n``) to the spelling that it is probably a variant of.

    A word's ``form`` is its near word of the largest ``n`` (of equals the
    first in code point order) if that is at least ``times`` the word's own,
    else null. Its ``root`` is where its forms end, the word itself if it has
    none. ``n_near`` counts its near words, ``form_n`` is its form's ``n``.
    Words must be distinct; null and empty ones have no near words. Words are
    compared as they are, with case and accents. ``times`` must be above 1.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    with shuffles_dropped_early(spark):
        words = words.select("word", "n").checkpoint()
        pairs = near_words(words.filter("word != ''"))
        for side in ("a", "b"):
            pairs = pairs.join(words.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}")), side)
        directions = F.array(
            F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
            F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")),
        )
        best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
        nearest = pairs.select(F.inline(directions)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
        is_form = -F.col("best.less") >= F.col("n") * times
        found = (
            words.join(nearest, "word", "left")
            .withColumn("form", F.when(is_form, F.col("best.near")))
            .withColumn("form_n", F.when(is_form, -F.col("best.less")))
            .checkpoint()
        )
        # Each round doubles how many forms a root lies ahead. A chain is short, as n grows along it.
        roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
        while True:
            ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            steps = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
            roots = steps.select("word", "root")
            if steps.filter("further IS NOT NULL").isEmpty():
                break
        return found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
        )
