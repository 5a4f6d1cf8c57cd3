"""Approximate nearest neighbours by stable random projections and a kd-tree.

A projection to a few dimensions by normal random numbers keeps distances in a
known way: the squared distance after it, divided by that before it, follows a
chi-square distribution. So vectors are indexed by their projections in a
kd-tree, and a query verifies them by growing projected distance until a test
says that a nearer vector would already have turned up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.vectors import matrix, meet, sample, usable_vectors
from reelpulse.operators.snapshots import first_rows
from reelpulse.session import checkpoint_root, shuffles_dropped_early

#: Vectors that one task searches at a time, and vectors in a leaf of its tree.
PART_ROWS, LEAF_ROWS = 8192, 256
#: Levels of the tree that are fitted on a sample and divide the vectors among tasks, at most.
MOST_LEVELS = 10


def chi_square_quantile(share: float, dims: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with probability ``share``."""
    low, high = 0.0, 1e4
    for _ in range(100):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(dims // 2))
        low, high = (low, (low + high) / 2) if below >= share else ((low + high) / 2, high)
    return high


def fit_cuts(points: np.ndarray, levels: int) -> list[tuple[int, float]]:
    """Axis and value of every cut of a kd-tree, level by level: each halves its points where they spread most."""
    cuts, parts = [], [points]
    for _ in range(levels):
        halves = []
        for part in parts:
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            cuts.append((axis, value))
            above = part[:, axis] > value
            halves += [part[~above], part[above]]
        parts = halves
    return cuts


def cells(points: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    """Number of the cell that each point falls into."""
    node = np.zeros(len(points), int)
    if cuts:
        axes, values = np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts])
        for _ in range((len(cuts) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > values[node])
    return node - len(cuts)


def leaves_of(points: np.ndarray, most: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each leaf of a kd-tree whose leaves hold at most ``most`` rows."""
    parts = [np.arange(len(points))]
    while len(parts[0]) > most:
        halves = []
        for rows in parts:
            axis = np.ptp(points[rows], axis=0).argmax()
            halves += np.array_split(rows[np.argsort(points[rows, axis], kind="stable")], 2)
        parts = halves
    return parts


def gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of points from boxes."""
    found = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        found += np.maximum(np.maximum(low[:, axis] - p, p - high[:, axis]), 0) ** 2
    return found


class Space:
    """Vectors as points whose distances shrink as inner products grow, and their projections.

    A coordinate is added that gives all vectors the length of the longest; for
    queries it is 0.
    """

    def __init__(self, width: int, longest: float, dims: int, seed: int):
        self.longest = longest
        self.axes = np.random.default_rng(seed).standard_normal((width + 1, dims))

    def project(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        added = 0 if queries else np.sqrt(np.maximum(self.longest - np.square(vectors).sum(1), 0))
        return vectors @ self.axes[:-1] + np.multiply.outer(added * np.ones(len(vectors)), self.axes[-1])

    def distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squared distances of queries from vectors with these inner products."""
        return np.maximum(np.square(queries).sum(1) + self.longest - 2 * scores, 0)


class Parts:
    """The upper levels of the tree: its cells with their boxes, each cell divided into parts of bounded size.

    ``boxes`` has a row per cell: number, count of vectors, least and greatest coordinates.
    """

    def __init__(self, boxes: list[tuple], dims: int):
        values = np.array(boxes, float).reshape(len(boxes), 2 + 2 * dims)
        self.low, self.high = values[:, 2 : 2 + dims], values[:, 2 + dims :]
        self.cells = values[:, 0].astype(int)
        self.sizes = -(-values[:, 1].astype(int) // PART_ROWS)
        self.starts = np.cumsum([0, *self.sizes])[:-1]

    def of_rows(self, cell: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """The part of each row, by its cell and a random number."""
        at = np.searchsorted(self.cells, cell)
        return self.starts[at] + salt % self.sizes[at]

    def nearest(self, places: np.ndarray) -> list[np.ndarray]:
        """The part that each query searches first."""
        if not len(self.cells):
            return [self.starts] * len(places)
        return [*self.starts[gaps(places, self.low, self.high).argmin(1)][:, None]]

    def others(self, places: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        """All further parts of cells within reach (a squared distance) of each query."""
        cell = np.repeat(np.arange(len(self.cells)), self.sizes)
        near = gaps(places, self.low, self.high)[:, cell] <= reach[:, None]
        return [np.setdiff1d(np.flatnonzero(row), first) for row, first in zip(near, self.nearest(places))]


def _search(space: Space, k: int, reach: float):
    """Function that finds the ``k`` nearest vectors of each query among the vectors of one part."""

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return pa.table({"id": pa.array([], pa.int64()), "row": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        vectors, queries = matrix(rows["vector"]), matrix(asked["vector"])
        points, places = space.project(vectors), space.project(queries, queries=True)
        leaves = leaves_of(points)
        far = gaps(places, *[np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max)])
        order = np.argsort(far, axis=1)
        limits = asked["limit"].to_numpy()
        best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        going = np.arange(len(queries))
        for step in range(len(leaves)):
            # All vectors projected nearer than the next leaf are verified. Is a better one still likely?
            leaf = order[going, step]
            nearest = np.minimum(space.distances(queries[going], best[going, -1]), limits[going])
            open_ = far[going, leaf] <= reach * nearest
            going, leaf = going[open_], leaf[open_]
            for number in np.unique(leaf):
                at, members = going[leaf == number], leaves[number]
                scores = np.hstack([best[at], queries[at] @ vectors[members].T])
                numbers = np.hstack([found[at], np.broadcast_to(members, (len(at), len(members)))])
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best[at], found[at] = np.take_along_axis(scores, top, 1), np.take_along_axis(numbers, top, 1)
        query, place = np.nonzero(found >= 0)
        row = found[query, place]
        return pa.table(
            {
                "id": asked["id"].combine_chunks().take(pa.array(query)),
                "row": rows["row"].combine_chunks().take(pa.array(row)),
                "score": (queries[query] * vectors[row]).sum(1),
            }
        )

    return search


def nearest_vectors(
    df: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    confidence: float = 0.95,
    dims: int = 8,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` rows of ``df`` with the largest inner products for each row of ``queries``, other than itself.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, ties by
    smaller id. Each neighbour is found with a probability of at least
    ``confidence``. ``dims`` is even. Vectors must have the same length; those
    that are null, zero or not finite take no part, nor do rows without an id.

    The upper levels of the tree are fitted on a sample and hold all vectors.
    A query first searches the part that it falls into. What it finds rules out
    most of the other parts where vectors form clusters; where they don't, as
    for random directions, nearly all are verified. Equal vectors are searched
    as one, with as many of their ids as a result can hold.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    usable = lambda rows: usable_vectors(rows, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    with shuffles_dropped_early(spark):
        alike = first_rows(usable(df), ["vector"], [F.col("id")], k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        rows = alike.select(F.col("ids")[0].alias("id"), "ids", "vector").checkpoint()
        count, width, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
        space = Space(width or 1, longest or 0.0, dims, seed)
        dealt, parts = _deal(rows, space, count)

        reach = chi_square_quantile(confidence, dims)
        places = lambda vectors: space.project(matrix(vectors), queries=True)
        lists = lambda found: pa.array(found, pa.list_(pa.int64()))
        home = F.arrow_udf(lambda v: lists(parts.nearest(places(v))), "array<long>")
        others = F.arrow_udf(lambda v, limit: lists(parts.others(places(v), reach * limit.to_numpy())), "array<long>")
        search, schema = _search(space, k + 1, reach), "id long, row long, score double"

        asked = usable(queries).checkpoint()
        unlimited = F.lit(float("inf"))
        near = meet(dealt, asked.select("*", unlimited.alias("limit"), home("vector").alias("parts")), search, schema).checkpoint()
        worst = near.groupBy("id").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("found")).filter(F.col("found") > k)
        distance = F.greatest(square + F.lit(space.longest) - 2 * F.col("worst"), F.lit(0.0))
        limited = asked.join(worst, "id", "left").select("id", "vector", F.coalesce(distance, unlimited).alias("limit"))
        found = near.union(meet(dealt, limited.select("*", others("vector", "limit").alias("parts")), search, schema))

        ids = rows.select(F.col("id").alias("row"), "ids")
        each = found.join(ids, "row").select(F.col("id").alias("query_id"), "score", F.explode("ids").alias("id")).filter("id != query_id")
        return first_rows(each, ["query_id"], [F.desc("score"), F.col("id")], k).select("query_id", "rank", "id", "score")


def _deal(rows: DataFrame, space: Space, count: int) -> tuple[DataFrame, Parts]:
    """All vectors with the part they belong to. The driver holds one box per cell, at most ``2 ** MOST_LEVELS``."""
    dims = space.axes.shape[1]
    levels = min(MOST_LEVELS, math.ceil(math.log2(max(1, count / PART_ROWS))))
    cuts = fit_cuts(space.project(sample(rows, "vector")), levels) if levels else []

    def place(vectors: pa.Array) -> pa.Array:
        points = space.project(matrix(vectors))
        return pa.StructArray.from_arrays([pa.array(cells(points, cuts), pa.int64()), pa.array([*points], pa.list_(pa.float64()))], ["cell", "point"])

    at = F.arrow_udf(place, "struct<cell: long, point: array<double>>").asNondeterministic()
    placed = rows.select("id", "vector", at("vector").alias("at")).select("id", "vector", "at.*").checkpoint()
    ends = [f(F.col("point")[i]) for f in (F.min, F.max) for i in range(dims)]
    parts = Parts(sorted(placed.groupBy("cell").agg(F.count(F.lit(1)), *ends).collect()), dims)
    part = F.arrow_udf(lambda cell, salt: pa.array(parts.of_rows(cell.to_numpy(), salt.to_numpy()), pa.int64()), "long")
    salt = F.shiftrightunsigned(F.xxhash64("id"), 1)
    return placed.select(F.col("id").alias("row"), "vector", part("cell", salt).alias("part")), parts
