"""Mine hard negatives with an inverted multi-index.

Vectors are cut in two halves, each with its own codebook, and a pair of codes
makes a cell. For an anchor, the inner product with anything in a cell is at
most the sum of two half bounds, each from a centre and the radius around it. A
heap visits cells by falling sum, and stops when no cell left can change the
rows already found. So results are exact, and the better the codebooks fit, the
fewer cells are visited.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.vectors import matrix, meet, sample, usable_vectors
from reelpulse.operators.snapshots import first_rows
from reelpulse.session import checkpoint_root, shuffles_dropped_early

#: Vectors that one task searches at a time, codes of each half, and rows scored together.
PART_ROWS, CODES, BATCH_ROWS = 16_384, 16, 512
ROUNDS = 10


def fit_codebook(points: np.ndarray, codes: int = CODES, seed: int = 0) -> np.ndarray:
    """Centres of at most ``codes`` clusters of points, by k-means."""
    centres = np.random.default_rng(seed).permutation(points)[:codes]
    for _ in range(ROUNDS if len(points) else 0):
        nearest = assign(points, centres)
        centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centre for c, centre in enumerate(centres)])
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the centre nearest to each point."""
    return (np.square(centres).sum(1) - 2 * points @ centres.T).argmin(1)


class MultiIndex:
    """The vectors of one part by cell, with the radius of every code of both halves."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.vectors, self.codebooks = vectors, codebooks
        self.cut = codebooks[0].shape[1]
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        codes = [assign(half, book) for half, book in zip(halves, codebooks)]
        self.radii = [np.zeros(len(book)) for book in codebooks]
        for radii, half, book, code in zip(self.radii, halves, codebooks, codes):
            np.maximum.at(radii, code, np.sqrt(np.square(half - book[code]).sum(1)))
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.rows], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def visit(self, query: np.ndarray):
        """Yield rows of the best cells left, their scores, and a bound on all scores not yet seen."""
        bounds = []
        for half, book, radii in zip((query[: self.cut], query[self.cut :]), self.codebooks, self.radii):
            bounds.append(book @ half + np.sqrt(half @ half) * radii)
        # Rounding must not put a bound below a score.
        slack = 1e-9 * (1 + sum(np.abs(b).max() for b in bounds))
        orders = [np.argsort(-b) for b in bounds]
        first, second = [b[order].tolist() for b, order in zip(bounds, orders)]
        heap, rows, count = [(-first[0] - second[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            # Every cell is reached once: along a row, and to the next row only from its start.
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = orders[0][i] * len(second) + orders[1][j]
            found = self.rows[self.starts[cell] : self.starts[cell + 1]]
            rows.append(found)
            count += len(found)
            if count >= BATCH_ROWS or not heap:
                taken = np.concatenate(rows)
                yield taken, self.vectors[taken] @ query, -heap[0][0] + slack if heap else -np.inf
                rows, count = [], 0


def _best(ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of highest score, ties by smaller id."""
    if len(rows) > k:
        worth = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[worth], scores[worth]
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def _searcher(codebooks: list[np.ndarray], k: int, low: int, high: int):
    """Function that finds the first rows of each anchor's windows in one part.

    An anchor's ``targets`` are its positives' scores. Without them, the window
    is everything of the anchor's own label.
    """

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"id": [], "target": [], "found": [], "score": []}
        if len(rows) and len(asked):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            index = MultiIndex(matrix(rows["vector"]), codebooks)
            for anchor, label, query, targets in zip(
                asked["id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"]), asked["targets"].to_pylist()
            ):
                windows = {t: (np.empty(0, int), np.empty(0)) for t in ([None] if targets is None else targets)}
                open_ = set(windows)
                for visited, scores, bound in index.visit(query):
                    same = labels[visited] == label
                    for target in [*open_]:
                        if target is None:
                            inside = same & (ids[visited] != anchor)
                        else:
                            inside = ~same & (low * target <= 100 * scores) & (100 * scores <= high * target)
                        before = windows[target]
                        if inside.any():
                            joined = [np.concatenate(pair) for pair in zip(before, (visited[inside], scores[inside]))]
                            before = windows[target] = _best(ids, *joined, k)
                        full = len(before[1]) == k and before[1][-1] > bound
                        if full or target is not None and 100 * bound < low * target:
                            open_.discard(target)
                    if not open_:
                        break
                for target, (found, scores) in windows.items():
                    out["id"] += [anchor] * len(found)
                    out["target"] += [target] * len(found)
                    out["found"] += ids[found].tolist()
                    out["score"] += scores.tolist()
        types = {"id": pa.int64(), "target": pa.float64(), "found": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(values, types[name]) for name, values in out.items()})

    return search


def hard_negatives(
    df: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the most similar rows of other labels that are clearly less similar.

    Similarity is the inner product. An anchor's positives are the
    ``positives`` most similar other rows of its label. Negatives have between
    ``low`` and ``high`` percent of the positive's similarity; the first
    ``negatives`` are returned, ranked from 1, ties by smaller id. So a
    positive without similarity above 0 has only negatives with exactly its own, if any.
    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    All vectors take part, except those that are null, empty or not finite or
    lack an id or label; they must have the same length. Ties are exact where
    products and sums are, as for integers. Codebooks are fitted on a sample.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with shuffles_dropped_early(spark):
        usable = lambda rows: usable_vectors(rows, id_col, vector_col, [label_col]).withColumnRenamed(label_col, "label")
        rows = usable(df).checkpoint()
        parts = -(-rows.count() // PART_ROWS) or 1
        points = sample(rows, "vector")
        half = points.shape[1] // 2
        codebooks = [fit_codebook(points[:, :half]), fit_codebook(points[:, half:])]
        dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
        everywhere = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")).alias("parts")

        schema = "id long, target double, found long, score double"
        asked = usable(anchors).checkpoint()
        alike = meet(
            dealt, asked.select("*", F.lit(None).cast("array<double>").alias("targets"), everywhere), _searcher(codebooks, positives, low, high), schema, 512
        )
        order = [F.desc("score"), F.col("found")]
        chosen = first_rows(alike, ["id"], order, positives).select("id", F.col("found").alias("positive_id"), F.col("score").alias("target")).checkpoint()
        targets = chosen.groupBy("id").agg(F.collect_set("target").alias("targets"))
        unlike = meet(dealt, asked.join(targets, "id").select("*", everywhere), _searcher(codebooks, negatives, low, high), schema, 512)
        mined = first_rows(unlike, ["id", "target"], order, negatives)
        return chosen.join(mined, ["id", "target"]).select(
            F.col("id").alias("anchor_id"),
            "positive_id",
            "rank",
            F.col("found").alias("negative_id"),
            F.col("target").alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
