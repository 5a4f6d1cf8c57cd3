"""Searching vectors in parts: which rows take part, and how queries and rows meet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a sample on which an index is fitted.
SAMPLE_ROWS = 20_000


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, others: Sequence[str] = ()) -> DataFrame:
    """``id``, ``vector`` (doubles) and the columns ``others`` of every row that can be searched.

    Rows with a null id, a null in ``others``, or a vector that is null, empty
    or has null or non-finite components take no part. Of rows with the same id
    the one with the greatest vector stays.
    """
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = df.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *[F.col(c).alias(f"other_{i}") for i, c in enumerate(others)]
    )
    names = [f"other_{i}" for i in range(len(others))]
    rows = rows.dropna().filter((F.size("vector") > 0) & ~F.exists("vector", unusable))
    one = rows.groupBy("id").agg(F.max(F.struct("vector", *names)).alias("row"))
    return one.select("id", "row.vector", *[F.col(f"row.{n}").alias(c) for n, c in zip(names, others)])


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors as the rows of a matrix; all must have the same length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def sample(rows: DataFrame, column: str, size: int = SAMPLE_ROWS) -> np.ndarray:
    """``column`` of at most ``size`` rows, the same ones on every run."""
    return matrix(rows.orderBy(F.xxhash64("id")).select(column).limit(size).toArrow()[column])


def meet(
    rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, query_rows: int = 4096
) -> DataFrame:
    """Run ``search`` for every part of ``rows`` with the queries sent to it.

    ``rows`` are divided by their column ``part`` into parts of bounded size.
    ``queries`` have the column ``parts``, a list of those they go to. Many
    queries come in several groups, each of about ``query_rows``.
    """
    groups = -(-queries.count() // query_rows) or 1
    asked = queries.withColumn("of", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("part", F.explode("parts")).drop("parts")
    dealt = rows.withColumn("of", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    needed = dealt.join(asked.select("part", "of").distinct(), ["part", "of"], "left_semi")
    keys = lambda df: df.groupBy("part", "of")
    return keys(needed).cogroup(keys(asked)).applyInArrow(search, schema)
