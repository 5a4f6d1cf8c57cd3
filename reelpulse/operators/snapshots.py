"""Latest-row-per-key and previous-row deltas.

``latest_row`` keeps one whole row per key, the greatest under an ordering in
which every column is compared descending with nulls last. Because Spark
orders structs field by field with nulls first, that row is simply
``max(struct(ordering..., payload...))``: an aggregate, so every map task
keeps one row per key before the shuffle (a hot key costs one row per task,
not a third of the data in one task), and repeated loads collapse early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINNER = "_winner"


def latest_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys`` (nulls form a group): the greatest by ``order``.

    Every ``order`` column is compared descending with nulls last, in turn.
    ``payload`` columns are carried from the winning row; rows that tie on
    every ``order`` column must agree on the payload for the result to be
    deterministic, so put every non-key column in ``order`` when in doubt.
    Output columns: keys, then order, then payload.
    """
    carried = list(order) + [c for c in payload if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in carried])).alias(_WINNER)
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in carried]
    )


def earliest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order``, each column ascending with nulls first."""
    winner = F.min(F.struct(*[F.col(c) for c in order])).alias(_WINNER)
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in order])


def with_previous_deltas(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    deltas: dict[str, str],
) -> DataFrame:
    """Add ``value - previous row's value`` for each ``{value: delta_name}``.

    The previous row is the one before in ``order_by`` within the partition,
    however far back it lies. Null on the first row or when either side is
    null. All deltas share one window, so Spark sorts once.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns({name: F.col(value) - F.lag(value).over(w) for value, name in deltas.items()})


def first_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in ``order_by`` with their 1-based rank.

    ``row_number() <= n`` is planned as a WindowGroupLimit on both sides of
    the shuffle, so each map task forwards at most ``n`` rows per partition
    key even when one key holds most of the data.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
