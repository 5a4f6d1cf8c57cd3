"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root, shuffles_dropped_early


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until the links no longer change: each node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Components become stars after a number of rounds that grows with the
    logarithm of the component's size, whatever the order of ids along a chain,
    so there is no limit on rounds. Every round is checkpointed. Links with a
    null end are left out; a link from a node to itself only names the node.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").dropna()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    with shuffles_dropped_early(links.sparkSession):
        links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        before = None
        while (state := _state(links)) != before:
            before = state
            both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
            smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
            larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).checkpoint()
            smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
            ends = F.explode(F.array("a", "b")).alias("a")
            links = larger.join(smallest, "a").select(ends, F.col("root").alias("b")).filter("a != b").distinct().checkpoint()
    return nodes.join(links, nodes["node"] == links["a"], "left").select("node", F.coalesce("b", "node").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
