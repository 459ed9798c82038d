"""Connected components of a graph, by joins and minima; nodes are numbers or strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import written_and_seen

#: A small graph is kept in few partitions, however many the links came in.  With one partition,
#: a round is one task without any shuffle or broadcast.
LINKS_PER_TASK = 500_000
#: Parts that the links of one node are dealt to at most.
PARTS = 64


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: node, component.

    Two steps alternate until nothing changes: each node's larger neighbours
    move to its smallest one, then so do the smaller ones.  Every step is a
    minimum by node and a join, so a node with many links is summed up before
    the shuffle.  The links are written down after each round.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = _written(edges)
    while True:
        few = before[0] < LINKS_PER_TASK
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = _to_smallest(both, "b > a", few)
        edges, now = _written(_to_smallest(large, "b <= a", few).distinct())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _written(edges: DataFrame) -> tuple[DataFrame, list]:
    """The links written down, in partitions for their number, with that number and a sum over them."""
    edges, now = written_and_seen(edges, "links", F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    return edges.coalesce(1 + now[0] // LINKS_PER_TASK), now


def _to_smallest(links: DataFrame, moved: str, few: bool) -> DataFrame:
    """Links (larger, smaller) from the neighbours that ``moved`` picks, and the node itself, to its smallest neighbour.

    The links of a node are dealt to parts, and its smallest neighbour goes to
    each part it has, so that the node at the heart of a large component does
    not bring all its links into one task.  The result of ``few`` links stays in one partition.
    """
    links = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int"))
    smallest = links.groupBy("a").agg(F.min("b").alias("low"), F.collect_set("part").alias("parts")).select("a", F.least("a", "low").alias("low"), "parts")
    neighbours = links.join(smallest.select("a", "low", F.explode("parts").alias("part")).hint("merge"), ["a", "part"]).where(moved).select(F.col("b").alias("x"), "low")
    moves = neighbours.unionByName(smallest.select(F.col("a").alias("x"), "low"))
    return (moves.coalesce(1) if few else moves).where("x != low").select(F.greatest("x", "low").alias("a"), F.least("x", "low").alias("b"))
