"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped minimum plus a join, and the number of rounds grows with the logarithm
of the component size.

The grouped minimum is combined on the map side and stored before it is joined
back, so both sides of the join are plain shuffles: adaptive execution can then
split the many edges of one hub over several tasks, or broadcast the minima when
they turn out to be small. Storing also cuts the lineage, so a lost executor
costs one step, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored_rows


def _normalize(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return stored_rows(edges.groupBy("a").agg(F.min("b").alias("m")), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _normalize(
        sym.filter(F.col("b") > F.col("a")).join(_lowest_neighbour(sym), "a")
        .select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are stored with a > b, so b is the smaller neighbour of a
    joined = edges.join(_lowest_neighbour(edges), "a")
    return _normalize(
        joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(joined.select(F.col("a"), F.col("m").alias("b")))
    )


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum; equal for equal edge sets."""
    both = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(both)).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node that has an edge with the smallest node id of its component.

    ``edges`` holds ``(src, dst)`` pairs of non-NULL 64-bit ids; direction and
    repeats do not matter. Returns ``(node, component)``; nodes without edges
    are not listed (callers add singletons themselves).
    """
    e = stored_rows(_normalize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                               .filter(F.col("a").isNotNull() & F.col("b").isNotNull())),
                    "components")
    before, now = None, _summary(e)
    while now[0] and now != before:
        large = stored_rows(_large_star(e), "components")
        e = stored_rows(_small_star(large), "components")
        before, now = now, _summary(e)
    # After convergence every component is a star around its smallest node.
    return (
        e.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
    )
