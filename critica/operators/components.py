"""Connected components of an undirected edge table.

Every round hangs each node's neighbours on its least neighbour, first those
above it and then those below it.  The edges shrink to stars around the least
node of every component in a number of rounds that grows with the logarithm of
the component's size, not with its diameter.  A round only takes minima per
node (partly aggregated before the shuffle) and joins them back.  In that join, the
edges of one node, two narrow columns, pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critica.operators.iterate import settle


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, component)`` per node of ``edges`` that has a neighbour.

    ``component`` is the least node reachable.  Edges from a node to itself,
    edges with a null end and repeated edges add nothing.  Rounds go on until the
    edges stop changing.
    """
    pairs = settle(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    before, after = None, _signature(pairs)
    while before != after:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        above = (
            both.join(_least_neighbour(both), "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        least = _least_neighbour(above)
        below = above.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = settle(
            below.unionByName(least.withColumnRenamed("m", "v")).where(F.col("u") != F.col("v")).distinct()
        )
        before, after = after, _signature(pairs)
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
