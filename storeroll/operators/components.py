"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) runs as DataFrame joins and aggregations and converges
in O(log^2 n) rounds; each round's edges are checkpointed to the shared
folder so the lineage stays short and a lost executor only repeats one
round.  Nodes are labelled with the smallest node id of their component.

No step emits all pairs of a neighbourhood: every node only ever points at
one minimum, so a hub of high degree costs one edge per neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.sources.fs import reliable_checkpoint


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    both = _undirected(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(mins, "u")
    neighbours = moved.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = mins.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(centre).distinct()


def _settled(edges: DataFrame) -> bool:
    """True when the edges form stars: each node points at one root, and roots point nowhere.

    A root is a node without a smaller neighbour; once every non-root has
    exactly one neighbour and it is a root, each star is a whole component
    centred on its smallest node.
    """
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    per_node = down.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    branching = per_node.where(F.col("n") > 1).select("u")
    nested = down.select(F.col("v").alias("u")).join(per_node.select("u"), "u", "left_semi")
    return branching.unionByName(nested).limit(1).count() == 0


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is its smallest node id.

    ``edges`` has columns ``u`` and ``v`` (bigint); direction is ignored.
    Nodes without edges do not appear.
    """
    current = reliable_checkpoint(
        edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).where(F.col("u") != F.col("v")).distinct(),
        spark,
    )
    while not _settled(current):
        current = reliable_checkpoint(small_star(large_star(current)), spark)
    down = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    roots = down.select(F.col("component").alias("node"), "component").distinct()
    return down.unionByName(roots).distinct()
