"""Connected components of a large undirected graph, as DataFrame iterations.

The edges are rewritten by two alternating steps until they stop changing. The large
star links every larger neighbour of a vertex to the smallest one; the small star does so
for the smaller neighbours. Components stay as they are, and each ends up as a star
around its smallest vertex. A chain of n vertices needs about log n rounds.

Every step is a partial aggregate and a join with one row per vertex, which is broadcast
or salted; no task gets all edges of a hub. The edges are written to the shared
checkpoint folder after each round, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propledger.operators.joins import left_join_dimension, materialize


def star_edges(memberships: DataFrame, group_cols: list[str], vertex: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    A group of k members yields k - 1 edges instead of all k(k - 1)/2 pairs, and
    has the same connected components.
    """
    members = memberships.select(*group_cols, vertex).distinct()
    hub = members.groupBy(*group_cols).agg(F.min(vertex).alias("__hub"))
    return (members.join(hub, group_cols)
                   .where(F.col(vertex) != F.col("__hub"))
                   .select(F.col("__hub").alias("src"), F.col(vertex).alias("dst"))
                   .distinct())


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``u, v, m`` with ``m`` the smallest of ``u`` and all its ``v``."""
    smallest = materialize(pairs.groupBy(F.col("u").alias("__u")).agg(F.min("v").alias("m")),
                           "cc-smallest")
    joined = left_join_dimension(pairs, smallest, "u", "__u")
    return joined.select("u", "v", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` where ``component`` is the smallest vertex of its group."""
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("u"),
                                                             F.col("src").alias("v"))
    stars = materialize(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(),
        "cc-edges")
    before = None
    while True:
        # Equal edge sets have equal sums of hashes; nothing moved if the sums agree.
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                         .first())
        if now == before or not now[0]:
            break
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = materialize(
            _with_smallest(both).where(F.col("v") > F.col("u"))
                                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
            "cc-large")
        small = _with_smallest(large)
        stars = materialize(
            small.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "cc-edges")
    roots = stars.select(F.col("v").alias("u"), "v")
    return (stars.unionByName(roots).unionByName(loops)
                 .groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component")))
