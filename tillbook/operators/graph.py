"""Iterative graph operators on DataFrames: hierarchy paths and connected components.

Both iterate joins until nothing changes.  Each round's result is checkpointed
to the session's shared checkpoint folder, which cuts the growing lineage and
lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hierarchy_paths(nodes: DataFrame, node: str = "id", parent: str = "parent",
                    max_rounds: int | None = None) -> DataFrame:
    """Every (node, ancestor, distance) pair of a forest, the node itself at distance 0.

    ``nodes`` has one row per node with its parent (NULL for a root).  Rounds
    stop when no path grows; ``max_rounds`` (default: the node count) guards
    against cycles, which raise an error.
    """
    links = nodes.select(F.col(node).alias("_anc"), F.col(parent).alias("_up")).where(
        F.col("_up").isNotNull())
    paths = nodes.select(F.col(node).alias("node"), F.col(node).alias("ancestor"),
                         F.lit(0).alias("distance"))
    frontier = links.select(F.col("_anc").alias("node"), F.col("_up").alias("ancestor"),
                            F.lit(1).alias("distance")).checkpoint()
    limit = max_rounds if max_rounds is not None else nodes.count()
    rounds = 0
    while not frontier.isEmpty():
        rounds += 1
        if rounds > limit:
            raise ValueError("the parent links contain a cycle")
        paths = paths.unionByName(frontier).checkpoint()
        frontier = (frontier.join(links, frontier["ancestor"] == links["_anc"])
                    .select("node", F.col("_up").alias("ancestor"),
                            (F.col("distance") + 1).alias("distance"))).checkpoint()
    return paths


def star_links(members: DataFrame, node: str, key: str) -> DataFrame:
    """Links from every member of a key group to the group's smallest node.

    One link per member (not one per pair), so a key shared by a large share
    of all nodes still gives a number of links linear in its size.  NULL keys
    link nothing.
    """
    keyed = members.where(F.col(key).isNotNull()).select(node, key)
    hub = keyed.groupBy(key).agg(F.min(node).alias("_hub"))
    return (keyed.join(hub, key).where(F.col(node) != F.col("_hub"))
            .select(F.col(node).alias("a"), F.col("_hub").alias("b")))


def component_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` of every linked node: the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` (undirected).  Each round points the
    larger neighbours of every node, then the smaller ones, at the smallest node
    it knows.  That halves the distance to the smallest node about every round,
    so a chain of ``n`` links needs a number of rounds that grows with ``log n``.
    A node with very many links is never gathered: its minimum is combined
    before the shuffle, and the join that hands it out can be split.
    """
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                    F.sum(F.xxhash64("b", "a").cast("decimal(20,0)")))
    before, now = None, edges.select(mark.alias("m")).first()["m"]
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = (both.where("b > a").join(near, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        near = wide.groupBy("a").agg(F.min("b").alias("low"))
        edges = (wide.join(near, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(near.select("a", F.col("low").alias("b")))
                 .distinct().checkpoint())
        before, now = now, edges.select(mark.alias("m")).first()["m"]
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "id") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    A node without links is its own component; see :func:`component_labels`.
    """
    found = component_labels(links).withColumnRenamed("id", "_linked")
    own = nodes.select(F.col(node).alias("_node"))
    return own.join(found, own["_node"] == found["_linked"], "left").select(
        F.col("_node").alias(node), F.coalesce("label", "_node").alias("label"))
