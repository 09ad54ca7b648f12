"""Iterative graph jobs on DataFrames: parent chains and connected components.

Both run rounds of joins until nothing changes; the number of rounds grows with
the logarithm of the longest chain. Each round is written to the shared
checkpoint folder and read back, so plans stay short, size estimates start
afresh and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import store


def parent_chains(edges: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow each node's parents until a root (blank parent), an unknown node
    or a node already on the chain.

    ``edges`` has one row per node. Returns ``node``, ``path`` (from the
    root-most node reached down to the node), ``depth`` and ``broken`` (the
    chain ended at an unknown node or a repeat). Each round appends to a chain
    the chain of the node it has reached, so its length doubles.
    """
    up = F.col(parent)
    state = store(edges.select(
        F.col(node).alias("node"), F.array(F.col(node)).alias("walk"),
        F.when(F.trim(up) != "", up).alias("up"), F.lit(False).alias("broken")), "parent-chains")
    while not state.filter(F.col("up").isNotNull()).isEmpty():
        ahead = state.select(F.col("node").alias("at"), F.col("walk").alias("more"),
                             F.col("up").alias("next_up"), F.col("broken").alias("next_broken"))
        moving = F.col("up").isNotNull()
        # Steps of the reached chain before the first node that this chain already holds.
        first_repeat = F.expr(
            "array_min(transform(more, (x, i) -> if(array_contains(walk, x), i, NULL)))")
        unknown = F.col("at").isNull()
        repeats = F.col("cut").isNotNull()
        state = store(
            state.join(ahead, F.col("up") == F.col("at"), "left").withColumn("cut", first_repeat)
            .select(
                "node",
                F.when(~moving | unknown, F.col("walk"))
                .when(repeats, F.concat("walk", F.expr("slice(more, 1, cut)")))
                .otherwise(F.concat("walk", "more")).alias("walk"),
                F.when(moving & ~unknown & ~repeats, F.col("next_up")).alias("up"),
                F.when(~moving, F.col("broken")).when(unknown | repeats, F.lit(True))
                .otherwise(F.col("next_broken")).alias("broken")),
            "parent-chains")
    return state.select("node", F.reverse("walk").alias("path"),
                        (F.size("walk") - 1).cast("int").alias("depth"), "broken")


def _state_of(edges: DataFrame):
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def linked_components(links: DataFrame) -> DataFrame:
    """Connected components of the nodes in ``links`` (columns ``a``, ``b``).

    Returns one row per linked node: ``node`` and ``component``, the smallest
    node reachable. Alternates two star operations until the edges no longer
    change: first every node hands its larger neighbours to its smallest one,
    then its smaller neighbours. Long chains halve in each round, and no node's
    neighbours are ever paired with each other.
    """
    edges = store(links.filter(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "components")
    before, now = None, _state_of(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("e"))
                 .select("e.*").filter(F.col("a") != F.col("b")).distinct())
        edges = store(small, "components")
        before, now = now, _state_of(edges)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def connected_components(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Connected components of ``nodes`` (column ``node``) linked through shared
    ``groups`` (columns ``node``, ``group``): two nodes sharing a group are
    linked.

    Each group becomes a star around its smallest member, never all pairs.
    Returns ``node``, ``component`` (smallest node) and ``size``.
    """
    members = groups.select("node", "group").distinct()
    hub = members.groupBy("group").agg(F.min("node").alias("hub"))
    links = members.join(hub, "group").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    labels = (nodes.select("node").distinct().join(linked_components(links), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
