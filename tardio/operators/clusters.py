"""Connected components of suppliers that share a mailbox.

Suppliers entered several times under different ids often keep the same mailbox. The
links form a bipartite graph (supplier id, mailbox). Each mailbox becomes a star from
its least supplier id to the others, never a set of pairs, so a mailbox shared by many
ids costs one row per id rather than one per pair; components of the resulting graph
are found by alternating large-star and small-star steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardio.operators.ordering import ensure_checkpoint_dir


def _hub_stars(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Edges (u, v) joining each node of a hub to the hub's least node.

    A hub of k nodes becomes k - 1 edges, found by a grouped minimum, never by pairing
    its nodes. Links to nodes outside ``nodes`` are ignored.
    """
    links = links.select("node", "hub").distinct().join(nodes, "node", "left_semi")
    least = links.groupBy("hub").agg(F.min("node").alias("_least"))
    return (links.join(least, "hub").where(F.col("node") != F.col("_least"))
            .select(F.col("node").alias("u"), F.col("_least").alias("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of each node to the least node of its neighbourhood."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = (down.join(least, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), "m"))
    return (moved.union(least.select("u", "m"))
            .select("u", F.col("m").alias("v")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether the edges (all pointing from a larger to a smaller node) form stars.

    That holds when no node has two parents and no parent has a parent itself; each
    star is then a whole component and its centre is the component's least node.
    """
    two_parents = (edges.groupBy("u").agg(F.count("*").alias("_n"))
                   .where(F.col("_n") > 1).select("u"))
    nested = (edges.select(F.col("v").alias("u")).distinct()
              .join(edges.select("u"), "u", "left_semi"))
    return two_parents.union(nested).limit(1).count() == 0


def connected_components(nodes: DataFrame, links: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """Component label (least node id) of every node.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``hub`` (a node may link
    to several hubs, a hub to several nodes). Each hub becomes a star to its least node;
    while the edges are not yet one star per component, large-star and small-star steps
    alternate (Kiveris et al., 2014), which reaches that state in O(log^2 n) rounds, so
    long chains of shared mailboxes do not cost one round per link. Every step is a
    grouped minimum with partial aggregation and an equi-join whose build side has one
    row per node; a hot node (one with a huge neighbourhood) is split by adaptive skew
    handling. The edges are written to the session's checkpoint folder every round,
    which keeps the lineage short and makes a lost executor cost at most one round.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = nodes.select("node").distinct()
    edges = _hub_stars(nodes, links).checkpoint(eager=True)
    rounds = 0
    while not _is_star_forest(edges):
        if rounds == max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
        rounds += 1
    return (nodes.join(edges, nodes["node"] == edges["u"], "left")
            .select("node", F.coalesce("v", "node").alias("label")))


def with_component_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label")
