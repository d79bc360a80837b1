"""Connected components by hooking roots onto smaller neighbours.

Each round, every component that touches one with a smaller label is hooked onto the
smallest such neighbour; chains of hooks are then followed to their end by pointer jumping,
and the links are rewritten between the components that remain. A component that does not
hook itself is touched by one that does, so the number of components at least halves in two
rounds and long chains take a number of steps that grows with the logarithm of their
length. The loop ends when no link joins two components; there is no limit on rounds.

Every round is checkpointed to cut lineage, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import checkpoint_dir


def _roots(hooks: DataFrame) -> DataFrame:
    """``hooks`` (``child``, ``parent``) with every parent replaced by the end of its chain."""
    while True:
        above = hooks.select(F.col("child").alias("parent"), F.col("parent").alias("above"))
        jumped = hooks.join(above, "parent", "left").select("child", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")).checkpoint()
        hooks = jumped.select("child", "parent")
        if jumped.where("moved").isEmpty():
            return hooks


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    moves = roots.select(F.col("child").alias(column), F.col("parent").alias("_to"))
    return rows.join(moves, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links``; component is the smallest node.

    NULL ends are ignored; a node linked only to itself is its own component.
    """
    checkpoint_dir(links.sparkSession)
    ends = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ends = ends.distinct().checkpoint()
    labels = ends.select(F.explode(F.array("low", "high")).alias("node")).distinct().withColumn("component", F.col("node"))
    open_links = ends.where("low < high")
    while not open_links.isEmpty():
        roots = _roots(open_links.groupBy(F.col("high").alias("child")).agg(F.min("low").alias("parent")).checkpoint())
        labels = _relabel(labels, "component", roots).checkpoint()
        moved = _relabel(_relabel(open_links, "low", roots), "high", roots)
        open_links = (
            moved.where("low != high").select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).distinct().checkpoint()
        )
    return labels.select("node", "component")


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``(node, component)`` where component is the smallest node id reachable through ``via``.

    Nodes that share a ``via`` value are all linked to its smallest node, one link each
    rather than one per pair. Pairs with a NULL are ignored.
    """
    known = edges.select(node, via).dropna().distinct()
    first = known.groupBy(via).agg(F.min(node).alias("_first"))
    return link_components(known.join(first, via), node, "_first").withColumnRenamed("node", node)
