"""Graph traversals implemented as iterative joins. The number of joins is logarithmic in the longest path."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.operators.core.joins import Lookup
from callfloor.sources.scratch import stage_table


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` pointers, one per node, to the terminal ID that has no outgoing pointer.

    Returns ``node``, the terminal ID as ``end``, and ``hops``. The last two are null for nodes that
    lead into a cycle. Uses pointer jumping: each iteration advances a node to its target's target,
    doubling the distance covered. The shortest unresolved acyclic path always resolves in the next
    iteration, so once an iteration resolves nothing, only cycles remain.
    """
    paths = stage_table(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    next_hop_lookup = Lookup.measured(_alias_as_next_hop(paths), ["target"])
    active_count = None
    while True:
        advanced = (
            replace(next_hop_lookup, rows=_alias_as_next_hop(paths))
            .attach(paths.filter("NOT ended"), "node")
            .selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        paths = stage_table(
            advanced.unionByName(paths.filter("ended")).hint("rebalance")
        )
        previous_count = active_count
        active_count = paths.filter("NOT ended").count()
        if active_count in (0, previous_count):
            return paths.selectExpr(
                "node",
                "IF(ended, target, NULL) AS end",
                "IF(ended, hops, NULL) AS hops",
            )


def _alias_as_next_hop(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "node AS target",
        "target AS next_target",
        "hops AS next_hops",
        "ended AS next_ended",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(node, target)`` edges with the minimum node ID in their component.

    Returns ``node`` and ``component`` for every node except each component's minimum. Each iteration
    merges a node into its smallest neighbor, which at least halves the node count every two iterations.
    """
    edges = _orient_edges(edges)
    parent_pointers = edges.limit(0)
    while not edges.isEmpty():
        roots = follow_pointers(
            edges.groupBy("node").agg(F.min("target").alias("target"))
        ).select("node", "end")
        parent_pointers = parent_pointers.unionByName(
            roots.withColumnRenamed("end", "target")
        )
        root_lookup = Lookup.measured(roots, ["node"])
        edges = _orient_edges(
            _contract_and_reverse_edges(
                _contract_and_reverse_edges(edges, root_lookup), root_lookup
            )
        )
    return follow_pointers(parent_pointers).selectExpr("node", "end AS component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher to the lower node ID, dropping duplicates and self-loops."""
    oriented = edges.selectExpr(
        "greatest(node, target) AS node", "least(node, target) AS target"
    )
    return stage_table(oriented.filter("node <> target").distinct())


def _contract_and_reverse_edges(edges: DataFrame, root_lookup: Lookup) -> DataFrame:
    return root_lookup.attach(edges, "target").selectExpr(
        "target AS node", "coalesce(end, node) AS target"
    )
