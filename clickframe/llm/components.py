"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.operators.lookup import Lookup
from clickframe.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its `component`, identified by a member node.

    Each iteration ranks the nodes in a new random order, labels every node with the first-ranked of
    itself and its neighbours, and merges nodes with the same label. The graph shrinks by a constant factor
    per iteration, even for a long chain. No task ever collects a full adjacency list or component.
    """
    label_maps: list[Lookup] = []
    edges = materialize(edges.select("a", "b").distinct())
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(label_maps)), "neighbour")
        )
        label_map = Lookup.of(
            neighbours.groupBy("node").agg(representative.alias("name")), "node", "name"
        )
        with_source_label = label_map.attach(edges, "a", "x", spread_by="b")
        relabelled = label_map.attach(
            with_source_label, "b", "y", spread_by="a", keys_from=edges
        )
        edges = materialize(
            relabelled.where("x <> y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct()
        )
        label_maps.append(label_map)
    if not label_maps:
        return edges.toDF("node", "component")

    components = label_maps.pop()
    for label_map in reversed(label_maps):
        resolved = components.attach(
            label_map.entries, "value", "later", spread_by="key"
        )
        components = Lookup.of(resolved, "key", "coalesce(later, value)")
    return components.entries.toDF("node", "component")
