"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.skew import salted_join
from orderflow.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node`` and ``component`` for every node with an edge to another node. In each iteration a
    node takes the label with the smallest hash among itself and its neighbours, and nodes with the same label
    are merged. This shrinks the graph by a constant factor regardless of topology, so long chains
    need O(log n) iterations, each cheaper than the last (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    symmetric_edges_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, other)")
    )
    graph_df = materialize(symmetric_edges_df.distinct(), "graph")
    label_mappings = []
    while not graph_df.isEmpty():
        # Use each seed twice: a hub adopts its neighbours' minimum label, then propagates it to all of them.
        seed = len(label_mappings) // 2
        node_label, neighbour_label = (
            f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS name)"
            for endpoint in ("node", "other")
        )
        mapping_df = graph_df.groupBy("node").agg(
            F.expr(f"least({node_label}, min({neighbour_label})).name AS component")
        )
        label_mappings.append(materialize(mapping_df, "graph"))
        half_relabelled_df = salted_join(
            graph_df, label_mappings[-1], ["node"]
        ).selectExpr("other AS node", "component AS other")
        relabelled_df = salted_join(
            half_relabelled_df, label_mappings[-1], ["node"]
        ).selectExpr("component AS node", "other")
        graph_df = materialize(
            relabelled_df.filter("node != other").distinct(), "graph"
        )

    if not label_mappings:
        return graph_df.toDF("node", "component")
    labels_df = label_mappings.pop()
    while label_mappings:
        final_labels_df = labels_df.selectExpr(
            "node AS component", "component AS final"
        )
        labels_df = salted_join(
            label_mappings.pop(), final_labels_df, ["component"], "left"
        )
        labels_df = labels_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df
