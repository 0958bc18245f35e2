"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.relational import null_safe_join
from tenderlens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another node by ``(a, b)`` edges.

    A component is identified by one of its members. Each iteration merges nodes that share the same
    minimum hash within two hops. This shrinks even long chains by a constant factor and never
    collects a node's adjacency list.
    """
    symmetric_edges = edges.filter("a != b").selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    graph = materialize(symmetric_edges.distinct())
    mappings: list[DataFrame] = []
    while not graph.isEmpty():
        mappings.append(materialize(_min_hash_neighbours(graph, seed=len(mappings))))
        graph = materialize(_contract_graph(graph, mappings[-1]))

    components = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _min_hash_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash within two hops."""

    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    one_hop = (
        graph.groupBy("a")
        .agg(F.least(F.min(hash_priority("b")), hash_priority("a")))
        .toDF("b", "lowest")
    )
    two_hop = (
        null_safe_join(graph, one_hop, ["b"])
        .groupBy("a")
        .agg(F.min("lowest").alias("lowest"))
    )
    return two_hop.selectExpr("a AS node", "lowest.node AS component")


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace edge endpoints with their components, dropping self-loops and duplicate edges."""
    return (
        graph.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .selectExpr("new_a AS a", "new_b AS b")
        .filter("a != b")
        .distinct()
    )
