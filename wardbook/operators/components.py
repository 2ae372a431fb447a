"""Compute the connected components of an undirected graph from its edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wardbook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with a `component`, the ID of one node in that component.

    `edges` has the columns `node` and `neighbour` and is treated as undirected. In each iteration,
    every node selects a representative from itself and its neighbours, and nodes with the same
    representative are contracted. Selection is by hash rather than by ID, so a path roughly halves
    in length per iteration regardless of ID order, and each iteration processes fewer edges.
    """
    edges = materialize(edges.where(col("node") != col("neighbour")))
    mappings = []
    while not edges.isEmpty():
        # Use each seed for two iterations, the number needed to contract a high-degree node.
        representatives = materialize(
            _select_representatives(edges, seed=len(mappings) // 2)
        )
        edges = materialize(_contract_edges(edges, representatives))
        mappings.append(representatives)
    if not mappings:
        return edges.select("node", col("node").alias("component"))

    components = mappings.pop()
    for representatives in reversed(mappings):
        final_representatives = components.toDF("leader", "final_leader")
        components = representatives.join(
            final_representatives, "leader", "left"
        ).select("node", coalesce("final_leader", "leader"))
    return components.toDF("node", "component")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(column: str) -> Column:
        return xxhash64(lit(seed), column)

    node_if_preferred = when(priority("node") < priority("neighbour"), col("node"))
    candidates = edges.select(
        coalesce(node_if_preferred, "neighbour").alias("leader"),
        explode(array("node", "neighbour")).alias("node"),
    )
    return candidates.groupBy("node").agg(
        min_by("leader", priority("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("node", "one"), "node")
        .join(representatives.toDF("neighbour", "other"), "neighbour")
        .where(col("one") != col("other"))
        .select(least("one", "other"), greatest("one", "other"))
        .toDF("node", "neighbour")
        .distinct()
    )
