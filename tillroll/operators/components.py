"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from tillroll.operators.joins import join_parent
from tillroll.runtime.scratch import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: the node with the lowest seeded hash among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed))

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = adjacency.groupBy("node").agg(
        min_by("neighbour", hash_node("neighbour")).alias("neighbour")
    )
    leader = when(
        hash_node("neighbour") < hash_node("node"), col("neighbour")
    ).otherwise(col("node"))
    return min_neighbours.select("node", leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = join_parent(
            relabelled,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            keys_from=edges,
        )
    return (
        relabelled.where("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (two id columns) with a representative node as its `component`.

    Each iteration shrinks the graph by a constant factor regardless of its shape, so a chain of a million edges
    takes about twenty iterations over progressively less data. A component is never collected in one place. The
    first iteration scans `edges` several times, so it should be materialized.
    """
    edges = edges.toDF("a", "b")
    leader_mappings = []
    for seed in count():
        leader_mappings.append(materialize(_select_leaders(edges, seed)))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = join_parent(
            leaders, components.toDF("leader", "final"), "leader", "left"
        )
        components = joined.select("node", coalesce("final", "leader"))
    return components.toDF("node", "component")
