"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.operators.joins import LookupTable
from hemline.runtime import materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. These root nodes get no row of their own.

    ``node_pairs`` is a two-column edge list; self-loops, duplicates and nulls are ignored. Neither step
    increases the edge count or collects an adjacency list: each node's smallest neighbour is aggregated
    and joined back as a :class:`LookupTable`. Each iteration is materialized to the shared folder.
    """
    edges = node_pairs.toDF("one", "other").filter("one <> other")
    edges = edges.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    while True:
        edges = materialize(edges.distinct(), as_table=True)
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, which may be itself."""
    min_neighbours = LookupTable(
        edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest"), ["low"]
    )
    return min_neighbours.join(edges, "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = LookupTable(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), ["high"]
    )
    return min_neighbours.join(edges).selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
