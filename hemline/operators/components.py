"""Connected components of a graph stored as an edge DataFrame."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.operators.joins import LookupTable
from hemline.runtime import materialize, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, which has two non-null node columns.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration assigns new random
    ranks and merges every node into the lowest-ranked of itself and its neighbours. The graph shrinks
    by a constant factor per iteration, so even a long chain converges in O(log n) iterations.
    ``component`` is the ID of one of the component's nodes.
    """
    edges = materialize(edges.toDF("node", "other"))
    mappings: list[LookupTable] = []
    for iteration in count():
        mappings.append(LookupTable(_find_representatives(edges, iteration), ["node"]))
        # Size estimates multiply with every join, so query planning stalls after a dozen consecutive checkpoints.
        edges, edge_count = materialize_with_metric(
            _contract_edges(edges, mappings[-1]), F.count("*"), as_table=True
        )
        if not edge_count:
            break

    # Compose the mappings in reverse, smallest first, so that only one join is as large as the graph.
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = components.join(mapping.table.toDF("member", "node"), "left")
        components = LookupTable(
            joined.select("member", F.coalesce("leader", "node")).toDF(
                "node", "leader"
            ),
            ["node"],
        )
    return components.table.withColumnRenamed("leader", "component")


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    adjacency = edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    ranked = [
        F.struct(
            F.xxhash64(F.lit(iteration), name).alias("rank"),
            F.col(name).alias("leader"),
        )
        for name in adjacency.columns
    ]
    return adjacency.groupBy("node").agg(
        F.min(F.least(*ranked))["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    """Replace both endpoints with their representatives, dropping self-loops and duplicate edges."""
    # Each pass replaces the first endpoint with its representative and swaps the endpoints.
    for _ in range(2):
        edges = (
            representatives.join(edges).select("other", "leader").toDF("node", "other")
        )
    non_loop_edges = edges.filter("node <> other")
    return non_loop_edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    ).distinct()
