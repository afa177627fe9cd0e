"""Compute the connected components of a graph of any size.

Each iteration contracts the edges locally within partitions of bounded size, then merges across partitions
with a large-star and a small-star step (Kiveris et al., 2014). No step increases the edge count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import materialize, run_with_metrics
from riverledger.kernels import graph
from riverledger.operators.salting import salted_join

# Maximum number of edges contracted per task. Contraction uses about 100 bytes of memory per edge.
EDGES_PER_TASK = 1_000_000


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return salted_join(edges, min_neighbours, "root", "left", "node").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = salted_join(
        edges, _get_min_neighbours(edges), "node", spread="root"
    )
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_root) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, return each `node` with the minimum node of its component as `root`.

    The minimum node itself has no output row. Edges are undirected and may contain duplicates.
    """
    edges = input_edges.select("node", "root")
    while True:
        edges, metrics = run_with_metrics(materialize, edges, size=F.count("*"))
        num_partitions = max(math.ceil(metrics["size"] / EDGES_PER_TASK), 1)
        edges = materialize(
            edges.repartition(num_partitions).mapInArrow(
                graph.contract, "node long, root long"
            )
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))
