"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge
count never grows, and the number of iterations is roughly logarithmic in the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from storelens.llm.groups import with_group_aggregates
from storelens.sources.scratch import checkpoint_rows, iteration


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given (low, high) edges with low < high.

    The root is the smallest node of the component, and has no row of its own. Every iteration is
    checkpointed to shared storage, so a lost executor costs at most one iteration.
    """
    with iteration() as checkpoint:
        edges = checkpoint(edges.select("low", "high").distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges)))
        return checkpoint_rows(edges.selectExpr("high AS node", "low AS root"))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, low, high, high, low) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrise_edges(edges).groupBy("node")
    not_converged = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        edges_by_node.agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], "other", least=(F.min, "other")
    )
    return with_min_neighbour.filter("other > node").selectExpr(
        "least(least, node) AS low", "other AS high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(
        edges, ["high"], "low", least=(F.min, "low")
    )
    return with_min_neighbour.selectExpr(
        "least AS low", "if(low = least, high, low) AS high"
    ).distinct()
