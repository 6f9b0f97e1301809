"""Connected components of an arbitrary graph, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate
from alertrisk.llm.shuffles import skew_aware_join, checkpoint_and_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of ``edges(a, b)`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which reduce even a path graph to a
    star in a logarithmic number of iterations. Each step is a partial aggregation and a join, so the neighbours
    of a high-degree node are never collected in one task. Self-loops and edges with a null endpoint are ignored.
    """
    edges = checkpoint_and_cleanup(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_cleanup(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = aggregate(edges, ["high"], parent="min(low)").withColumnRenamed(
        "high", "low"
    )
    return skew_aware_join(edges, parents, ["low"], "left").selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_parents = skew_aware_join(
        edges, aggregate(edges, ["high"], parent="min(low)"), ["high"]
    )
    return with_parents.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_parent)"
    )
    return (
        aggregate(endpoints, ["node"], unsettled="any(has_parent) AND count(*) > 1")
        .where("unsettled")
        .count()
        == 0
    )
