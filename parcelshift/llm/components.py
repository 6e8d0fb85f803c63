"""Large-star/small-star algorithm from Kiveris et al. 2014, "Connected components in MapReduce and beyond"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from parcelshift.operators.joins import lookup_join
from parcelshift.sources.scratch import Save


def connected_components(edges: DataFrame, save: Save) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. That root node has no output row.

    ``edges`` has the same two columns and is treated as undirected. The iteration count grows with the logarithm of the
    longest path. Adjacency lists are never collected: neighbours are aggregated to their minimum, which is joined back.
    """
    columns = ("node", "component")
    edges = (
        edges.filter("node != component")
        .select(greatest(*columns), least(*columns))
        .toDF(*columns)
    )
    while not _is_star_forest(edges := save(edges.distinct())):
        edges = _small_star(save(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_nodes = edges.groupBy(col("node").alias("component")).agg(
        F.min("component").alias("lowest")
    )
    return lookup_join(edges, min_nodes, ["component"]).selectExpr(
        "node", "coalesce(lowest, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    return lookup_join(edges, min_nodes, ["node"], "inner").selectExpr(
        "if(component = lowest, node, component) AS node", "lowest AS component"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (end, points)"
    )
    return (
        endpoints.groupBy("end")
        .agg(expr("any(points) AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )
