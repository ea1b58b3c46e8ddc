"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.execution import materialize
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import alias_columns


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given an edge list, return `node` and `component` for every node except component roots.

    The root is the component's smallest node and serves as its id. Each iteration sets every node's
    parent to its smallest neighbour, shortcuts it to the grandparent, and rewires all other edges to
    their endpoints' parents (Liu and Tarjan, 2019), until only stars remain. Iterations are
    materialized, so losing an executor recomputes only part of one. High-degree nodes are
    aggregated and salted to handle skew; their neighbours are never collected.
    """
    edges = _canonicalize_edges(pairs)
    while True:
        adjacency = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
        nodes = adjacency.groupBy("node").agg(
            *alias_columns(least=F.min("neighbour"), count=F.count("*"))
        )
        internal_nodes = materialize(nodes.where(F.col("count") > 1))
        parents = internal_nodes.where(F.col("least") < F.col("node")).drop("count")
        if parents.isEmpty():
            return edges.toDF("node", "component")
        for join_key, salt_col in (("high", "low"), ("low", "high")):
            lookup = parents.toDF(join_key, f"{join_key}_least")
            counts = internal_nodes.toDF(join_key, "least", "count")
            edges = enrich(edges, lookup, join_key, counts=counts, salt_by=salt_col)
        high_parent = F.when(F.col("high_least") != F.col("low"), F.col("high_least"))
        edges = _canonicalize_edges(
            edges.select(
                F.coalesce(high_parent, "high"), F.coalesce("low_least", "low")
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    edges = edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    high = F.greatest("one", "other")
    low = F.least("one", "other")
    return materialize(edges.select(high.alias("high"), low.alias("low")).distinct())
