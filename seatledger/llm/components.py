"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.frames import Workspace


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``pairs`` is an edge list of ``doc_id`` and ``other_id``. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected components in MapReduce and beyond" (2014). The
    edge count never grows, and even a path graph converges in few iterations. Adjacency lists are
    never collected: each node's minimum neighbour is aggregated and joined back.
    """
    edges = _store_edges(
        pairs.filter("doc_id != other_id"), "doc_id", "other_id", workspace
    )
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_neighbours = _min_neighbours(edges, workspace).withColumnRenamed(
            "high", "low"
        )
        joined = edges.join(min_neighbours, "low", "left")
        edges = _store_edges(joined, "high", F.coalesce("least", "low"), workspace)
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        joined = edges.join(_min_neighbours(edges, workspace), "high")
        src = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = _store_edges(joined, src, "least", workspace)
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )


def _store_edges(df: DataFrame, src, dst, workspace: Workspace) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return workspace.store(df.select(*endpoints).distinct())


def _min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize each ``high`` node's minimum neighbour so that AQE can split a skewed join."""
    return workspace.store(edges.groupBy("high").agg(F.min("low").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter("is_high = 1 AND edges > 1").count() == 0
