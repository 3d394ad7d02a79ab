"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.plans.workspace import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for every non-root node. A component is identified by its root, its smallest id.

    ``input_edges`` has two id columns. Edges are directed from the larger id to the smaller. In each iteration, a node
    keeps only the edge to its smallest parent, reassigns its other edges to that parent, and then points to its
    grandparent (pointer jumping). This halves long chains, and converges when every edge points to its component's
    root. Nodes are only aggregated by minimum and joined many-to-one, so Spark can split a skewed key, such as a
    node with a third of all edges.
    """
    edges = stage(_canonicalize_edges(input_edges, *map(F.col, input_edges.columns)))
    while True:
        min_parents = stage(edges.groupBy("node").agg(F.min("parent").alias("least")))
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("least").alias("grandparent")
        )
        joined_edges = stage(
            edges.join(min_parents, "node").join(grandparents, "parent", "left")
        )
        is_min_parent = F.col("parent") == F.col("least")
        if joined_edges.where(~is_min_parent | F.isnotnull("grandparent")).isEmpty():
            return min_parents.toDF("doc_id", "component_id")
        source = F.when(is_min_parent, F.col("node")).otherwise(F.col("least"))
        edges = stage(
            _canonicalize_edges(
                joined_edges, source, F.coalesce("grandparent", "parent")
            )
        )


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``components``, a result of ``connected_components``, updated with ``new_edges``.

    Each existing component is first contracted to its root, so iterations shuffle only the new edges, not its members.
    """
    edges = new_edges.toDF("one", "other")
    merged = connected_components(
        _map_to_component_ids(
            _map_to_component_ids(edges, "one", components), "other", components
        )
    )
    return _map_to_component_ids(components, "component_id", merged).unionByName(merged)


def _map_to_component_ids(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its component id."""
    with_roots = df.join(components.toDF(column, "root"), column, "left")
    return with_roots.withColumn(column, F.coalesce("root", column)).select(*df.columns)


def _canonicalize_edges(edges: DataFrame, source: Column, target: Column) -> DataFrame:
    endpoints = F.greatest(source, target).alias("node"), F.least(source, target).alias(
        "parent"
    )
    return edges.where(source != target).select(*endpoints).distinct()
