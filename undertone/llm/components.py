"""Distributed connected components, where each task processes only a subset of the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.sources.workspace import ScratchTables


def connected_components(input_edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Label each non-root ``doc_id`` with its component's root (smallest id) as ``class_id``.

    ``input_edges`` has two id columns. In each iteration, every vertex takes its smallest neighbor
    as its parent and shortcuts to its grandparent, while its other edges move to their endpoints'
    parents. The edge count never grows, and O(log² n) iterations leave only star graphs. See Liu
    and Tarjan, "Simple concurrent labeling algorithms for connected components" (2019).

    Both sides of every join are materialized so adaptive execution can handle skew at the roots.
    """
    edges = scratch.keep(
        _orient_edges(input_edges.toDF("a", "b").withColumn("moved", F.lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = scratch.keep(edges.groupBy("high").agg(F.min("low").alias("parent")))
        edges_with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        updated_edges = edges_with_parents.selectExpr(
            "if(low = parent, high, parent) AS a",
            "coalesce(above, low) AS b",
            "low <> parent OR above IS NOT NULL AS moved",
        )
        edges = scratch.keep(_orient_edges(updated_edges))
    return edges.selectExpr("high AS doc_id", "low AS class_id")


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low", "moved")
    return (
        oriented.filter("high > low")
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
