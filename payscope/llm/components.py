"""Distributed connected components for graphs of any size and shape, using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.joins import join_materialized_lookup
from payscope.runtime import scratch_tables, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(doc_id, component_id)` for every id in an edge list connected to a smaller id.

    Each edge points from a child to a smaller parent. Each iteration rewires edges to the minimum
    parents of their endpoints, halving every path, until each component is a star around its
    smallest id. High-degree nodes are pre-aggregated before the shuffle and salted in the joins,
    and every iteration is materialized.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(_orient_edges(edges))
        while not (
            unconverged_df := materialize(_find_unconverged_nodes(edges))
        ).isEmpty():
            joined_df = join_materialized_lookup(
                edges, unconverged_df.toDF("child", "lowest"), ["child"], "left"
            )
            joined_df = join_materialized_lookup(
                joined_df,
                unconverged_df.toDF("parent", "grandparent"),
                ["parent"],
                "left",
            )
            # Keep each child's edge to its minimum parent and move its other edges to that parent.
            new_child = F.when(F.col("lowest") < F.col("parent"), F.col("lowest"))
            rewired_df = joined_df.select(
                F.coalesce(new_child, "child"), F.coalesce("grandparent", "parent")
            )
            edges = materialize(_orient_edges(rewired_df))
        return stage(edges.toDF("doc_id", "component_id"))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("a", "b").filter(F.col("a") != F.col("b"))
    child = F.greatest("a", "b").alias("child")
    parent = F.least("a", "b").alias("parent")
    return edges.select(child, parent).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the child nodes with more than one edge, each with its minimum parent."""
    as_child = edges.select(F.col("child").alias("node"), "parent")
    as_parent = edges.select("parent", F.lit(None).cast("long"))
    nodes = as_child.union(as_parent).groupBy("node")
    nodes = nodes.agg(F.min("parent").alias("lowest"), F.count("*").alias("degree"))
    return nodes.filter(F.col("lowest").isNotNull() & (F.col("degree") > 1)).drop(
        "degree"
    )
