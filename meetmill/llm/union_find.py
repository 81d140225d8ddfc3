"""Distributed union-find. The forest is a (node, root) DataFrame with one row per non-root node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from meetmill.session import PersistFn


def find(
    df: DataFrame, forest: DataFrame, node: str = "node", root: str = "root"
) -> DataFrame:
    """Look up the root of each value in the ``node`` column and store it in the ``root`` column."""
    joined = df.join(forest.toDF(node, "found"), node, "left")
    return joined.withColumn(root, coalesce("found", node)).drop("found")


def _compress_paths(forest: DataFrame, persist: PersistFn) -> DataFrame:
    """Point every node directly at its root using pointer jumping. Each iteration halves all path lengths."""
    while True:
        with_grandparents = persist(find(forest, forest, "root", "above"))
        forest = with_grandparents.selectExpr("node", "above AS root")
        if with_grandparents.filter("above != root").isEmpty():
            return forest


def _build_forest(edges: DataFrame, persist: PersistFn) -> DataFrame | None:
    """Attach each node to its smallest lower neighbor, then merge the trees that are still connected by edges."""
    if edges.isEmpty():
        return None
    parents = edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
    return union(edges, persist, _compress_paths(persist(parents), persist))


def union(
    edges: DataFrame, persist: PersistFn, forest: DataFrame | None = None
) -> DataFrame:
    """Merge the trees connected by each (low, high) edge. The root of each tree is its smallest node.

    The number of connected trees halves at least every two iterations, and each iteration processes only the remaining
    edges between trees. All steps are joins and partial aggregations, so no tree is ever collected in a single task.
    """
    if forest is None:
        edges = persist(edges.select("low", "high"))
        forest = _build_forest(edges, persist)
        return edges.toDF("node", "root") if forest is None else forest
    root_edges = find(find(edges, forest, "low", "low"), forest, "high", "high").filter(
        "low != high"
    )
    root_forest = _build_forest(
        persist(
            root_edges.selectExpr(
                "least(low, high) AS low", "greatest(low, high) AS high"
            ).distinct()
        ),
        persist,
    )
    return (
        forest
        if root_forest is None
        else persist(
            find(forest, root_forest, "root")
            .unionByName(root_forest)
            .select("node", "root")
        )
    )
