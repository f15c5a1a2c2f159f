"""Computes connected components of a large graph using tree hooking and path compression.

Labels map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from trialmetry.llm.frames import skew_safe_join, stored


def with_root(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str, spread_by: str
) -> DataFrame:
    """Set ``output_col`` to the root of the node in ``node_col``."""
    lookup_df = labels.select(col("node").alias(node_col), col("root").alias("_root"))
    joined_df = skew_safe_join(df, lookup_df, node_col, spread_by, "left")
    return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node in a forest at its root. Each pointer-jumping pass halves the depth."""
    while True:
        grandparents = stored(
            with_root(parents, parents, "root", "above", spread_by="node"), "forest"
        )
        parents = grandparents.select("node", col("above").alias("root"))
        if grandparents.filter(col("above") != col("root")).isEmpty():
            return parents


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their roots, dropping self-loops and duplicates."""
    edges = with_root(edges, labels, "a", "root_a", spread_by="b")
    edges = with_root(edges, labels, "b", "root_b", spread_by="a")
    cross_edges = edges.filter(col("root_a") != col("root_b"))
    return stored(
        cross_edges.select("root_a", "root_b").toDF("a", "b").distinct(), "edges"
    )


def connected_components(
    edges: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return component labels for ``edges``, a checkpointed two-column table with no self-loops.

    Existing ``labels`` are treated as additional edges. Each iteration hooks every node to its
    smallest neighbour, and two iterations at least halve the number of unconverged components.
    """
    edges = edges.toDF("a", "b")
    if labels is not None and not edges.isEmpty():
        edges = _contract_edges(edges, labels)
    while not edges.isEmpty():
        min_neighbour = F.min(least("a", "b")).alias("root")
        parents = stored(
            edges.groupBy(greatest("a", "b").alias("node")).agg(min_neighbour), "forest"
        )
        roots = _compress_paths(parents)
        edges = _contract_edges(edges, roots)
        if labels is not None:
            updated_labels = with_root(labels, roots, "root", "root", spread_by="node")
            roots = stored(roots.unionByName(updated_labels), "components")
        labels = roots
    return edges.toDF("node", "root") if labels is None else labels
