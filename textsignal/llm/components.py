"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from textsignal.operators.frames import left_join_lookup, materialize_narrow


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``input_edges`` has two node columns. The number of iterations is logarithmic in the component size,
    and the edge count never increases. No step collects all of a node's neighbours in a single task.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize_narrow(edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_narrow(_small_star(_large_star(edges)).distinct(), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return left_join_lookup(edges, col("root"), _min_neighbours(edges)).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum neighbour, replacing the original edges."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return left_join_lookup(edges, col("node"), _min_neighbours(edges)).select(
        node.alias("node"), col("lowest").alias("root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_narrow(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("has_root") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
