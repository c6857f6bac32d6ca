"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A step
never increases the edge count, and a chain of n nodes needs about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small
from jobmarket.sources.storage import checkpoint, checkpoint_with_count

EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for an undirected graph given as two columns of one orderable type.

    The root is the minimum node of a component. Roots and isolated nodes get no row of their own.
    """
    src_col, dst_col = edges.columns
    directed_edges, n_edges = checkpoint_with_count(
        edges.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    # The edge count never grows, so a small graph can use fewer partitions in every iteration.
    n_partitions = n_edges // EDGES_PER_TASK + 1
    directed_edges = directed_edges.coalesce(n_partitions)
    while not _is_forest_of_stars(directed_edges, n_partitions):
        directed_edges = checkpoint(
            _small_star(
                _large_star(directed_edges, n_partitions), n_partitions
            ).coalesce(n_partitions)
        )
    return directed_edges


def _get_min_roots(edges: DataFrame, key: str, n_partitions: int) -> DataFrame:
    min_roots = edges.groupBy(F.col("node").alias(key)).agg(
        F.min("root").alias("lowest")
    )
    return broadcast_if_small(min_roots.coalesce(n_partitions))


def _large_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Replace each edge's root with the minimum node that root points to, if any."""
    joined_df = edges.join(_get_min_roots(edges, "root", n_partitions), "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Point each node and its other roots to the node's minimum root."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_get_min_roots(edges, "node", n_partitions), "node")
        .select(new_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame, n_partitions: int) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    is_violation = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    node_checks = (
        endpoints.groupBy("end")
        .agg(is_violation.alias("tangled"))
        .coalesce(n_partitions)
    )
    return node_checks.where("tangled").isEmpty()
