"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. The number of edges never
grows, and each node's neighbours are partially aggregated to their minimum before any shuffle, so
high-degree nodes cost no more than other nodes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import hash_prefixed_keys


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    """Return each node's minimum root, grouped so that a join shuffles both sides and AQE can split skewed keys."""
    return (
        edges.groupBy(*hash_prefixed_keys(["node"]))
        .agg(F.min("root").alias("lowest"))
        .select("node", "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_min_root_per_node(edges), "node").select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = F.array(
        *(
            F.struct(F.col(name).alias("id"), F.lit(name == "root").alias("is_root"))
            for name in edges.columns
        )
    )
    degrees = (
        edges.select(F.inline(endpoints))
        .groupBy("id")
        .agg(F.count("*").alias("n"), F.every("is_root").alias("is_root"))
    )
    return degrees.filter(~F.col("is_root") & (F.col("n") > 1)).count() == 0


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a `node` to a smaller `root`.

    The minimum nodes have no output row. `materialize` stores each iteration's edges to truncate their lineage.
    """
    while not _has_converged(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges
