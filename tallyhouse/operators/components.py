"""Connected components by alternating large-star and small-star steps.

The number of iterations grows with the logarithm of the longest path, and the edge count never increases
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). A node's neighbours are aggregated
and joined back rather than collected, so even a high-degree node is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.workspace import materialize, temporary_folder


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected ``node`` with the minimum node of its ``component``. The minimum node itself has no row."""
    oriented_edges = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with temporary_folder(edges.sparkSession, "passes") as temp_dir:
        oriented_edges = materialize(oriented_edges.distinct(), "links", temp_dir)
        while not _has_converged(oriented_edges):
            oriented_edges = materialize(
                _small_star(_large_star(oriented_edges)), "links", temp_dir
            )
        return materialize(oriented_edges.toDF("node", "component"), "components")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
