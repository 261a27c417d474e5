"""Connected components of a graph stored as a DataFrame of edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which turn every component into a star centred on its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from foldwise.operators.joins import attach
from foldwise.runtime import TemporaryCheckpoints, materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted."""
    edges = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    with TemporaryCheckpoints() as checkpoints:
        edges = materialize(edges.distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)).distinct())
            checkpoints.drop_all_but(edges)
        return checkpoints.keep(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    nodes = edges.select(explode(array("root", "node")).alias("end"), "root")
    minima = nodes.groupBy("end").agg(
        F.min("root").alias("lowest"), count("*").alias("degree")
    )
    updates = minima.filter(col("lowest") < col("end")).withColumnRenamed("end", "root")
    joined = attach(edges, updates, "root", "degree", "node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("degree")
    )
    joined = attach(edges, minima.filter(col("degree") > 1), "node", "degree", "root")
    new_node = when(col("root") > col("lowest"), col("root")).otherwise(col("node"))
    return joined.select(
        new_node.alias("node"), coalesce("lowest", "root").alias("root")
    )
