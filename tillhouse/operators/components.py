"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Long chains converge in a logarithmic number of steps. Each step needs only every node's smallest neighbour,
which supports partial aggregation, so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _smallest_neighbours(edges).toDF("low", "smallest"), "low", "left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _smallest_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), col("smallest").alias("low"))


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``node`` row per edge endpoint, with the edge's lower endpoint as its ``root``."""
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("root")
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the smallest reachable node."""
    edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct())
        nodes = (
            _edge_endpoints(edges)
            .groupBy("node")
            .agg(F.min("root").alias("component"), F.max("root").alias("other"))
        )
        if nodes.filter(col("component") != col("other")).isEmpty():
            return nodes.drop("other")
