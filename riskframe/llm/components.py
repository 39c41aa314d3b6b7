"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b).

    The component is the smallest node that can be reached.  Nodes without a
    link to another node have no row; links with a null end are ignored.

    Each pass links the larger neighbours of every node to its smallest
    neighbour, then its smaller ones.  The number of links never grows and
    the passes needed grow with the logarithm of the longest chain.  The
    smallest neighbours are written before they are joined back, so both
    sides of the join are plain shuffles and Spark can split the links of a
    node that holds a large share of them.
    """
    stars = materialize(_ordered(links))
    while not _settled(stars):
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        large = _pull(both).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        down = materialize(_ordered(large)).select(F.col("high").alias("node"), F.col("low").alias("other"))
        small = _pull(down).select(
            F.explode(
                F.array(
                    F.struct(F.col("other").alias("a"), F.col("least").alias("b")),
                    F.struct(F.col("node").alias("a"), F.col("least").alias("b")),
                )
            ).alias("link")
        )
        stars = materialize(_ordered(small.select("link.a", "link.b")))
    leaves = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .distinct()
    )


def _pull(links: DataFrame) -> DataFrame:
    """The links (node, other) with the smallest of the node and all its neighbours."""
    least = materialize(links.groupBy("node").agg(F.min("other").alias("least")))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _settled(stars: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has just one, which itself has none."""
    roles = stars.select(F.col("high").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        stars.select(F.col("low").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    open_nodes = (
        roles.groupBy("node")
        .agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        .where("below > 1 or (below = 1 and above = 1)")
    )
    return open_nodes.isEmpty()
