"""Connected components of a link table, as rounds of joins and aggregations.

Each round points every node of a star at the star's smallest node. Large and small stars alternate
until only separate stars are left, which takes a logarithmic number of rounds; no link leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.session import WorkFolder


def _only_stars(links: DataFrame) -> bool:
    """Whether every larger node has one link, and leads to a node that leads nowhere."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or up = 1 and down = 1").count() == 0


def components(links: DataFrame, work: WorkFolder) -> DataFrame:
    """Give (``node``, ``component``) for every node of links (a, b); component is its smallest node.

    Nodes without links do not appear. Links may repeat, and may be given in either direction.
    """
    small, large = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links = work.stage(links.where("a != b").select(large, small).distinct())
    while not _only_stars(links):
        # Large star: larger neighbours of a node move to the smallest node next to it.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        moved = work.stage(moved)
        # Small star: smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        rest = moved.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = work.stage(rest.union(least.select("a", F.col("m").alias("b"))).distinct())
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
