"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _are_stars(links: DataFrame) -> bool:
    """True if every node is either tied to one smaller node alone or to larger ones alone."""
    ends = links.select(F.col("a").alias("node"), F.lit(0).alias("below")).unionAll(links.select("b", F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("n"), F.min("below").alias("least")).where("n > least").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), a < b: root is the smallest node it is connected to.

    Large and small stars in turn: first every larger neighbour, then every smaller one, is tied
    to the smallest neighbour, until all components are stars. Neighbours are reduced to their minimum, never
    listed, so a node may have any number of them.
    """
    links = links.select("a", "b").distinct().checkpoint()
    while not _are_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        tied = large.join(least, "b")
        links = (
            tied.select(F.col("m").alias("a"), "b").unionAll(tied.select(F.col("m").alias("a"), F.col("a").alias("b"))).where("a < b").distinct()
        ).checkpoint()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionAll(links.select("a", "a").distinct().toDF("node", "root"))
