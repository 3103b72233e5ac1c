"""Connected groups of a link table of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Every pair with the smallest node around its ``a`` as ``root``.

    The smallest node is a partial aggregate and the pairs meet it in a join, so a node with
    very many neighbours is never gathered in one place.
    """
    return pairs.join(pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")), "a")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is linked to one root, and no root to another."""
    ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("a").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return ends.where("up > 1 or (up = 1 and down > 0)").isEmpty()


def connected_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every linked node but the roots.

    ``links`` has two columns of one orderable type, one row per link in either direction;
    loops and repeats do no harm. Each round links nodes to the smallest node of their
    surroundings, first upwards and then downwards, and writes the table to the shared folder;
    the rounds are about the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = stored(links, "links")
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        upward = _to_smallest(both).where("b > a and b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = _to_smallest(upward.distinct())
        downward = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(moved.select("a", "root"))
        links = stored(downward.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
