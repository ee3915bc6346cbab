"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsmith.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node other than the roots themselves.

    ``links`` has columns ``a`` and ``b``. Each pass ties every node's
    larger neighbours to its smallest neighbour, and then the smaller ones as well, so paths
    shorten quickly until only stars around the smallest nodes are left; links that come as
    such stars need no pass. Smallest neighbours are found by aggregates that combine before
    the shuffle. A pass is written out, and reads nothing but the one before.
    """
    now = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct(), "links")
    while not _only_stars(now):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        large = cut_lineage(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = cut_lineage(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every ``u`` has a single ``v``, and none is itself the ``v`` of another."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).filter(
        "up > 1 or (up = 1 and least = 0)").isEmpty()
