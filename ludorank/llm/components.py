"""Connected components of a graph held as a table of links.

Alternating star contraction: every node's links are moved to its smallest
neighbour, first for larger and then for smaller neighbours, until each
component is one star around its smallest node. Each round is a grouped
minimum, which combines before the shuffle, and a join that adaptive
execution may split; no node's neighbours are ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludorank.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every linked node that isn't its component's smallest.

    ``links`` has two columns of one orderable type. Links to null and from a
    node to itself are ignored; repeated links count once.
    """
    a, b = links.columns
    stars = stage(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    seen = None
    while (now := _digest(stars)) != seen:
        seen = now
        stars = stage(_contract(stars), "stars")
    return stars


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _contract(stars: DataFrame) -> DataFrame:
    """One round; in and out, ``root`` is smaller than ``node``."""
    both = stars.select("node", F.col("root").alias("near")).union(stars.select("root", "node"))
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    larger = (both.join(least, "node").where(F.col("near") > F.col("node"))
              .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
    least = larger.groupBy("node").agg(F.min("near").alias("least"))
    moved = (larger.join(least, "node").where(F.col("near") != F.col("least"))
             .select(F.col("near").alias("node"), F.col("least").alias("root")))
    return moved.union(least).distinct()
