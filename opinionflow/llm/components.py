"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinionflow.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links`` ``(a, b)``, with the smallest node as root.

    Each step links every node's larger neighbours to its smallest one, then its smaller
    neighbours likewise. Long chains halve with each step, and the links end as stars around the
    roots. Minima are combined before the shuffle; a node with very many links sends one row per
    task. Checkpoints in the shared folder cut the lineage of each step.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a != b").distinct().checkpoint())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a")
        links = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b")))
                 .where("a != b").distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
