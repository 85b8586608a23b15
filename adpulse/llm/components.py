"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import stored


def _to_least(neighbours: DataFrame) -> DataFrame:
    """(a, b) pairs joined with the least of a and all its b."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    return neighbours.join(least.withColumn("least", F.least("a", "least")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    joined = _to_least(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns ``a``, ``b`` of one ordered type) with the least node it reaches.

    Returns ``node`` and ``component``.  Null ends and links of a node to
    itself are ignored, repeated links count once; no links give no rows.
    Each round is stored, so a lost executor never costs earlier rounds again.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
