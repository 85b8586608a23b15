"""Sharding by jump consistent hashing: no ring table, and minimal movement when shards are added.

A key starts in shard 0 and jumps to ever higher shards as shards are added;
from shard b it next jumps to ``floor((b + 1) / r)``, where r is a number in
(0, 1] drawn from the key and b.  Its shard among n is the last one below n, so
one more shard only takes keys into itself.  Hashing the pair (key, b) takes
the place of a seeded generator, which lets the jumps run as a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key of any type; a null key is a key like any other."""
    text = F.coalesce(key.cast("string"), F.lit("\x00null"))

    def jump(at: Column, _: Column) -> Column:
        # 53 random bits fill a double's mantissa exactly.
        drawn = (F.shiftrightunsigned(F.xxhash64(text, at["next"]), 11) + 1) / F.lit(float(1 << 53))
        further = F.floor(F.least((at["next"] + 1) / drawn, F.lit(float(1 << 31)))).cast("long")
        stay = at["next"] >= shards
        return F.struct(
            F.when(stay, at["shard"]).otherwise(at["next"]).alias("shard"),
            F.when(stay, at["next"]).otherwise(further).alias("next"),
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Every jump leads at least one shard further, so ``shards`` steps always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` and ``grown_shard``, the shard if there were one more.

    Rows with equal keys share a shard, rows without a key too.  This needs no
    shuffle.  Columns named ``shard`` and ``grown_shard`` are replaced.
    """
    return docs.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})


def number_in_shards(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.

    Each input partition numbers its own rows of a shard, after those of the
    partitions before it; so no task meets more rows of a shard than it read.
    The only broadcast is a table of one row per shard and partition.
    """
    placed = stored(rows.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), "shards")
    counts = placed.groupBy("shard", "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("shard", "__part").orderBy(key, "__row")
    return (
        placed.withColumn("__place", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "__part"])
        .withColumn("slot", F.col("__offset") + F.col("__place") - 1)
        .drop("__part", "__row", "__place", "__offset")
    )
