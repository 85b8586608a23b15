"""Numbering rows in a total order without funnelling them through one task.

``row_number()`` over a window with no partition key moves every row into a
single partition.  Instead the rows are sorted globally (range-partitioned by
the sort key) and stored with their range and their place in it.  Adding the
number of rows in all earlier ranges gives the global number.  The ranges come
from a sample, so sorting again could cut them elsewhere; storing the sorted
rows makes counting and numbering see the same ranges.  Only one row per range,
a table bounded by the partition count, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0) -> DataFrame:
    """Add column ``name`` numbering rows from ``start`` in ``order``.

    ``order`` must be a total order (ties fully broken) for the numbers to be
    deterministic.
    """
    part, local, size, offset = "__part", "__local", "__size", "__offset"
    # The id holds the partition's index in its upper bits and the row's place in its lower 33.
    ident = F.monotonically_increasing_id()
    ranged = stored(
        df.orderBy(*order).select(
            "*", F.shiftright(ident, 33).alias(part), ident.bitwiseAND(F.lit(_LOW_BITS)).alias(local)
        ),
        "numbered",
    )
    sizes = ranged.groupBy(part).agg((F.max(local) + 1).alias(size))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(offset))
    return ranged.join(F.broadcast(offsets), part).select(
        *df.columns,
        (F.col(offset) + F.col(local) + start).cast("int").alias(name),
    )


def average_ranks(values: DataFrame, by: str, value: str) -> DataFrame:
    """The rank of each distinct ``value`` within ``by``, from 1; equal values share the mean of their places.

    Equal values are counted first, and only the distinct ones are sorted.
    Ranges of them are numbered in tasks of their own and then moved on by the
    rows in earlier ranges.
    """
    part, n, offset = "__part", "__n", "__offset"
    counted = values.groupBy(by, value).agg(F.count(F.lit(1)).alias(n))
    ranged = stored(counted.orderBy(by, value).withColumn(part, F.spark_partition_id()), "ranked")
    # One row per range and group.
    earlier = Window.partitionBy(by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(by, part).agg(F.sum(n).alias(offset))
    offsets = sizes.select(by, part, F.coalesce(F.sum(offset).over(earlier), F.lit(0)).alias(offset))
    within = Window.partitionBy(by, part).orderBy(value)
    through = F.sum(n).over(within) + F.col(offset)
    return ranged.join(offsets, [by, part]).select(by, value, (through - (F.col(n) - 1) / 2).alias("rank"))
