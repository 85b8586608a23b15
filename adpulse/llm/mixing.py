"""Mixing sources to target weights with hash-threshold histograms.

Every row gets a place on a hash line.  A source takes its rows up to a
threshold on that line: sizes are summed by source and hash bucket, the bucket
in which the source's budget runs out is split into finer buckets, and so on.
Rows are then filtered by their place alone, without sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import WORD_PATTERN
from adpulse.operators.ranking import number_rows
from adpulse.session import stored

LEVELS = 4
LEVEL_BITS = 12
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def n_words(text: str = "text") -> Column:
    """Number of words (runs without ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _place(key: str) -> Column:
    """A row's place on the hash line: a long from 0 to 2^48 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), "text"), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for per-source totals ``source``, ``source_size``.

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    the whole total by weight.  No target exceeds ``most`` times its source's
    size; what is over is shared among the others by weight.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = stored(
        ranked.select(
            "source", "source_size", F.get(cycle, F.pmod("rank", F.lit(len(weights)))).alias("weight")
        ),
        "source-weights",
    )
    most_size = F.col("source_size") * float(most)
    per_weight, full = 0.0, -1
    while True:
        # A source that is full at a lower level stays full at a higher one, so the level only rises.
        is_full = F.col("weight") * per_weight > most_size
        total, taken, n, open_weight = weighed.agg(
            F.sum("source_size").cast("double"),
            F.coalesce(F.sum(F.when(is_full, most_size)), F.lit(0.0)),
            F.count_if(is_full),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full or not total or not open_weight:
            break
        full, per_weight = n, (total - taken) / open_weight
    return weighed.select("source", "source_size", F.least(F.col("weight") * per_weight, most_size).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: every row is taken ``copies`` times, and once more if its place is below ``threshold``."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("copies", F.floor(ratio + 1e-9)).withColumns(
        {
            "budget": F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)),
            "threshold": F.lit(0).cast("long"),
            "inside": F.lit(0).cast("double"),
        }
    )
    by_source = Window.partitionBy("source").orderBy("bucket")
    for level in range(LEVELS):
        rest = (LEVELS - 1 - level) * LEVEL_BITS
        bounds = plan.select(F.col("source").alias("of"), "threshold", "budget")
        # After the first level, only the bucket in which the budget ends is looked at.
        near = rows.join(bounds, F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("place", rest + LEVEL_BITS) == F.shiftright("threshold", rest + LEVEL_BITS)
        )
        sums = near.groupBy("source", F.shiftright("place", rest).alias("bucket")).agg(
            F.sum("size").alias("held"), F.first("budget").alias("budget")
        )
        filled = sums.withColumn("after", F.sum("held").over(by_source)).where("after > budget")
        first = filled.groupBy(F.col("source").alias("of")).agg(F.min_by(F.struct("bucket", "held", "after"), "bucket").alias("cut"))
        cut = F.col("cut")
        plan = stored(
            plan.drop("inside")
            .join(first, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumns(
                {
                    "budget": F.when(cut.isNull(), F.col("budget")).otherwise(F.col("budget") - cut["after"] + cut["held"]),
                    "threshold": F.when(cut.isNull(), F.col("threshold")).otherwise(F.shiftleft(cut["bucket"], rest)),
                    "inside": F.coalesce(cut["held"], F.lit(0)).cast("double"),
                }
            )
            .drop("of", "cut"),
            "mix-plan",
        )
    # The last bucket holds one row, barring hash ties: take it if that comes closer to the target.
    closer = (F.col("budget") * 2 > F.col("inside")).cast("long")
    return plan.select("source", "source_size", "target", "copies", (F.col("threshold") + closer).alias("threshold"))


def mix_sources(
    docs: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    Sizes are words.  ``copies`` is from 0 to ``most``; a source's rows times
    their copies come within one document of its target.  Rows without a source
    form a source of their own; null and empty texts have size 0.  Rows equal in
    ``key`` and text are taken alike and count as one document here.  The choice depends on the rows alone, so
    reruns agree.  Columns with the new names are replaced.
    """
    rows = stored(docs.select("source", _place(key).alias("place"), n_words().alias("size")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _thresholds(rows, source_targets(sizes, weights, most)).withColumnsRenamed({"source": "__of", "threshold": "__threshold"})
    kept = docs.drop("size", "source_size", "target", "copies")
    taken = F.col("copies") + (_place(key) < F.col("__threshold")).cast("long")
    return (
        kept.withColumn("size", n_words())
        .join(plan, F.col("source").eqNullSafe(F.col("__of")), "left")
        .withColumn("copies", F.least(taken, F.lit(most)))
        .select(*kept.columns, "size", "source_size", "target", "copies")
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as its ``copies`` say."""
    taken = mixed.where("copies > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("__copy")
