"""Streaming aggregates over the ad log.

Late rows are never dropped by the running totals: their state stays open, so
a row logged days after its view still updates its date's total.  Only
:func:`hourly_views_watermarked` closes its windows by an event-time watermark,
trading completeness for bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import labels as L
from adpulse.functions.measures import money_rest, money_sum, money_total
from adpulse.streaming.results import result_writer

# Ordinary late rows are logged up to three days after their view.
DEFAULT_WATERMARK = "4 days"


def _start(aggregate: DataFrame, root: str, checkpoint: str, finish=None, available_now=True):
    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(result_writer(root, finish))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_position_views(
    ad_log: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running daily views per trend label, published under ``root``."""
    agg = ad_log.groupBy("date", L.trend_label().alias("trend_label")).agg(
        F.count(L.REASON).alias("views")
    )
    return _start(agg, root, checkpoint, available_now=available_now)


def _finish_placements(batch: DataFrame) -> DataFrame:
    return batch.select(
        "placement",
        "rows",
        "views",
        money_total(F.round("revenue_exact", 2), F.col("revenue_rest")).alias("revenue_usd"),
    )


def placement_totals(
    ad_log: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running rows, views and revenue per placement, published under ``root``."""
    agg = ad_log.groupBy(L.placement().alias("placement")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(L.REVENUE).alias("views"),
        money_sum(L.REVENUE).alias("revenue_exact"),
        money_rest(L.REVENUE).alias("revenue_rest"),
    )
    return _start(agg, root, checkpoint, _finish_placements, available_now)


def _watching_rows(ad_log: DataFrame) -> DataFrame:
    return ad_log.where(F.col("global_user_id").isNotNull() & F.col(L.REASON).isNotNull())


def daily_watcher_counts(
    ad_log: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running exact distinct watchers per log date.

    The state holds each (date, player) pair once; the count per date is
    re-derived from it every micro-batch.
    """
    pairs = _watching_rows(ad_log).select("date", "global_user_id").dropDuplicates()
    agg = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("watchers"))
    return _start(agg, root, checkpoint, available_now=available_now)


def daily_watching_views(
    ad_log: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of rows with a player and a reason, per log date."""
    agg = _watching_rows(ad_log).groupBy("date").agg(F.count(F.lit(1)).alias("views"))
    return _start(agg, root, checkpoint, available_now=available_now)


def hourly_views_watermarked(
    ad_log: DataFrame,
    path: str,
    checkpoint: str,
    delay: str = DEFAULT_WATERMARK,
    available_now: bool = True,
) -> StreamingQuery:
    """Views per UTC hour of view time, appended to Parquet at ``path`` once the watermark closes the hour.

    Rows whose view time is older than the watermark (``delay`` behind the
    newest view seen) are dropped; each closed hour is written exactly once.
    """
    agg = (
        ad_log.where(F.col("time_utc").isNotNull())
        .withWatermark("time_utc", delay)
        .groupBy(F.window("time_utc", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(L.REASON).alias("views"),
            F.count(L.REVENUE).alias("paid_views"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "rows",
            "views",
            "paid_views",
        )
    )
    writer = (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
