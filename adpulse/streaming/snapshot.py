"""Streaming aggregates over the daily player snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.measures import MS_PER_MINUTE, ceil_div, round_half_up_div
from adpulse.streaming.results import result_writer


def _finish_engagement(batch: DataFrame) -> DataFrame:
    # Rounded figures are derived from exact running sums and counts.
    return batch.select(
        "date",
        round_half_up_div(F.col("playtime_sum"), F.col("playtime_n") * MS_PER_MINUTE).alias(
            "avg_minutes"
        ),
        round_half_up_div(F.col("playtime_sum"), F.lit(MS_PER_MINUTE)).alias("total_minutes"),
        ceil_div(F.col("sessions_sum"), F.col("sessions_n")).alias("avg_sessions"),
        "players",
    )


def daily_engagement(
    snapshot: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running daily engagement figures, published under ``root``."""
    agg = snapshot.groupBy("date").agg(
        F.sum("playtime_daily").alias("playtime_sum"),
        F.count("playtime_daily").alias("playtime_n"),
        F.sum("session_count_daily").alias("sessions_sum"),
        F.count("session_count_daily").alias("sessions_n"),
        F.count("date").alias("players"),
    )
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(result_writer(root, _finish_engagement))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
