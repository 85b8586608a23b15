"""A live list of players who watch more ads in one clock hour than allowed.

The ad log is read as a stream in order of its log dates.  Each player and UTC
day has a state of its own: most hours of a player have a single view, so states
of hours would take several times the work, while the heaviest watcher still has
one for each day.  The state holds the day's distinct views, because a repeated
row must not count twice and a late view can come before those already seen.  It
is removed once the log has moved past the last date on which a view of that day
may still be recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import labels as L
from adpulse.operators.players import PLAYER

HOURLY_LIMIT = 10
# A view is recorded at most this many days after the UTC day on which it happened.
LATEST_LOG_DAYS = 3
_DAY_MS = 86_400_000
_HOUR_US = 3_600_000_000
_ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"
_CHANGES = "player_id bigint, hour_start timestamp, exceeded_at timestamp, views bigint"


def _hour(time: Column) -> Column:
    """The beginning of the UTC hour of ``time``."""
    return F.timestamp_micros(F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(_HOUR_US)))


def ad_limit_changes(
    ad_log: DataFrame, path: str, checkpoint: str, limit: int = HOURLY_LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Add to the Parquet table ``path`` every player and hour with over ``limit`` views, again each time its day gets one.

    A date's rows may be split over any number of micro-batches.  Rows without a
    date, player, time or reason, and rows recorded more than
    ``LATEST_LOG_DAYS`` days late, are no views.
    """
    seen_at = F.unix_micros("time_utc")
    logged_at = F.unix_date("date").cast("long") * _DAY_MS
    closes_at = (F.floor(seen_at / F.lit(1000 * _DAY_MS)) + LATEST_LOG_DAYS) * _DAY_MS
    views = (
        ad_log.dropna(subset=["date", PLAYER, "time_utc", L.REASON])
        .where(logged_at <= closes_at)
        .select(
            F.col(PLAYER).alias("player_id"),
            F.struct("time_utc", L.REASON).alias("view"),
            F.timestamp_millis(logged_at).alias("logged_at"),
            F.timestamp_millis(closes_at).alias("closes_at"),
        )
        # Days close as the log dates advance.  The watermark is the lesser of the two, so
        # a view with a time far ahead of its log date closes nothing; the day allowed is for
        # the rest of the newest date, which may follow in the next micro-batch.
        .withWatermark("logged_at", "1 day")
        .withWatermark("closes_at", "1 day")
    )
    # A view is the first above its hour's limit if the one ``limit`` places before it is the first of that hour.
    exceeds = lambda time, i: (_hour(F.get("times", i - limit)) == _hour(time)) & ~_hour(
        F.get("times", i - limit - 1)
    ).eqNullSafe(_hour(time))
    changes = (
        views.groupBy("player_id", "closes_at")
        .agg(F.collect_set("view").alias("seen"))
        .where(F.size("seen") > limit)
        .select("player_id", F.sort_array(F.transform("seen", lambda view: view["time_utc"])).alias("times"))
        .select("player_id", "times", F.explode(F.filter("times", exceeds)).alias("exceeded_at"))
        .select(
            "player_id",
            _hour(F.col("exceeded_at")).alias("hour_start"),
            "exceeded_at",
            F.size(F.filter("times", lambda time: _hour(time) == _hour(F.col("exceeded_at")))).cast("long").alias("views"),
        )
    )
    writer = (
        changes.writeStream.outputMode("update")
        # A micro-batch that is run again adds the same changes again, which alters nothing in the list.
        .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # Spark takes two watermarks only in queries with a single stateful operator, as this one is.
    conf = ad_log.sparkSession.conf
    before = conf.get(_ALLOW_MULTIPLE)
    conf.set(_ALLOW_MULTIPLE, "false")
    try:
        return writer.start()
    finally:
        conf.set(_ALLOW_MULTIPLE, before)


def ad_limit_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The current list from the changes at ``path``: per player and hour, when the limit was exceeded and all views.

    An hour only ever gains views, and a late one can only make that moment
    earlier, so the newest change has the most views and the earliest moment.
    """
    changes = spark.read.schema(_CHANGES).parquet(path)
    return changes.groupBy("player_id", "hour_start").agg(
        F.min("exceeded_at").alias("exceeded_at"), F.max("views").alias("views")
    )


AD_LIMIT_ALERTS_SQL = f"""
WITH views AS (
  SELECT DISTINCT global_user_id AS player_id, time_utc, va_reward_reason
  FROM ad_views
  WHERE global_user_id IS NOT NULL AND va_reward_reason IS NOT NULL
    AND date <= CAST(timezone('UTC', time_utc) AS DATE) + {LATEST_LOG_DAYS}
), numbered AS (
  SELECT player_id, date_trunc('hour', time_utc) AS hour_start, time_utc,
         row_number() OVER (PARTITION BY player_id, date_trunc('hour', time_utc) ORDER BY time_utc) AS k
  FROM views
)
SELECT player_id, hour_start, min(time_utc) FILTER (WHERE k > {HOURLY_LIMIT}) AS exceeded_at, count(*) AS views
FROM numbered GROUP BY player_id, hour_start HAVING count(*) > {HOURLY_LIMIT}
"""
