"""Jobs over a data folder that run a streaming or incremental job to completion.

Each job takes ``(spark, data_dir)``, runs in a fresh folder under the
session's checkpoint folder, processes everything available, and returns the
resulting table.  A production deployment calls the functions of
:mod:`adpulse.streaming` and :mod:`adpulse.plans.incremental` directly with
fixed folders, so that runs resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.functions import sql_fragments as Q
from adpulse.plans import incremental
from adpulse.plans.jobs import ad_views, player_days
from adpulse.session import fresh_dir
from adpulse.sources.tables import stream_ad_views, stream_player_days, table_path
from adpulse.streaming import ad_limits, ad_log, snapshot
from adpulse.streaming.results import read_result

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("hour_end", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("paid_views", T.LongType()),
    ]
)


def _ad_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_ad_views(spark, table_path(data_dir, "ad_views"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_position_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views per trend label, maintained over the ad log read as a stream."""
    base = fresh_dir(spark, "stream_daily_position_views")
    _run(ad_log.daily_position_views(_ad_stream(spark, data_dir), f"{base}/result", f"{base}/checkpoint"))
    return read_result(spark, f"{base}/result")


def stream_placement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, views and revenue per placement, maintained over the ad log read as a stream."""
    base = fresh_dir(spark, "stream_placement_totals")
    _run(ad_log.placement_totals(_ad_stream(spark, data_dir), f"{base}/result", f"{base}/checkpoint"))
    return read_result(spark, f"{base}/result")


def stream_daily_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct watchers and watching views per log date, from two streaming aggregates."""
    base = fresh_dir(spark, "stream_daily_watchers")
    # The two aggregates are independent queries; they run side by side.
    running = [
        ad_log.daily_watcher_counts(_ad_stream(spark, data_dir), f"{base}/watchers", f"{base}/cp_watchers"),
        ad_log.daily_watching_views(_ad_stream(spark, data_dir), f"{base}/views", f"{base}/cp_views"),
    ]
    for query in running:
        _run(query)
    return daily_watchers_result(spark, f"{base}/watchers", f"{base}/views")


def daily_watchers_result(spark: SparkSession, watchers_root: str, views_root: str) -> DataFrame:
    """Join the published watcher and view counts on the date (NULL date matching NULL)."""
    w = read_result(spark, watchers_root)
    v = read_result(spark, views_root).withColumnRenamed("date", "v_date")
    return w.join(v, w["date"].eqNullSafe(v["v_date"]), "inner").select("date", "watchers", "views")


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily engagement figures, maintained over the daily snapshot read as a stream."""
    base = fresh_dir(spark, "stream_daily_engagement")
    source = stream_player_days(spark, table_path(data_dir, "player_days"))
    _run(snapshot.daily_engagement(source, f"{base}/result", f"{base}/checkpoint"))
    return read_result(spark, f"{base}/result")


def stream_hourly_views_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad views per UTC hour of view time, for the hours closed by the event-time watermark."""
    base = fresh_dir(spark, "stream_hourly_views_watermarked")
    _run(ad_log.hourly_views_watermarked(_ad_stream(spark, data_dir), f"{base}/result", f"{base}/checkpoint"))
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{base}/result")


def ad_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with more than ten ad views in one UTC hour, kept current over the ad log read as a stream."""
    base = fresh_dir(spark, "ad_limit_alerts")
    _run(ad_limits.ad_limit_changes(_ad_stream(spark, data_dir), f"{base}/result", f"{base}/checkpoint"))
    return ad_limits.ad_limit_alerts(spark, f"{base}/result")


def player_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored player table after merging the snapshot one date at a time."""
    root = fresh_dir(spark, "player_dimension_merge")
    return incremental.merge_player_dimension(spark, player_days(spark, data_dir), root, delivery="all")


def player_view_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-player view counts after adding the ad log one date at a time."""
    root = fresh_dir(spark, "player_view_counts_upsert")
    return incremental.upsert_view_counts(spark, ad_views(spark, data_dir), root, delivery="all")


def trailing_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and four-weekly ad reach per date, from a stored sketch of each log date's watchers."""
    root = fresh_dir(spark, "trailing_ad_reach")
    return incremental.update_trailing_reach(spark, ad_views(spark, data_dir), root, delivery="all")


# DuckDB statements of the final results of the jobs above, over tables
# registered under their names; the tests run them as an independent check.

PLACEMENT_RUNNING_TOTALS_SQL = f"""
SELECT {Q.PLACEMENT} AS placement, count(*) AS rows, count(revenue_usd) AS views, {Q.MONEY_CENTS} AS revenue_usd
FROM ad_views GROUP BY 1
"""

DAILY_WATCHERS_SQL = """
SELECT date, count(DISTINCT global_user_id) AS watchers, count(*) AS views
FROM ad_views WHERE global_user_id IS NOT NULL AND va_reward_reason IS NOT NULL GROUP BY date
"""

MERGED_PLAYER_TABLE_SQL = f"""
SELECT global_user_id AS player_id, bool_or(is_payer_lifetime) AS is_payer,
       {Q.EARLIEST_COUNTRY} AS country, min(date) AS first_date, max(date) AS last_date
FROM player_days WHERE global_user_id IS NOT NULL GROUP BY global_user_id
"""
