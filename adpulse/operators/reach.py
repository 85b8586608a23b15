"""Who watches ads, by payer status and country.

Two notions of a watcher coexist on purpose:

* *exposure* is per ad row: a row with a reward reason is 'ADS', a row without
  one (or a snapshot player with no ad row at all) is 'NONE', so one player can
  be both a watcher and a non-watcher;
* *view counts* count only rows with a reason and a reported revenue, split into
  VALE (featured) and NOT_VALE views.

Per-player questions are answered from one aggregate of the ad log per player
(:func:`ad_player_stats`), joined to the player dimension.  Both sides are
already hash-partitioned by player after their aggregates, so the join adds no
shuffle, and the heavy watcher is one pre-aggregated row, not a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions import sql_fragments as Q
from adpulse.functions.measures import money_rest, money_sum, money_total
from adpulse.operators.joins import salted_join
from adpulse.operators.players import player_dimension

PLAYER = "global_user_id"
ADS = "ADS"
NONE = "NONE"


def ad_player_stats(ad_views: DataFrame) -> DataFrame:
    """Per player of the ad log: reason flags and counted VALE / NOT_VALE views."""
    return (
        ad_views.where(F.col(PLAYER).isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(
            F.bool_or(F.col(L.REASON).isNotNull()).alias("has_reason"),
            F.bool_or(F.col(L.REASON).isNull()).alias("has_null_reason"),
            F.count_if(L.counted_vale()).alias("vale_views"),
            F.count_if(L.counted_not_vale()).alias("not_vale_views"),
        )
    )


def snapshot_players(player_days: DataFrame) -> DataFrame:
    """Distinct non-NULL player ids of the snapshot."""
    return player_days.where(F.col(PLAYER).isNotNull()).select(
        F.col(PLAYER).alias("player_id")
    ).distinct()


def player_view_counts(ad_views: DataFrame) -> DataFrame:
    """Per player with a reason on some row: counted VALE and NOT_VALE views."""
    return (
        ad_player_stats(ad_views)
        .where("has_reason")
        .select("player_id", "vale_views", "not_vale_views")
    )


def watchers(ad_views: DataFrame) -> DataFrame:
    """Players with at least one ad row that has a reward reason."""
    return ad_player_stats(ad_views).where("has_reason").select("player_id")


def _exposure_flags(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    # One row per player seen in either table, with both watcher notions.
    stats = ad_player_stats(ad_views)
    snap = snapshot_players(player_days).withColumn("in_snapshot", F.lit(True))
    joined = snap.join(stats, "player_id", "full")
    return joined.select(
        "player_id",
        F.coalesce(F.col("has_reason"), F.lit(False)).alias("is_watcher"),
        (
            (F.col("in_snapshot") & F.col("has_reason").isNull())
            | F.coalesce(F.col("has_null_reason"), F.lit(False))
        ).alias("is_non_watcher"),
    )


def non_watchers(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Players with a no-ad exposure: snapshot players without ad rows, or with a NULL-reason row."""
    return _exposure_flags(ad_views, player_days).where("is_non_watcher").select("player_id")


def ad_reach(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """How many players watched ads and how many had a no-ad exposure (one row)."""
    return _exposure_flags(ad_views, player_days).agg(
        F.count_if("is_watcher").alias("watchers"),
        F.count_if("is_non_watcher").alias("non_watchers"),
    )


def ad_exposure(
    ad_views: DataFrame, player_days: DataFrame, hot_players: list | None = None
) -> DataFrame:
    """Every ad row with its player's payer flag and country, plus a 'NONE' row per snapshot player without ads.

    The row-level join of the ad log to the player dimension is the one place
    where the heavy watcher is a hot key, so its rows are salted.
    """
    dim = player_dimension(player_days)
    ads = ad_views.where(F.col(PLAYER).isNotNull()).select(
        F.col(PLAYER).alias("player_id"),
        "date",
        "time_utc",
        F.when(F.col(L.REASON).isNull(), F.lit(NONE)).otherwise(F.lit(ADS)).alias("exposure"),
        F.coalesce(F.col(L.REVENUE), F.lit(0.0)).alias("revenue_usd"),
    )
    with_dim = salted_join(ads, dim, "player_id", "left", hot=hot_players)
    ad_players = ad_views.where(F.col(PLAYER).isNotNull()).select(
        F.col(PLAYER).alias("player_id")
    ).distinct()
    without_ads = dim.join(ad_players, "player_id", "left_anti").select(
        "player_id",
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("timestamp").alias("time_utc"),
        F.lit(NONE).alias("exposure"),
        F.lit(0.0).alias("revenue_usd"),
        "is_payer",
        "country",
    )
    cols = ["player_id", "date", "time_utc", "exposure", "revenue_usd", "is_payer", "country"]
    return with_dim.select(*cols).unionByName(without_ads.select(*cols))


def daily_ad_revenue_per_player(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per day: active players, watching players, ad revenue, and revenue per active player and per watcher.

    Active players are distinct players with a snapshot row that day; watchers
    are distinct players with a counted view logged that day; revenue is every
    reported amount logged that day.  Rows without a date are left out.  Each
    side is reduced to one row per (day, player) and then to one row per day
    before the two small daily tables are joined.
    """
    snap = player_days.where(F.col("date").isNotNull() & F.col(PLAYER).isNotNull())
    active = snap.select("date", PLAYER).distinct().groupBy("date").agg(F.count(F.lit(1)).alias("active_players"))
    per_player_day = (
        ad_views.where(F.col("date").isNotNull())
        .groupBy("date", PLAYER)
        .agg(
            money_sum(L.REVENUE).alias("exact"),
            money_rest(L.REVENUE).alias("rest"),
            F.bool_or(L.counted_view()).alias("watched"),
        )
    )
    ads = per_player_day.groupBy("date").agg(
        money_total(F.round(F.sum("exact"), 2), F.sum("rest")).alias("ad_revenue_usd"),
        money_total(F.sum("exact"), F.sum("rest")).alias("revenue"),
        F.count_if(F.col(PLAYER).isNotNull() & F.col("watched")).alias("watchers"),
    )
    daily = active.join(ads, "date", "full")
    active_n = F.coalesce(F.col("active_players"), F.lit(0))
    watchers_n = F.coalesce(F.col("watchers"), F.lit(0))
    return daily.select(
        "date",
        active_n.alias("active_players"),
        watchers_n.alias("watchers"),
        "ad_revenue_usd",
        F.when(active_n > 0, F.col("revenue") / active_n).alias("revenue_per_active_player"),
        F.when(watchers_n > 0, F.col("revenue") / watchers_n).alias("revenue_per_watcher"),
    )


def view_totals(ad_views: DataFrame) -> DataFrame:
    """Players with view counts and the total VALE and NOT_VALE views (one row)."""
    return player_view_counts(ad_views).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("vale_views").alias("vale_views"),
        F.sum("not_vale_views").alias("not_vale_views"),
    )


def watchers_by_payer(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """View counts joined to payer flag and country, for players in both tables."""
    return player_view_counts(ad_views).join(player_dimension(player_days), "player_id", "inner")


def watcher_payer_counts(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Non-paying and paying players among those with view counts (one row)."""
    return watchers_by_payer(ad_views, player_days).agg(
        F.count_if(~F.col("is_payer")).alias("non_payers"),
        F.count_if(F.col("is_payer")).alias("payers"),
    )


def non_payer_views_by_country(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per country: non-paying watchers and their VALE and NOT_VALE views."""
    return (
        watchers_by_payer(ad_views, player_days)
        .where(~F.col("is_payer"))
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("vale_views").alias("vale_views"),
            F.sum("not_vale_views").alias("not_vale_views"),
        )
    )


def non_payer_exposure(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Distinct (player, exposure) pairs among non-paying players."""
    payers = player_dimension(player_days).where(~F.col("is_payer")).select("player_id")
    stats = ad_player_stats(ad_views)
    joined = payers.join(stats, "player_id", "left")
    labels = F.array_compact(
        F.array(
            F.when(F.col("has_reason"), F.lit(ADS)),
            F.when(F.col("has_reason").isNull() | F.col("has_null_reason"), F.lit(NONE)),
        )
    )
    return joined.select("player_id", F.explode(labels).alias("exposure"))


def non_payer_reach(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Counts of non-payer exposure pairs, in total and by label (one row)."""
    pairs = non_payer_exposure(ad_views, player_days)
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("exposure") == ADS).alias("watchers"),
        F.count_if(F.col("exposure") == NONE).alias("non_watchers"),
    )


# DuckDB statements of the same results over tables registered under their
# names; the tests run them as an independent check of the functions above.
PLAYER_VIEW_COUNTS_SQL = f"""
WITH {Q.STATS_CTE}, {Q.VIEW_COUNTS_CTE}
SELECT * FROM counts
"""

WATCHERS_SQL = f"""
WITH {Q.STATS_CTE}
SELECT player_id FROM stats WHERE has_reason
"""

_FLAGS_CTE = f"""{Q.STATS_CTE},
snap AS (SELECT DISTINCT global_user_id AS player_id FROM player_days WHERE global_user_id IS NOT NULL),
flags AS (
    SELECT coalesce(s.player_id, p.player_id) AS player_id,
           coalesce(s.has_reason, false) AS is_watcher,
           (p.player_id IS NOT NULL AND s.player_id IS NULL) OR coalesce(s.has_null_reason, false) AS is_non_watcher
    FROM snap p FULL OUTER JOIN stats s ON p.player_id = s.player_id)"""

NON_WATCHERS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT player_id FROM flags WHERE is_non_watcher
"""

AD_REACH_SQL = f"""
WITH {_FLAGS_CTE}
SELECT count_if(is_watcher) AS watchers, count_if(is_non_watcher) AS non_watchers FROM flags
"""

AD_EXPOSURE_SQL = f"""
WITH {Q.DIMENSION_CTE}
SELECT a.global_user_id AS player_id, a.date, a.time_utc,
       CASE WHEN a.va_reward_reason IS NULL THEN 'NONE' ELSE 'ADS' END AS exposure,
       coalesce(a.revenue_usd, 0.0) AS revenue_usd, d.is_payer, d.country
FROM ad_views a LEFT JOIN dim d ON a.global_user_id = d.player_id
WHERE a.global_user_id IS NOT NULL
UNION ALL
SELECT d.player_id, NULL, NULL, 'NONE', 0.0, d.is_payer, d.country
FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM ad_views a WHERE a.global_user_id = d.player_id)
"""

DAILY_AD_REVENUE_PER_PLAYER_SQL = f"""
WITH active AS (
    SELECT date, count(DISTINCT global_user_id) AS active_players FROM player_days
    WHERE date IS NOT NULL AND global_user_id IS NOT NULL GROUP BY date),
watching AS (
    SELECT date, count(DISTINCT global_user_id) AS watchers FROM ad_views
    WHERE date IS NOT NULL AND global_user_id IS NOT NULL
      AND va_reward_reason IS NOT NULL AND revenue_usd IS NOT NULL GROUP BY date),
revenue AS (SELECT date, {Q.MONEY_CENTS} AS ad_revenue_usd, {Q.MONEY_EXACT} AS revenue
            FROM ad_views WHERE date IS NOT NULL GROUP BY date),
days AS (SELECT date FROM active UNION SELECT date FROM watching UNION SELECT date FROM revenue)
SELECT d.date, coalesce(a.active_players, 0) AS active_players, coalesce(w.watchers, 0) AS watchers,
       r.ad_revenue_usd,
       CASE WHEN coalesce(a.active_players, 0) > 0 THEN r.revenue / a.active_players END AS revenue_per_active_player,
       CASE WHEN coalesce(w.watchers, 0) > 0 THEN r.revenue / w.watchers END AS revenue_per_watcher
FROM days d LEFT JOIN active a ON d.date = a.date LEFT JOIN watching w ON d.date = w.date
LEFT JOIN revenue r ON d.date = r.date
"""

VIEW_TOTALS_SQL = f"""
WITH {Q.STATS_CTE}, {Q.VIEW_COUNTS_CTE}
SELECT count(*) AS players, sum(vale_views) AS vale_views, sum(not_vale_views) AS not_vale_views FROM counts
"""

_WATCHER_ROWS_CTE = f"""{Q.STATS_CTE}, {Q.VIEW_COUNTS_CTE}, {Q.DIMENSION_CTE},
rows_ AS (
    SELECT c.player_id, c.vale_views, c.not_vale_views, d.is_payer, d.country
    FROM counts c JOIN dim d ON c.player_id = d.player_id)"""

WATCHERS_BY_PAYER_SQL = f"""
WITH {_WATCHER_ROWS_CTE}
SELECT * FROM rows_
"""

WATCHER_PAYER_COUNTS_SQL = f"""
WITH {_WATCHER_ROWS_CTE}
SELECT count_if(NOT is_payer) AS non_payers, count_if(is_payer) AS payers FROM rows_
"""

NON_PAYER_VIEWS_BY_COUNTRY_SQL = f"""
WITH {_WATCHER_ROWS_CTE}
SELECT country, count(*) AS players, sum(vale_views) AS vale_views, sum(not_vale_views) AS not_vale_views
FROM rows_ WHERE NOT is_payer GROUP BY country
"""

_NON_PAYER_PAIRS_CTE = f"""{Q.STATS_CTE}, {Q.DIMENSION_CTE},
pairs AS (
    SELECT d.player_id, 'ADS' AS exposure
    FROM dim d JOIN stats s ON d.player_id = s.player_id
    WHERE NOT d.is_payer AND s.has_reason
    UNION
    SELECT d.player_id, 'NONE' AS exposure
    FROM dim d LEFT JOIN stats s ON d.player_id = s.player_id
    WHERE NOT d.is_payer AND (s.player_id IS NULL OR s.has_null_reason))"""

NON_PAYER_EXPOSURE_SQL = f"""
WITH {_NON_PAYER_PAIRS_CTE}
SELECT * FROM pairs
"""

NON_PAYER_REACH_SQL = f"""
WITH {_NON_PAYER_PAIRS_CTE}
SELECT count(*) AS pairs, count_if(exposure = 'ADS') AS watchers, count_if(exposure = 'NONE') AS non_watchers
FROM pairs
"""
