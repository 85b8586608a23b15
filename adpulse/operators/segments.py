"""Watchers against non-watchers.

A player's *segment* is 'ADS' when they have at least one counted ad view (a
row with a reward reason and a reported revenue) anywhere in the period, else
'NONE'.  The segment describes the whole period: one view on the last day makes
every earlier day 'ADS', so these reports describe two groups of players; they
do not measure the effect of an ad.

The segment table holds one row per watching player.  Attaching it to the
daily snapshot is a left join that adaptive execution turns into a broadcast
join when its measured size is small, and a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import sql_fragments as Q
from adpulse.functions.labels import counted_view
from adpulse.functions.measures import avg_minutes_rounded, mean_minutes
from adpulse.operators.features import player_features
from adpulse.operators.players import earliest_country, known_players, lifetime_payer
from adpulse.operators.reach import ad_player_stats

ADS = "ADS"
NONE = "NONE"
PLAYER = "global_user_id"
# Columns that tell apart the snapshot rows without a player.
SPREAD_BY = ("date", "playtime_daily", "session_count_daily", "tokens_stash")


def segment_label(counted_views) -> F.Column:
    """'ADS' when a player has a counted view, else 'NONE'."""
    return F.when(counted_views > 0, F.lit(ADS)).otherwise(F.lit(NONE))


def ad_watchers(ad_views: DataFrame) -> DataFrame:
    """Players with at least one counted view (the 'ADS' segment)."""
    counted = ad_views.where(F.col(PLAYER).isNotNull() & counted_view())
    return counted.select(F.col(PLAYER).alias("player_id")).distinct().withColumn("watches", F.lit(True))


def watch_segments(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Segment of every player in either table."""
    features = player_features(ad_views, player_days)
    return features.select(
        "player_id", segment_label(F.col("vale_views") + F.col("not_vale_views")).alias("segment")
    )


def segmented_player_days(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Every snapshot row with its player's whole-period segment (NULL for a NULL player).

    Rows without a player match nobody; a hash of their figures takes the place
    of the id, so that a shuffled join deals them over all tasks.
    """
    watchers = ad_watchers(ad_views).withColumnRenamed("player_id", "__player")
    spread = F.coalesce(player_days[PLAYER], F.xxhash64(*(player_days[c] for c in SPREAD_BY)))
    joined = player_days.join(
        watchers, (spread == watchers["__player"]) & player_days[PLAYER].isNotNull(), "left"
    )
    segment = (
        F.when(F.col(PLAYER).isNull(), F.lit(None).cast("string"))
        .when(F.col("watches"), F.lit(ADS))
        .otherwise(F.lit(NONE))
    )
    return joined.select(*(player_days[c] for c in player_days.columns), segment.alias("segment"))


def _snapshot_player_segments(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    # One row per snapshot player: payer flag, country, engagement, segment and views.
    per_player = (
        known_players(player_days)
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(
            lifetime_payer().alias("is_payer"),
            earliest_country().alias("country"),
            avg_minutes_rounded("playtime_daily").alias("avg_minutes"),
            F.count("date").alias("active_days"),
        )
    )
    stats = ad_player_stats(ad_views).select("player_id", "vale_views", "not_vale_views")
    joined = per_player.join(stats, "player_id", "left")
    vale = F.coalesce(F.col("vale_views"), F.lit(0))
    not_vale = F.coalesce(F.col("not_vale_views"), F.lit(0))
    return joined.select(
        "player_id",
        "is_payer",
        "country",
        "avg_minutes",
        "active_days",
        vale.alias("vale_views"),
        not_vale.alias("not_vale_views"),
        segment_label(vale + not_vale).alias("segment"),
    )


def watch_summary_cube(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Players and their views by country, payer flag and segment, with every subtotal and the total.

    ``country_total``, ``payer_total`` and ``segment_total`` say which columns a
    row sums over; a NULL in a column that is not summed over is a value of its own.
    """
    groups = _snapshot_player_segments(ad_views, player_days).cube("country", "is_payer", "segment")
    over_all = lambda c: (F.grouping(c) == 1)
    return groups.agg(
        over_all("country").alias("country_total"),
        over_all("is_payer").alias("payer_total"),
        over_all("segment").alias("segment_total"),
        F.count(F.lit(1)).alias("players"),
        F.sum("vale_views").alias("vale_views"),
        F.sum("not_vale_views").alias("not_vale_views"),
    )


def player_payer_segments(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """One row per snapshot player with payer flag and segment."""
    return _snapshot_player_segments(ad_views, player_days).select("player_id", "is_payer", "segment")


def payers_by_segment(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Paying players with their segment."""
    return player_payer_segments(ad_views, player_days).where(F.col("is_payer"))


def payer_reach(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Paying players in total and per segment (one row)."""
    return payers_by_segment(ad_views, player_days).agg(
        F.count(F.lit(1)).alias("payers"),
        F.count_if(F.col("segment") == ADS).alias("watchers"),
        F.count_if(F.col("segment") == NONE).alias("non_watchers"),
    )


def watcher_economy_comparison(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily means of tokens, trainings, sessions and minutes per segment."""
    days = segmented_player_days(ad_views, player_days)
    return days.groupBy("date", "segment").agg(
        F.avg("tokens_earned").alias("mean_tokens_earned"),
        F.avg("tokens_spent").alias("mean_tokens_spent"),
        F.avg("tokens_stash").alias("mean_tokens_stash"),
        F.avg("tokens_bought_by_iap").alias("mean_tokens_bought"),
        F.avg("training_count").alias("mean_trainings"),
        F.avg("session_count_daily").alias("mean_sessions"),
        mean_minutes("playtime_daily").alias("mean_minutes"),
    )


# Daily per-segment means of one snapshot metric: output column and its input.
SEGMENT_METRICS = {
    "mean_tokens_earned": "tokens_earned",
    "mean_tokens_spent": "tokens_spent",
    "mean_tokens_stash": "tokens_stash",
    "mean_tokens_bought": "tokens_bought_by_iap",
    "mean_trainings": "training_count",
    "mean_sessions": "session_count_daily",
}


def daily_mean_by_segment(ad_views: DataFrame, player_days: DataFrame, metric: str) -> DataFrame:
    """Daily mean of one metric per segment; ``metric`` is an output name of the economy comparison."""
    days = segmented_player_days(ad_views, player_days)
    if metric == "mean_minutes":
        value = mean_minutes("playtime_daily")
    else:
        value = F.avg(SEGMENT_METRICS[metric])
    return days.groupBy("date", "segment").agg(value.alias(metric))


def segment_tokens_earned(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily mean tokens earned per segment."""
    return daily_mean_by_segment(ad_views, player_days, "mean_tokens_earned")


def segment_tokens_spent(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily mean tokens spent per segment."""
    return daily_mean_by_segment(ad_views, player_days, "mean_tokens_spent")


def segment_tokens_stash(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily mean end-of-day token balance per segment."""
    return daily_mean_by_segment(ad_views, player_days, "mean_tokens_stash")


def segment_tokens_bought(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily mean tokens bought in-app per segment."""
    return daily_mean_by_segment(ad_views, player_days, "mean_tokens_bought")


def segment_trainings(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily mean trainings per segment."""
    return daily_mean_by_segment(ad_views, player_days, "mean_trainings")


def segment_sessions(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily mean sessions per segment."""
    return daily_mean_by_segment(ad_views, player_days, "mean_sessions")


def segment_playtime(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily mean minutes played per segment (not rounded)."""
    return daily_mean_by_segment(ad_views, player_days, "mean_minutes")


# The three booster kinds and what the snapshot records about each.
BOOSTERS = ("rest", "morale", "treatment")
BOOSTER_FLOWS = ("earned", "bought_for_tokens", "bought_by_iap", "spent", "stash")


def booster_economy_comparison(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Daily means of boosters earned, bought (with tokens or money), spent and held, per segment."""
    days = segmented_player_days(ad_views, player_days)
    return days.groupBy("date", "segment").agg(
        *(
            F.avg(f"{kind}_boosters_{flow}").alias(f"mean_{kind}_boosters_{flow}")
            for kind in BOOSTERS
            for flow in BOOSTER_FLOWS
        )
    )


def payer_conversion_by_segment(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """How many players who started as non-payers went on to pay, per watch segment.

    A player's starting flag is the payer flag of their earliest-dated row that
    has both a date and a flag (on a tie, false first); they converted if any
    later row says they paid.  The question it answers: do players who watch
    rewarded ads buy less (or more) often than players who do not?
    """
    d, flag = F.col("date"), F.col("is_payer_lifetime")
    start = F.min(F.when(d.isNotNull() & flag.isNotNull(), F.struct(d.alias("d"), flag.alias("f"))))
    per_player = (
        known_players(player_days)
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(start.getField("f").alias("starting_payer"), lifetime_payer().alias("is_payer"))
    )
    stats = ad_player_stats(ad_views).select("player_id", "vale_views", "not_vale_views")
    joined = per_player.join(stats, "player_id", "left")
    counted = F.coalesce(F.col("vale_views"), F.lit(0)) + F.coalesce(F.col("not_vale_views"), F.lit(0))
    starting_non_payer = F.col("starting_payer") == F.lit(False)
    out = joined.groupBy(segment_label(counted).alias("segment")).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(starting_non_payer).alias("starting_non_payers"),
        F.count_if(starting_non_payer & F.col("is_payer")).alias("converted"),
    )
    return out.withColumn(
        "conversion_rate",
        F.when(F.col("starting_non_payers") > 0, F.col("converted") / F.col("starting_non_payers")),
    )


# Lower edges (days since registration) of the cohort bands; the last band is open.
COHORT_BAND_EDGES = (0, 7, 30, 90, 365)


def cohort_band(cohort_day: str = "cohort_day", edges: tuple[int, ...] = COHORT_BAND_EDGES) -> F.Column:
    """Label such as '7-29' or '365+' for a cohort day; NULL for NULL or negative days."""
    c = F.col(cohort_day)
    expr = None
    for low, high in zip(edges, edges[1:]):
        cond = (c >= low) & (c < high)
        label = F.lit(f"{low}-{high - 1}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(c >= edges[-1], F.lit(f"{edges[-1]}+"))


def cohort_engagement(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Engagement by cohort band (days since registration) for watchers and non-watchers.

    Separates the watcher effect from player age: new players both play more
    and meet more ads, so comparing segments within a band is fairer.
    """
    days = segmented_player_days(ad_views, player_days)
    return days.groupBy(cohort_band().alias("cohort_band"), "segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("session_count_daily").alias("mean_sessions"),
        mean_minutes("playtime_daily").alias("mean_minutes"),
        F.avg("training_count").alias("mean_trainings"),
    )


def season_day_segment_sessions(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Mean sessions and minutes per season day and segment."""
    days = segmented_player_days(ad_views, player_days)
    return days.groupBy("season", "season_day", "segment").agg(
        F.avg("session_count_daily").alias("mean_sessions"),
        mean_minutes("playtime_daily").alias("mean_minutes"),
    )


def payer_segment_engagement(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Players and mean engagement per (payer flag, segment)."""
    players = _snapshot_player_segments(ad_views, player_days)
    return players.groupBy("is_payer", "segment").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(F.coalesce(F.col("avg_minutes"), F.lit(0))).alias("mean_avg_minutes"),
        F.avg("active_days").alias("mean_active_days"),
    )


def country_watch_summary(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per registration country: players, payers, watching players and their views."""
    players = _snapshot_player_segments(ad_views, player_days)
    return players.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("is_payer")).alias("payers"),
        F.count_if(F.col("segment") == ADS).alias("ads_players"),
        F.sum("vale_views").cast("bigint").alias("vale_views"),
        F.sum("not_vale_views").cast("bigint").alias("not_vale_views"),
    )


# DuckDB statements of the same results over tables registered under their
# names; the tests run them as an independent check of the functions above.
WATCH_SEGMENTS_SQL = f"""
WITH {Q.FEATURES_CTE}
SELECT player_id, CASE WHEN vale_views + not_vale_views > 0 THEN 'ADS' ELSE 'NONE' END AS segment
FROM features
"""

SEGMENTED_PLAYER_DAYS_SQL = f"""
WITH {Q.SEGMENTED_DAYS_CTE}
SELECT * FROM seg_days
"""

_SNAPSHOT_PLAYERS_CTE = f"""{Q.STATS_CTE},
pp AS (
    SELECT global_user_id AS player_id,
           bool_or(is_payer_lifetime) AS is_payer,
           {Q.EARLIEST_COUNTRY} AS country,
           {Q.AVG_MINUTES} AS avg_minutes,
           count(date) AS active_days
    FROM player_days WHERE global_user_id IS NOT NULL GROUP BY global_user_id),
players AS (
    SELECT pp.*, coalesce(s.vale_views, 0) AS vale_views, coalesce(s.not_vale_views, 0) AS not_vale_views,
           CASE WHEN coalesce(s.vale_views, 0) + coalesce(s.not_vale_views, 0) > 0 THEN 'ADS' ELSE 'NONE' END AS segment
    FROM pp LEFT JOIN stats s ON pp.player_id = s.player_id)"""

PLAYER_PAYER_SEGMENTS_SQL = f"""
WITH {_SNAPSHOT_PLAYERS_CTE}
SELECT player_id, is_payer, segment FROM players
"""

PAYERS_BY_SEGMENT_SQL = f"""
WITH {_SNAPSHOT_PLAYERS_CTE}
SELECT player_id, is_payer, segment FROM players WHERE is_payer
"""

PAYER_REACH_SQL = f"""
WITH {_SNAPSHOT_PLAYERS_CTE}
SELECT count(*) AS payers, count_if(segment = 'ADS') AS watchers, count_if(segment = 'NONE') AS non_watchers
FROM players WHERE is_payer
"""

WATCHER_ECONOMY_SQL = f"""
WITH {Q.SEGMENTED_DAYS_CTE}
SELECT date, segment, avg(tokens_earned) AS mean_tokens_earned, avg(tokens_spent) AS mean_tokens_spent,
       avg(tokens_stash) AS mean_tokens_stash, avg(tokens_bought_by_iap) AS mean_tokens_bought,
       avg(training_count) AS mean_trainings, avg(session_count_daily) AS mean_sessions,
       avg(playtime_daily) / 60000 AS mean_minutes
FROM seg_days GROUP BY 1, 2
"""

SEGMENT_METRIC_SQL = {
    name: f"""
WITH {Q.SEGMENTED_DAYS_CTE}
SELECT date, segment, {expr} AS {name} FROM seg_days GROUP BY 1, 2
"""
    for name, expr in {
        "mean_tokens_earned": "avg(tokens_earned)",
        "mean_tokens_spent": "avg(tokens_spent)",
        "mean_tokens_stash": "avg(tokens_stash)",
        "mean_tokens_bought": "avg(tokens_bought_by_iap)",
        "mean_trainings": "avg(training_count)",
        "mean_sessions": "avg(session_count_daily)",
        "mean_minutes": "avg(playtime_daily) / 60000",
    }.items()
}

BOOSTER_ECONOMY_SQL = f"""
WITH {Q.SEGMENTED_DAYS_CTE}
SELECT date, segment, {", ".join(f"avg({k}_boosters_{f}) AS mean_{k}_boosters_{f}" for k in ("rest", "morale", "treatment") for f in ("earned", "bought_for_tokens", "bought_by_iap", "spent", "stash"))}
FROM seg_days GROUP BY 1, 2
"""

PAYER_CONVERSION_SQL = f"""
WITH {Q.STATS_CTE},
pp AS (
    SELECT global_user_id AS player_id,
           first(is_payer_lifetime ORDER BY date, is_payer_lifetime)
               FILTER (WHERE date IS NOT NULL AND is_payer_lifetime IS NOT NULL) AS starting_payer,
           bool_or(is_payer_lifetime) AS is_payer
    FROM player_days WHERE global_user_id IS NOT NULL GROUP BY global_user_id),
t AS (
    SELECT CASE WHEN coalesce(s.vale_views, 0) + coalesce(s.not_vale_views, 0) > 0 THEN 'ADS' ELSE 'NONE' END AS segment,
           count(*) AS players,
           count_if(pp.starting_payer = false) AS starting_non_payers,
           count_if(pp.starting_payer = false AND pp.is_payer) AS converted
    FROM pp LEFT JOIN stats s ON pp.player_id = s.player_id GROUP BY 1)
SELECT segment, players, starting_non_payers, converted,
       CASE WHEN starting_non_payers > 0 THEN converted / starting_non_payers END AS conversion_rate
FROM t
"""

COHORT_ENGAGEMENT_SQL = f"""
WITH {Q.SEGMENTED_DAYS_CTE}
SELECT CASE WHEN cohort_day >= 0 AND cohort_day < 7 THEN '0-6'
            WHEN cohort_day >= 7 AND cohort_day < 30 THEN '7-29'
            WHEN cohort_day >= 30 AND cohort_day < 90 THEN '30-89'
            WHEN cohort_day >= 90 AND cohort_day < 365 THEN '90-364'
            WHEN cohort_day >= 365 THEN '365+' END AS cohort_band,
       segment, count(*) AS rows, avg(session_count_daily) AS mean_sessions,
       avg(playtime_daily) / 60000 AS mean_minutes, avg(training_count) AS mean_trainings
FROM seg_days GROUP BY 1, 2
"""

SEASON_DAY_SEGMENT_SESSIONS_SQL = f"""
WITH {Q.SEGMENTED_DAYS_CTE}
SELECT season, season_day, segment, avg(session_count_daily) AS mean_sessions,
       avg(playtime_daily) / 60000 AS mean_minutes
FROM seg_days GROUP BY 1, 2, 3
"""

PAYER_SEGMENT_ENGAGEMENT_SQL = f"""
WITH {_SNAPSHOT_PLAYERS_CTE}
SELECT is_payer, segment, count(*) AS players, avg(coalesce(avg_minutes, 0)) AS mean_avg_minutes,
       avg(active_days) AS mean_active_days
FROM players GROUP BY 1, 2
"""

COUNTRY_WATCH_SUMMARY_SQL = f"""
WITH {_SNAPSHOT_PLAYERS_CTE}
SELECT country, count(*) AS players, count_if(is_payer) AS payers, count_if(segment = 'ADS') AS ads_players,
       CAST(sum(vale_views) AS BIGINT) AS vale_views, CAST(sum(not_vale_views) AS BIGINT) AS not_vale_views
FROM players GROUP BY country
"""

WATCH_SUMMARY_CUBE_SQL = f"""
WITH {_SNAPSHOT_PLAYERS_CTE}
SELECT country, is_payer, segment, grouping(country) = 1 AS country_total, grouping(is_payer) = 1 AS payer_total,
       grouping(segment) = 1 AS segment_total, count(*) AS players,
       CAST(sum(vale_views) AS BIGINT) AS vale_views, CAST(sum(not_vale_views) AS BIGINT) AS not_vale_views
FROM players GROUP BY CUBE (country, is_payer, segment)
"""
