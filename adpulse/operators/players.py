"""Who the players are and how much they play, from the daily snapshot.

The player dimension is deterministic: the payer flag is true if the player
ever paid, and the registration country comes from the earliest-dated row that
has one.  Per-player and per-day measures are single aggregates; rounded means
are computed from exact integer sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import sql_fragments as Q
from adpulse.functions.measures import (
    avg_minutes_rounded,
    avg_rounded_up,
    total_minutes_rounded,
)

PLAYER = "global_user_id"
COUNTRY = "registration_country_name"
PAYER = "is_payer_lifetime"


def lifetime_payer() -> Column:
    """Aggregate: true if any row is true, false if some false and none true, else NULL."""
    return F.bool_or(F.col(PAYER))


def earliest_country(country: str = COUNTRY) -> Column:
    """Aggregate: country of the earliest-dated row having one.

    Rows with a NULL date count as latest; ties on the date go to the smallest
    string in binary order.  Computed as the minimum of a struct, which Spark
    combines partially before the shuffle.
    """
    c = F.col(country)
    d = F.col("date")
    return F.min(F.when(c.isNotNull(), F.struct(d.isNull().alias("k0"), d.alias("k1"), c.alias("k2")))).getField("k2")


def known_players(player_days: DataFrame) -> DataFrame:
    """Rows of the snapshot that name a player."""
    return player_days.where(F.col(PLAYER).isNotNull())


def player_dimension(player_days: DataFrame) -> DataFrame:
    """One row per player: lifetime payer flag and registration country."""
    return (
        known_players(player_days)
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(lifetime_payer().alias("is_payer"), earliest_country().alias("country"))
    )


def non_payers(player_days: DataFrame) -> DataFrame:
    """Players whose payer flag is false (seen false, never true)."""
    return player_dimension(player_days).where(~F.col("is_payer"))


def player_population(player_days: DataFrame) -> DataFrame:
    """All players and the non-paying ones, one row."""
    dim = player_dimension(player_days)
    return dim.agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(~F.col("is_payer")).alias("non_payers"),
    )


def registration_countries(player_days: DataFrame) -> DataFrame:
    """Distinct registration country values, exactly as recorded."""
    return player_days.select(F.col(COUNTRY).alias("country")).distinct()


def engagement_measures() -> list[Column]:
    """Per-group engagement aggregates shared by the player and feature tables."""
    return [
        avg_minutes_rounded("playtime_daily").alias("avg_minutes"),
        total_minutes_rounded("playtime_daily").alias("total_minutes"),
        avg_rounded_up("session_count_daily").alias("avg_sessions"),
        F.count("date").alias("active_days"),
        F.max("cohort_day").alias("cohort_day"),
        lifetime_payer().alias("is_payer"),
    ]


def player_engagement(player_days: DataFrame) -> DataFrame:
    """Per player: rounded mean and total minutes, sessions, active days, cohort day, payer flag."""
    return (
        known_players(player_days)
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(*engagement_measures())
    )


def daily_engagement(player_days: DataFrame) -> DataFrame:
    """Per date: rounded mean and total minutes, mean sessions rounded up, player rows."""
    return player_days.groupBy("date").agg(
        avg_minutes_rounded("playtime_daily").alias("avg_minutes"),
        total_minutes_rounded("playtime_daily").alias("total_minutes"),
        avg_rounded_up("session_count_daily").alias("avg_sessions"),
        F.count("date").alias("players"),
    )


def season_training(player_days: DataFrame) -> DataFrame:
    """Mean sessions and trainings per season day."""
    return player_days.groupBy("season", "season_day").agg(
        F.avg("session_count_daily").alias("mean_sessions"),
        F.avg("training_count").alias("mean_trainings"),
    )


def season_auctions(player_days: DataFrame) -> DataFrame:
    """Mean sessions and auction signings per season day."""
    return player_days.groupBy("season", "season_day").agg(
        F.avg("session_count_daily").alias("mean_sessions"),
        F.avg("in_squad_auction_player_count").alias("mean_auction_signings"),
    )


def daily_auction_players(player_days: DataFrame) -> DataFrame:
    """Per date, rows that report an auction-signing count (zeros included)."""
    return player_days.groupBy("date").agg(
        F.count("in_squad_auction_player_count").alias("players")
    )


def daily_scout_players(player_days: DataFrame) -> DataFrame:
    """Per date, rows that report a scout-signing count (zeros included)."""
    return player_days.groupBy("date").agg(F.count("in_squad_scout_count").alias("players"))


# DuckDB statements of the same results over tables registered under their
# names; the tests run them as an independent check of the functions above.
PLAYER_DIMENSION_SQL = f"""
WITH {Q.DIMENSION_CTE}
SELECT player_id, is_payer, country FROM dim
"""

NON_PAYERS_SQL = f"""
WITH {Q.DIMENSION_CTE}
SELECT player_id, is_payer, country FROM dim WHERE NOT is_payer
"""

PLAYER_POPULATION_SQL = f"""
WITH {Q.DIMENSION_CTE}
SELECT count(*) AS players, count_if(NOT is_payer) AS non_payers FROM dim
"""

REGISTRATION_COUNTRIES_SQL = """
SELECT DISTINCT registration_country_name AS country FROM player_days
"""

PLAYER_ENGAGEMENT_SQL = f"""
WITH {Q.ENGAGEMENT_CTE}
SELECT * FROM eng
"""

DAILY_ENGAGEMENT_SQL = f"""
SELECT date, {Q.AVG_MINUTES} AS avg_minutes, {Q.TOTAL_MINUTES} AS total_minutes,
       {Q.AVG_SESSIONS} AS avg_sessions, count(date) AS players
FROM player_days GROUP BY date
"""

SEASON_TRAINING_SQL = """
SELECT season, season_day, avg(session_count_daily) AS mean_sessions, avg(training_count) AS mean_trainings
FROM player_days GROUP BY 1, 2
"""

SEASON_AUCTIONS_SQL = """
SELECT season, season_day, avg(session_count_daily) AS mean_sessions,
       avg(in_squad_auction_player_count) AS mean_auction_signings
FROM player_days GROUP BY 1, 2
"""

DAILY_AUCTION_PLAYERS_SQL = """
SELECT date, count(in_squad_auction_player_count) AS players FROM player_days GROUP BY date
"""

DAILY_SCOUT_PLAYERS_SQL = """
SELECT date, count(in_squad_scout_count) AS players FROM player_days GROUP BY date
"""
