"""Does watching ads go with playing more?

:func:`player_features` puts the engagement of every player next to their ad
views; :func:`watch_engagement_correlation` turns it into Pearson coefficients
and p-values in one global aggregate - no collect to the driver.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import sql_fragments as Q
from adpulse.functions.stats import pearson_p_value_sql, pearson_r_sql
from adpulse.operators.joins import salted_join
from adpulse.operators.players import engagement_measures, known_players
from adpulse.operators.ranking import average_ranks
from adpulse.operators.reach import player_view_counts, watchers_by_payer

# The features correlated with each other, in report order.
CORRELATED_FEATURES = (
    "avg_minutes",
    "total_minutes",
    "avg_sessions",
    "active_days",
    "vale_views",
    "not_vale_views",
)
DEFAULT_SCATTER_CAP = 100

# Measures set to 0 when missing, with their types.
_FILLED = {
    "avg_minutes": "bigint",
    "total_minutes": "bigint",
    "avg_sessions": "bigint",
    "active_days": "bigint",
    "cohort_day": "int",
    "vale_views": "bigint",
    "not_vale_views": "bigint",
}


def player_features(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Engagement and view counts for every player in either table; missing measures are 0.

    Both inputs are aggregated per player first, so the full outer join is
    between two tables already partitioned by player id.
    """
    engagement = (
        known_players(player_days)
        .groupBy(F.col("global_user_id").alias("player_id"))
        .agg(*engagement_measures())
    )
    views = player_view_counts(ad_views)
    joined = engagement.join(views, "player_id", "full")
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in _FILLED.items()}
    return joined.select(
        "player_id",
        *(filled[c] for c in ("avg_minutes", "total_minutes", "avg_sessions", "active_days", "cohort_day")),
        "is_payer",
        filled["vale_views"],
        filled["not_vale_views"],
    )


def feature_totals(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Feature players, those without a counted view, and the view totals (one row)."""
    return player_features(ad_views, player_days).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if((F.col("vale_views") == 0) & (F.col("not_vale_views") == 0)).alias(
            "zero_view_players"
        ),
        F.sum("vale_views").alias("vale_views"),
        F.sum("not_vale_views").alias("not_vale_views"),
    )


def view_scatter(
    ad_views: DataFrame, player_days: DataFrame, cap: int | None = None
) -> DataFrame:
    """Players per (NOT_VALE, VALE) view-count point among non-paying watchers.

    With ``cap``, only players with at most ``cap`` NOT_VALE views are kept.
    """
    players = watchers_by_payer(ad_views, player_days).where(~F.col("is_payer"))
    if cap is not None:
        players = players.where(F.col("not_vale_views") <= cap)
    return players.groupBy("not_vale_views", "vale_views").agg(
        F.count(F.lit(1)).alias("players")
    )


def view_scatter_capped(
    ad_views: DataFrame, player_days: DataFrame, cap: int = DEFAULT_SCATTER_CAP
) -> DataFrame:
    """The view scatter limited to players with at most ``cap`` NOT_VALE views."""
    return view_scatter(ad_views, player_days, cap)


def correlation_matrix(features: DataFrame, cols: tuple[str, ...] = CORRELATED_FEATURES) -> DataFrame:
    """Pearson r and p-value for every ordered pair of ``cols``, diagonal included.

    One aggregate computes the count, every standard deviation and every
    covariance; one projection derives r and p for each unordered pair and
    reshapes the one-row result into one row per ordered pair.  Every pair is
    taken over the same rows, those with a value in all ``cols``; ``n`` is their
    number.  Fill missing values first where they stand for 0.
    """
    data = features.select(*(F.col(c).cast("double").alias(c) for c in cols)).dropna()
    pairs = [(i, j) for i, j in product(range(len(cols)), repeat=2) if i < j]
    moments = data.agg(
        F.count(F.lit(1)).alias("n"),
        *(F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(cols)),
        *(F.covar_samp(cols[i], cols[j]).alias(f"cov_{i}_{j}") for i, j in pairs),
    )
    r = {(i, j): pearson_r_sql(f"cov_{i}_{j}", f"sd_{i}", f"sd_{j}") for i, j in pairs}
    cells = []
    for i, j in product(range(len(cols)), repeat=2):
        if i == j:
            cells.append(f"'{cols[i]}', '{cols[j]}', n, 1.0D, CAST(NULL AS DOUBLE)")
        else:
            rij = r[(min(i, j), max(i, j))]
            cells.append(f"'{cols[i]}', '{cols[j]}', n, {rij}, {pearson_p_value_sql(rij, 'n')}")
    return moments.selectExpr(f"stack({len(cells)}, {', '.join(cells)}) AS (var_x, var_y, n, r, p_value)")


def watch_engagement_correlation(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Pearson r and p-value between engagement and ad-view features, 36 rows."""
    return correlation_matrix(player_features(ad_views, player_days))


def pearson_tests(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """r and two-sided p-value for every ordered pair of different features (30 rows)."""
    return watch_engagement_correlation(ad_views, player_days).where(
        F.col("var_x") != F.col("var_y")
    ).select("var_x", "var_y", "r", "p_value")


def feature_correlation_matrix(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """The full Pearson matrix with its diagonal (36 rows): the data behind a heatmap."""
    return watch_engagement_correlation(ad_views, player_days).select("var_x", "var_y", "r")


def rank_correlation(features: DataFrame, key: str, cols: tuple[str, ...] = CORRELATED_FEATURES) -> DataFrame:
    """:func:`correlation_matrix` of the ranks of ``cols`` (Spearman), for a table with one row per ``key``.

    Equal values share their mean rank.  Ranks are joined back to the rows by
    value; values that very many rows have, such as 0, are spread over tasks.
    """
    of, value, cell = "__of", "__value", "__cell"
    known = features.select(key, *(F.col(c).cast("double").alias(c) for c in cols)).dropna()
    each = F.explode(F.array(*(F.struct(F.lit(i).alias(of), F.col(c).alias(value)) for i, c in enumerate(cols))))
    cells = known.select(key, each.alias(cell)).select(key, f"{cell}.*")
    named = F.concat_ws(":", of, value).alias(cell)
    ranks = average_ranks(cells, of, value).select(named, "rank")
    ranked = salted_join(cells.select(key, of, named), ranks, cell, "inner")
    return correlation_matrix(
        ranked.groupBy(key).agg(*(F.max(F.when(F.col(of) == i, F.col("rank"))).alias(c) for i, c in enumerate(cols))), cols
    )


def watch_engagement_rank_correlation(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Spearman's rho between engagement and ad-view features, 36 rows: like Pearson's r, but safe from outliers."""
    ranks = rank_correlation(player_features(ad_views, player_days), "player_id")
    return ranks.select("var_x", "var_y", "n", F.col("r").alias("rho"))


# DuckDB statements of the same results over tables registered under their
# names; the tests run them as an independent check of the functions above.
PLAYER_FEATURES_SQL = f"""
WITH {Q.FEATURES_CTE}
SELECT * FROM features
"""

FEATURE_TOTALS_SQL = f"""
WITH {Q.FEATURES_CTE}
SELECT count(*) AS players, count_if(vale_views = 0 AND not_vale_views = 0) AS zero_view_players,
       CAST(sum(vale_views) AS BIGINT) AS vale_views, CAST(sum(not_vale_views) AS BIGINT) AS not_vale_views
FROM features
"""

_SCATTER_SOURCE = f"""{Q.STATS_CTE}, {Q.VIEW_COUNTS_CTE}, {Q.DIMENSION_CTE},
np AS (
    SELECT c.vale_views, c.not_vale_views
    FROM counts c JOIN dim d ON c.player_id = d.player_id WHERE NOT d.is_payer)"""

VIEW_SCATTER_SQL = f"""
WITH {_SCATTER_SOURCE}
SELECT not_vale_views, vale_views, count(*) AS players FROM np GROUP BY 1, 2
"""

VIEW_SCATTER_CAPPED_SQL = f"""
WITH {_SCATTER_SOURCE}
SELECT not_vale_views, vale_views, count(*) AS players FROM np WHERE not_vale_views <= 100 GROUP BY 1, 2
"""

_RANKED = ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2 AS {c}" for c in CORRELATED_FEATURES
)
RANK_CORRELATION_SQL = f"""
WITH {Q.FEATURES_CTE},
ranked AS (SELECT player_id, {_RANKED} FROM features),
cells AS (UNPIVOT ranked ON {", ".join(CORRELATED_FEATURES)} INTO NAME var VALUE v)
SELECT x.var AS var_x, y.var AS var_y, count(*) AS n, CASE WHEN x.var = y.var THEN 1 ELSE corr(x.v, y.v) END AS rho
FROM cells x JOIN cells y USING (player_id) GROUP BY 1, 2
"""
