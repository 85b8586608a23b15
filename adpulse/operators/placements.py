"""Which ad placements bring the views and the revenue, and how that moves by day.

All functions read the ad log only.  Each is one aggregate keyed by a label
derived from the reward reason; Spark combines partial aggregates map-side, so
the player who owns a tenth of the log does not skew these plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions import sql_fragments as Q
from adpulse.functions.measures import money_sum_cents, money_sum_double
from adpulse.operators.ranking import number_rows

DEFAULT_TOP_WATCHERS = 100


def revenue_by_reason(ad_views: DataFrame) -> DataFrame:
    """Unrounded revenue per raw reward reason (NULL reason is one group)."""
    return ad_views.groupBy(F.col(L.REASON).alias("reason")).agg(
        money_sum_double(L.REVENUE).alias("revenue_usd")
    )


def label_ad_views(ad_views: DataFrame) -> DataFrame:
    """Every ad row with its placement, ad class, position and trend label."""
    return ad_views.select(
        "date",
        "global_user_id",
        "time_utc",
        L.REASON,
        L.REVENUE,
        L.placement().alias("placement"),
        L.ad_class().alias("ad_class"),
        L.position().alias("position"),
        L.trend_label().alias("trend_label"),
    )


def _rank_order(measure: str, label: str) -> list[F.Column]:
    # A total order: measure descending, then label ascending, NULLs last.
    return [F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last()]


def _placement_totals(ad_views: DataFrame) -> DataFrame:
    # Revenue in cents and views with revenue per placement.
    return ad_views.groupBy(L.placement().alias("placement")).agg(
        money_sum_cents(L.REVENUE).alias("revenue_usd"),
        F.count(L.REVENUE).alias("views"),
    )


def placement_ranking(ad_views: DataFrame) -> DataFrame:
    """Rank placements (all VALE reasons collapsed into one) by revenue and by views."""
    totals = _placement_totals(ad_views)
    by_revenue = number_rows(totals, _rank_order("revenue_usd", "placement"), "revenue_rank")
    return number_rows(by_revenue, _rank_order("views", "placement"), "view_rank")


def collapse_featured_reasons(ad_views: DataFrame) -> DataFrame:
    """Every ad row with its placement: 'VALE' for featured reasons, else the reason."""
    return ad_views.withColumn("placement", L.placement())


def classify_ad_views(ad_views: DataFrame) -> DataFrame:
    """Every ad row with its ad class, 'VALE' or 'NOT_VALE' (NULL for a NULL reason)."""
    return ad_views.withColumn("ad_class", L.ad_class())


def position_views(ad_views: DataFrame) -> DataFrame:
    """Ad rows whose reason starts with a squad position, labelled with it."""
    return ad_views.withColumn("position", L.position()).where(F.col("position").isNotNull())


def placement_revenue_rank(ad_views: DataFrame) -> DataFrame:
    """Placements by revenue (cents, half-up), ranked from 0, highest first."""
    totals = _placement_totals(ad_views).select("placement", "revenue_usd")
    return number_rows(totals, _rank_order("revenue_usd", "placement"), "rank")


def placement_view_rank(ad_views: DataFrame) -> DataFrame:
    """Placements by views with revenue, ranked from 0, most first."""
    totals = _placement_totals(ad_views).select("placement", "views")
    return number_rows(totals, _rank_order("views", "placement"), "rank")


def position_view_counts(ad_views: DataFrame) -> DataFrame:
    """Views with revenue per squad position, for reasons starting with a position."""
    return (
        ad_views.select(L.position().alias("position"), L.REVENUE)
        .where(F.col("position").isNotNull())
        .groupBy("position")
        .agg(F.count(L.REVENUE).alias("views"))
    )


def position_view_total(ad_views: DataFrame) -> DataFrame:
    """Total of the position view counts; NULL when no reason has a position."""
    positioned = L.position().isNotNull()
    return ad_views.agg(
        F.when(F.count_if(positioned) > 0, F.count_if(positioned & F.col(L.REVENUE).isNotNull()))
        .cast("bigint")
        .alias("views")
    )


def daily_views_by_position(ad_views: DataFrame) -> DataFrame:
    """Daily views (rows with a reason) per trend label."""
    return ad_views.groupBy("date", L.trend_label().alias("trend_label")).agg(
        F.count(L.REASON).alias("views")
    )


def position_period_totals(ad_views: DataFrame) -> DataFrame:
    """Whole-period views of the three position trend labels, one column each."""
    label = L.trend_label()
    aggs = []
    for word in L.POSITIONS:
        hit = label == word
        aggs.append(
            F.when(F.count_if(hit) > 0, F.count_if(hit & F.col(L.REASON).isNotNull()))
            .cast("bigint")
            .alias(f"{word.lower()}_views")
        )
    return ad_views.agg(*aggs)


def daily_views_by_class(ad_views: DataFrame) -> DataFrame:
    """Daily VALE and NOT_VALE views, counting every row with a reason."""
    return (
        ad_views.where(F.col(L.REASON).isNotNull())
        .groupBy("date", L.ad_class().alias("ad_class"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def placement_daily_revenue(ad_views: DataFrame) -> DataFrame:
    """Per log date and placement: views with revenue and their revenue in cents."""
    return ad_views.groupBy("date", L.placement().alias("placement")).agg(
        F.count(L.REVENUE).alias("views"),
        money_sum_cents(L.REVENUE).alias("revenue_usd"),
    )


def daily_vale_share(ad_views: DataFrame) -> DataFrame:
    """Per log date, the share of counted views that come from VALE placements."""
    daily = ad_views.groupBy("date").agg(
        F.count_if(L.counted_vale()).alias("vale_views"),
        F.count_if(L.counted_not_vale()).alias("not_vale_views"),
    )
    total = F.col("vale_views") + F.col("not_vale_views")
    return daily.withColumn(
        "vale_share",
        F.when(total > 0, F.col("vale_views").cast("double") / total),
    )


def top_watchers(ad_views: DataFrame, n: int = DEFAULT_TOP_WATCHERS) -> DataFrame:
    """The ``n`` players with the most counted views, ranked from 1.

    The per-player aggregate is partial-combined before the shuffle, and the
    final ordering is a top-n (a bounded sort), not a global sort.
    """
    per_player = (
        ad_views.where(F.col("global_user_id").isNotNull() & F.col(L.REASON).isNotNull())
        .groupBy(F.col("global_user_id").alias("player_id"))
        .agg(
            F.count_if(L.counted_vale()).alias("vale_views"),
            F.count_if(L.counted_not_vale()).alias("not_vale_views"),
        )
        .withColumn("total_views", F.col("vale_views") + F.col("not_vale_views"))
    )
    top = per_player.orderBy(F.col("total_views").desc(), F.col("player_id").asc()).limit(n)
    w = Window.orderBy(F.col("total_views").desc(), F.col("player_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "player_id",
        "vale_views",
        "not_vale_views",
        "total_views",
    )


# DuckDB statements of the same results over tables registered under their
# names; the tests run them as an independent check of the functions above.
REVENUE_BY_REASON_SQL = f"""
SELECT va_reward_reason AS reason, {Q.MONEY_EXACT} AS revenue_usd
FROM ad_views GROUP BY va_reward_reason
"""

PLACEMENT_RANKING_SQL = f"""
WITH t AS (
    SELECT {Q.PLACEMENT} AS placement, {Q.MONEY_CENTS} AS revenue_usd, count(revenue_usd) AS views
    FROM ad_views GROUP BY 1)
SELECT placement, revenue_usd, views,
       CAST(row_number() OVER (ORDER BY revenue_usd DESC NULLS LAST, placement ASC NULLS LAST) - 1 AS INTEGER) AS revenue_rank,
       CAST(row_number() OVER (ORDER BY views DESC NULLS LAST, placement ASC NULLS LAST) - 1 AS INTEGER) AS view_rank
FROM t
"""

LABELLED_AD_VIEWS_SQL = f"""
SELECT date, global_user_id, time_utc, va_reward_reason, revenue_usd,
       {Q.PLACEMENT} AS placement, {Q.AD_CLASS} AS ad_class,
       {Q.POSITION} AS position, {Q.TREND_LABEL} AS trend_label
FROM ad_views
"""

POSITION_VIEW_COUNTS_SQL = f"""
SELECT position, count(revenue_usd) AS views
FROM (SELECT {Q.POSITION} AS position, revenue_usd FROM ad_views)
WHERE position IS NOT NULL GROUP BY position
"""

POSITION_VIEW_TOTAL_SQL = f"""
SELECT CAST(CASE WHEN count_if(({Q.POSITION}) IS NOT NULL) > 0
            THEN count_if(({Q.POSITION}) IS NOT NULL AND revenue_usd IS NOT NULL) END AS BIGINT) AS views
FROM ad_views
"""

DAILY_VIEWS_BY_TREND_LABEL_SQL = f"""
SELECT date, {Q.TREND_LABEL} AS trend_label, count(va_reward_reason) AS views
FROM ad_views GROUP BY 1, 2
"""

POSITION_PERIOD_TOTALS_SQL = f"""
WITH t AS (SELECT {Q.TREND_LABEL} AS label, va_reward_reason FROM ad_views)
SELECT CAST(CASE WHEN count_if(label = 'ATTACK') > 0 THEN count_if(label = 'ATTACK' AND va_reward_reason IS NOT NULL) END AS BIGINT) AS attack_views,
       CAST(CASE WHEN count_if(label = 'DEFENCE') > 0 THEN count_if(label = 'DEFENCE' AND va_reward_reason IS NOT NULL) END AS BIGINT) AS defence_views,
       CAST(CASE WHEN count_if(label = 'MIDFIELD') > 0 THEN count_if(label = 'MIDFIELD' AND va_reward_reason IS NOT NULL) END AS BIGINT) AS midfield_views
FROM t
"""

DAILY_VIEWS_BY_CLASS_SQL = f"""
SELECT date, {Q.AD_CLASS} AS ad_class, count(*) AS views
FROM ad_views WHERE va_reward_reason IS NOT NULL GROUP BY 1, 2
"""

PLACEMENT_DAILY_REVENUE_SQL = f"""
SELECT date, {Q.PLACEMENT} AS placement, count(revenue_usd) AS views, {Q.MONEY_CENTS} AS revenue_usd
FROM ad_views GROUP BY 1, 2
"""

DAILY_VALE_SHARE_SQL = f"""
WITH t AS (
    SELECT date, count_if({Q.COUNTED_VALE}) AS vale_views, count_if({Q.COUNTED_NOT_VALE}) AS not_vale_views
    FROM ad_views GROUP BY date)
SELECT date, vale_views, not_vale_views,
       CASE WHEN vale_views + not_vale_views > 0
            THEN CAST(vale_views AS DOUBLE) / (vale_views + not_vale_views) END AS vale_share
FROM t
"""

COLLAPSED_REASONS_SQL = f"""
SELECT *, {Q.PLACEMENT} AS placement FROM ad_views
"""

CLASSIFIED_AD_VIEWS_SQL = f"""
SELECT *, {Q.AD_CLASS} AS ad_class FROM ad_views
"""

POSITION_LABELLED_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {Q.POSITION} AS position FROM ad_views) WHERE position IS NOT NULL
"""

PLACEMENT_REVENUE_RANK_SQL = f"""
SELECT placement, revenue_usd, revenue_rank AS rank FROM ({PLACEMENT_RANKING_SQL})
"""

PLACEMENT_VIEW_RANK_SQL = f"""
SELECT placement, views, view_rank AS rank FROM ({PLACEMENT_RANKING_SQL})
"""

TOP_WATCHERS_SQL = f"""
WITH t AS (
    SELECT global_user_id AS player_id, count_if({Q.COUNTED_VALE}) AS vale_views,
           count_if({Q.COUNTED_NOT_VALE}) AS not_vale_views
    FROM ad_views WHERE global_user_id IS NOT NULL AND va_reward_reason IS NOT NULL
    GROUP BY global_user_id),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY vale_views + not_vale_views DESC, player_id) AS INTEGER) AS rank,
           player_id, vale_views, not_vale_views, vale_views + not_vale_views AS total_views
    FROM t)
SELECT * FROM r WHERE rank <= 100
"""
