"""Approximate dashboard figures from mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task builds
a small fixed-size sketch, the sketches merge in the shuffle, and the estimate
is exact for small counts (the sketch keeps a list of hashes until it fills).
Medians use ``percentile_approx``, whose rank error is ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.measures import MS_PER_MINUTE
from adpulse.operators.players import player_dimension
from adpulse.operators.reach import watchers
from adpulse.operators.segments import segmented_player_days

# log2 of the sketch's bucket count: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# Rank accuracy of the approximate median: rank error at most n / 10000.
MEDIAN_ACCURACY = 10000


def _distinct_estimate(col) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_daily_watchers(ad_views: DataFrame) -> DataFrame:
    """Estimated distinct watching players per log date."""
    rows = ad_views.where(F.col("global_user_id").isNotNull() & F.col(L.REASON).isNotNull())
    return rows.groupBy("date").agg(_distinct_estimate(F.col("global_user_id")).alias("est_watchers"))


def approx_country_reach(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Distinct ad-watching players per registration country.

    Finding each player's country leaves one row per player, so the figure is a
    plain count; it is a double like the other dashboard estimates.
    """
    dim = player_dimension(player_days).select("player_id", "country")
    joined = dim.join(watchers(ad_views).withColumn("watches", F.lit(True)), "player_id", "left")
    return joined.groupBy("country").agg(F.count("watches").cast("double").alias("est_watchers"))


def approx_minutes_median_by_segment(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Approximate median daily minutes per (date, segment), with the exact value count."""
    days = segmented_player_days(ad_views, player_days).where(F.col("playtime_daily").isNotNull())
    minutes = F.col("playtime_daily") / MS_PER_MINUTE
    return days.groupBy("date", "segment").agg(
        F.percentile_approx(minutes, 0.5, MEDIAN_ACCURACY).alias("median_minutes"),
        F.count(F.lit(1)).alias("n_rows"),
    )
