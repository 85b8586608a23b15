"""What each player will bring in over the next weeks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.operators.players import PLAYER
from adpulse.session import stored

PAST_DAYS = 28
AHEAD_DAYS = 14
RECENT_DAYS = 7
IAP_REVENUE = "net_revenue_usd_iap_daily"
# How many players' worth of evidence the forecast needs before it trusts an input.
PRIOR_PLAYERS = 100

# What a forecast is made from.  Purchases also count by their number and on a
# logarithmic scale, because one large purchase says little about the next.
INPUTS = ("recent_ads", "past_ads", "past_iap", "purchases", "log_iap", "recent_plays", "past_plays")


def player_revenue(ad_views: DataFrame, player_days: DataFrame, dates: list[Column]) -> DataFrame:
    """Per date and player active in the 28 days up to it: the ``INPUTS`` and the revenue ``ahead``, of the next 14 days."""
    dated = F.col(PLAYER).isNotNull() & F.col("date").isNotNull()
    ads = ad_views.where(dated).groupBy(PLAYER, "date").agg(F.sum(L.REVENUE).alias("ads"))
    plays = player_days.where(dated).groupBy(PLAYER, "date").agg(F.sum(IAP_REVENUE).alias("iap"), F.lit(1).alias("plays"))
    age = F.date_diff("as_of", "date")
    past, recent = F.col("age").between(0, PAST_DAYS - 1), F.col("age").between(0, RECENT_DAYS - 1)
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast("double")
    return (
        ads.unionByName(plays, allowMissingColumns=True)
        .withColumn("as_of", F.explode(F.array(*dates)))
        .withColumn("age", age)
        .where(F.col("age").between(-AHEAD_DAYS, PAST_DAYS - 1))
        .groupBy("as_of", F.col(PLAYER).alias("player_id"))
        .agg(
            total("ads", recent).alias("recent_ads"),
            total("ads", past).alias("past_ads"),
            total("iap", past).alias("past_iap"),
            F.count_if(past & (F.col("iap") > 0)).cast("double").alias("purchases"),
            total("plays", recent).alias("recent_plays"),
            total("plays", past).alias("past_plays"),
            (total("ads", F.col("age") < 0) + total("iap", F.col("age") < 0)).alias("ahead"),
        )
        .where("past_plays > 0")
        .withColumn("log_iap", F.log1p(F.greatest("past_iap", F.lit(0.0))))
    )


def fit_linear(rows: DataFrame, target: str, inputs: tuple[str, ...], prior: float) -> list[float]:
    """Ridge regression: the intercept, then a coefficient per input.

    One aggregate returns the means, variances and covariances that the
    coefficients follow from.  ``prior`` rows' worth of variance is added to each
    input's own; an input that never changes gets 0.
    """
    names = [*inputs, target]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    row = rows.agg(
        F.count(F.lit(1)), *(F.avg(n) for n in names), *(F.covar_pop(names[i], names[j]) for i, j in pairs)
    ).first()
    n, means = row[0], row[1 : 1 + len(names)]
    if not n:
        return [0.0] * len(names)
    spread = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, row[1 + len(names) :]):
        spread[i, j] = spread[j, i] = value
    inner = spread[:-1, :-1]
    used = np.flatnonzero(np.diag(inner) > 0)
    slopes = np.zeros(len(inputs))
    own = inner[np.ix_(used, used)]
    slopes[used] = np.linalg.solve(own + np.diag(np.diag(own)) * prior / n, spread[used, -1])
    return [float(means[-1] - slopes @ np.array(means[:-1])), *slopes.tolist()]


def player_revenue_forecast(ad_views: DataFrame, player_days: DataFrame, cutoff: str) -> DataFrame:
    """Revenue of each player active in the 28 days up to ``cutoff`` over the next 14: what it was, and a forecast.

    The forecast is what players of like behaviour brought in two weeks earlier,
    learnt from rows up to ``cutoff`` alone.  It is never below 0.
    """
    now = F.lit(cutoff).cast("date")
    seen = stored(player_revenue(ad_views, player_days, [now, F.date_sub(now, AHEAD_DAYS)]), "player-revenue")
    base, *slopes = fit_linear(seen.where(F.col("as_of") < now), "ahead", INPUTS, PRIOR_PLAYERS)
    forecast = F.lit(base)
    for name, slope in zip(INPUTS, slopes):
        forecast = forecast + F.col(name) * F.lit(slope)
    return seen.where(F.col("as_of") == now).select(
        "player_id", F.col("ahead").alias("actual_revenue"), F.greatest(forecast, F.lit(0.0)).alias("predicted_revenue")
    )
