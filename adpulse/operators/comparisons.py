"""Do players who watch ads really play differently from the others?

Watchers choose to watch, so their plain means also reflect who they are.
:func:`comparable_watcher_effect` weighs the other players so that they look like
the watchers did on their first day; :func:`watcher_comparability` shows how well
that worked.  :func:`watcher_difference_intervals` tells which differences could
be chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.measures import WHOLE
from adpulse.operators.players import PAYER, PLAYER, known_players
from adpulse.operators.segments import ad_watchers
from adpulse.session import stored

MEASURES = (
    "tokens_earned",
    "tokens_spent",
    "tokens_stash",
    "tokens_bought_by_iap",
    "training_count",
    "session_count_daily",
    "playtime_daily",
)
# What is known of players on their first day in the snapshot, beside whether they pay.
FIRST_DAY_MEANS = ("cohort_day", "session_count_daily", "playtime_daily", "tokens_stash")
FEATURES = (*FIRST_DAY_MEANS, PAYER)


def first_days(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per player with a dated row: ``watches``, the ``FEATURES`` of the earliest date and the mean of each measure.

    Days are summed up before players, so every step is a hash aggregate and a
    player's rows never have to be in order.
    """
    by_day = (
        known_players(player_days)
        .groupBy(PLAYER, "date")
        .agg(
            *(F.coalesce(F.avg(c), F.lit(0.0)).alias(f"first_{c}") for c in FIRST_DAY_MEANS),
            F.coalesce(F.bool_or(PAYER), F.lit(False)).cast("double").alias(f"first_{PAYER}"),
            *(F.sum(F.col(c).cast("double")).alias(f"sum_{c}") for c in MEASURES),
            *(F.count(c).alias(f"n_{c}") for c in MEASURES),
        )
    )
    players = (
        by_day.groupBy(PLAYER)
        .agg(
            F.min("date").alias("first_date"),
            *(F.min_by(f"first_{c}", "date").alias(f"first_{c}") for c in FEATURES),
            *((F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))).alias(c) for c in MEASURES),
        )
        .where(F.col("first_date").isNotNull())
    )
    watches = F.coalesce("watches", F.lit(False)).alias("watches")
    return players.join(ad_watchers(ad_views).withColumnRenamed("player_id", PLAYER), PLAYER, "left").select(
        PLAYER, watches, *(f"first_{c}" for c in FEATURES), *MEASURES
    )


def _linear(coefficients: dict[str, float]) -> Column:
    """The sum of an intercept (under the name '') and each column times its coefficient."""
    total = F.lit(coefficients[""])
    for name, value in coefficients.items():
        if name:
            total = total + F.col(name) * F.lit(value)
    return total


def fit_logistic(
    rows: DataFrame, label: str, inputs: list[str], penalty: float = 1.0, tolerance: float = 1e-10, max_rounds: int = 100
) -> dict[str, float]:
    """Logistic regression of a boolean column: coefficient per input, and the intercept under the name ''.

    Maximises the log-likelihood minus ``penalty`` times half the sum of the
    squared coefficients of the inputs, by Newton's method.  A round is one
    aggregate over ``rows``, of which only sums reach the caller; a step that
    would make the fit worse is halved.  With labels of one kind only, the inputs get 0.
    """
    names = ["", *inputs]
    seen = rows.agg(F.count_if(label).alias("yes"), F.count_if(~F.col(label)).alias("no")).first()
    at = np.zeros(len(names))
    if not seen.yes or not seen.no:
        return dict(zip(names, at.tolist()))
    at[0] = math.log(seen.yes / seen.no)
    shrink = np.array([0.0] + [penalty] * len(inputs))
    column = {name: F.col(name) if name else F.lit(1.0) for name in names}
    y = F.col(label).cast("double")
    # Two weights of each row, under names that no input has.
    missed, spread = "fit residual", "fit spread"

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Penalised log-likelihood, its slope and its curvature at ``at``."""
        score = _linear(dict(zip(names, at.tolist())))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("fit score")))
        weighed = (
            rows.withColumn("fit score", score).withColumn(missed, y - p).withColumn(spread, p * (F.lit(1.0) - p))
        )
        # log(1 + exp(s)) without overflow.
        log1p_exp = F.greatest("fit score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("fit score")))
        pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
        row = weighed.agg(
            F.sum(y * F.col("fit score") - log1p_exp),
            *(F.sum(F.col(missed) * column[n]) for n in names),
            *(F.sum(F.col(spread) * column[names[i]] * column[names[j]]) for i, j in pairs),
        ).first()
        curve = np.diag(shrink)
        for (i, j), value in zip(pairs, row[1 + len(names) :]):
            curve[i, j] += value
            if i != j:
                curve[j, i] += value
        return row[0] - (shrink * at * at).sum() / 2, np.array(row[1 : 1 + len(names)]) - shrink * at, curve

    value, slope, curve = sums(at)
    for _ in range(max_rounds):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        if np.abs(step).max() < tolerance:
            break
        while np.abs(step).max() >= tolerance:
            found = sums(at + step)
            if found[0] >= value - 1e-12 * abs(value):
                break
            step /= 2
        else:
            break
        at = at + step
        value, slope, curve = found
    return dict(zip(names, at.tolist()))


def comparable_players(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """:func:`first_days` with the features in standard deviations and a ``weight`` for comparisons.

    The weight of a player who does not watch is p / (1 - p), where p is the
    chance that someone with that first day watches; watchers weigh 1.  A
    feature that is the same for everyone is NULL.
    """
    players = stored(first_days(ad_views, player_days), "first-days")
    spread = players.agg(
        *(F.when(F.min(f"first_{c}") < F.max(f"first_{c}"), F.stddev_samp(f"first_{c}")).alias(c) for c in FEATURES)
    ).first()
    scaled = players.select(
        PLAYER, "watches", *((F.col(f"first_{c}") / F.lit(spread[c])).alias(f"first_{c}") for c in FEATURES), *MEASURES
    )
    model = fit_logistic(scaled, "watches", [f"first_{c}" for c in FEATURES if spread[c]])
    return scaled.withColumn("weight", F.when(F.col("watches"), 1.0).otherwise(F.exp(_linear(model))))


def _compared(players: DataFrame, columns: dict[str, str], name: str) -> DataFrame:
    """Per column, as rows: its mean over watchers, over the others, and over the others by weight."""
    watches, weight = F.col("watches"), F.col("weight")
    means = []
    for label, column in columns.items():
        value = F.col(column)
        other = ~watches & value.isNotNull()
        means.append(
            F.struct(
                F.lit(label).alias(name),
                F.avg(F.when(watches, value)).alias("watcher_mean"),
                F.avg(F.when(~watches, value)).alias("other_mean"),
                (F.sum(F.when(other, value * weight)) / F.sum(F.when(other, weight))).alias("comparable_mean"),
            )
        )
    return players.agg(F.array(*means).alias("means")).select(F.inline("means"))


def comparable_watcher_effect(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per measure: its mean over watchers, over other players, and over others comparable to the watchers.

    A player counts with the mean over all their rows.  The difference between
    ``watcher_mean`` and ``comparable_mean`` is what goes with watching itself,
    as far as a player's first day tells who would watch.
    """
    return _compared(comparable_players(ad_views, player_days), {c: c for c in MEASURES}, "measure")


def watcher_comparability(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per first-day feature, in standard deviations: means of watchers, others and comparable others.

    Comparable means further than about 0.1 from those of the watchers warn that
    :func:`comparable_watcher_effect` compares unlike players.
    """
    return _compared(comparable_players(ad_views, player_days), {c: f"first_{c}" for c in FEATURES}, "feature")


# Players are drawn in this many groups made by a hash of their id, so that drawing
# costs the same for any number of players; it blurs the bounds by about 1 %.
PLAYER_GROUPS = 1 << 14
RESAMPLES = 4000


def watcher_difference_intervals(
    ad_views: DataFrame, player_days: DataFrame, resamples: int = RESAMPLES, level: float = 0.95
) -> DataFrame:
    """Per measure: means over the rows of watchers and of others, their difference, and its bootstrap interval.

    Players are drawn with replacement, each with all their rows, ``resamples``
    times; ``low`` and ``high`` enclose the middle ``level`` of the differences.
    Sums are exact and every draw has its own fixed seed, so the bounds never
    depend on the order or partitions of the rows.  Resamples without a
    watcher or without another player have no difference.
    """
    spark = player_days.sparkSession
    group = F.pmod(F.xxhash64(PLAYER), F.lit(PLAYER_GROUPS))
    totals = (
        known_players(player_days)
        .groupBy(PLAYER)
        .agg(*(F.sum(F.col(c).cast(WHOLE)).alias(f"sum_{c}") for c in MEASURES), *(F.count(c).alias(f"n_{c}") for c in MEASURES))
        .join(ad_watchers(ad_views).withColumnRenamed("player_id", PLAYER), PLAYER, "left")
        .groupBy(group.alias("group"))
        .agg(
            *(
                F.coalesce(F.sum(F.when(who, F.col(f"{part}_{c}"))), F.lit(0)).cast("double").alias(f"{part}_{c}_{of}")
                for of, who in (("watchers", F.col("watches")), ("others", F.col("watches").isNull()))
                for part in ("sum", "n")
                for c in MEASURES
            )
        )
    )
    totals = stored(totals, "player-groups")
    # At most PLAYER_GROUPS rows, in an order of their own.
    drawn = spark.sparkContext.broadcast(
        np.array([row[1:] for row in totals.orderBy("group").collect()]).reshape(-1, 4 * len(MEASURES))
    )

    def differences(sums: np.ndarray) -> np.ndarray:
        watchers, n_watchers, others, n_others = sums.reshape(4, len(MEASURES))
        with np.errstate(divide="ignore", invalid="ignore"):
            return watchers / n_watchers - others / n_others

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = drawn.value
        for batch in batches:
            for seed in batch.column("id").to_pylist() if len(groups) else []:
                chosen = np.random.default_rng(seed).integers(len(groups), size=len(groups))
                found = differences(np.bincount(chosen, minlength=len(groups)) @ groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(MEASURES), pa.array(found, pa.float64(), from_pandas=True)], names=["measure", "difference"]
                )

    tail = (1 - level) / 2
    bounds = (
        spark.range(resamples)
        .mapInArrow(draw, "measure string, difference double")
        .groupBy("measure")
        .agg(F.percentile("difference", F.lit(tail)).alias("low"), F.percentile("difference", F.lit(1 - tail)).alias("high"))
    )
    mean = lambda c, of: F.sum(f"sum_{c}_{of}") / F.nullif(F.sum(f"n_{c}_{of}"), F.lit(0.0))
    rows = [
        F.struct(F.lit(c).alias("measure"), mean(c, "watchers").alias("watcher_mean"), mean(c, "others").alias("other_mean"))
        for c in MEASURES
    ]
    return (
        totals.agg(F.array(*rows).alias("rows"))
        .select(F.inline("rows"))
        .join(bounds, "measure", "left")
        .select("measure", "watcher_mean", "other_mean", (F.col("watcher_mean") - F.col("other_mean")).alias("difference"), "low", "high")
    )
