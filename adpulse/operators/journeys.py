"""What players do before and after a moment: sittings, first views, first days, first purchases, leaving.

Every job first reduces both tables to one row per player and day, so a player
who holds a large share of the log is a few dozen rows when tables are joined.
Days are UTC dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions import sql_fragments as Q
from adpulse.functions.measures import MS_PER_MINUTE, money_rest, money_sum, money_total, utc_date
from adpulse.session import fresh_dir, stored

PLAYER = "global_user_id"
IAP_REVENUE = "net_revenue_usd_iap_daily"

MINUTE = 60_000_000  # microseconds
SITTING_GAP = 30 * MINUTE
# A player's views are put in order within blocks of this length; it must not be below the gap.
BLOCK = 6 * 60 * MINUTE


def _in_sittings(views: DataFrame, once: str | None = None) -> DataFrame:
    """``views`` (player, ``at`` in microseconds, ``placement``) with ``next_placement``, NULL where the sitting ends.

    A view's successor is at most 30 minutes away, so views are ordered within
    blocks of six hours, each block seeing also the first 30 minutes of the
    next one.  No task holds more than one player's views of such a block.
    Given the column ``once``, a player's rows that are equal in it and in ``at``
    are one view: they follow one another, and the last of them stands for all.
    """
    into_block = F.pmod(F.col("at"), F.lit(BLOCK))
    block = F.col("at") - into_block
    seen_from = F.when(into_block <= SITTING_GAP, F.array(block, block - BLOCK)).otherwise(F.array(block))
    names = ["at", "placement", once] if once else ["at", "placement"]
    order = Window.partitionBy(PLAYER, "block").orderBy(*names)
    counted = F.col("at") < F.col("block") + BLOCK
    if once:
        repeated = (F.col("following_at") == F.col("at")) & (F.col(f"following_{once}") == F.col(once))
        counted &= ~F.coalesce(repeated, F.lit(False))
    in_reach = F.col("following_at") - F.col("at") <= SITTING_GAP
    return (
        views.withColumn("block", F.explode(seen_from))
        .withColumns({f"following_{name}": F.lead(name).over(order) for name in names})
        .where(counted)
        .select(*views.columns, F.when(in_reach, F.col("following_placement")).alias("next_placement"))
    )


def _complete_views(ad_views: DataFrame) -> DataFrame:
    """Ad rows with a player, a time and a reason."""
    return ad_views.where(F.col(PLAYER).isNotNull() & F.col("time_utc").isNotNull() & F.col(L.REASON).isNotNull())


def placement_transitions(ad_views: DataFrame) -> DataFrame:
    """Per placement: which one is watched next in the same sitting, or that the sitting ends (NULL)."""
    views = _complete_views(ad_views).select(
        PLAYER, F.unix_micros("time_utc").alias("at"), L.placement().alias("placement"), L.REASON
    )
    counts = _in_sittings(views, once=L.REASON).groupBy("placement", "next_placement").agg(F.count(F.lit(1)).alias("views"))
    share = F.col("views") / F.sum("views").over(Window.partitionBy("placement"))
    return counts.withColumn("share", share)


# A walk through the placements counts as finished once less than this chance of going on is left.
WALK_TOLERANCE = 1e-12


def _visits(steps: DataFrame) -> DataFrame:
    """Expected visits to ``j`` of a random walk from ``i``, for all pairs that it can reach, the start included.

    ``steps`` has the chance ``p`` of going from ``i`` to ``j`` next.  The visits
    within twice as many steps follow from those within the steps so far, so
    walks of any length take few rounds, each a join of the placements' chances.
    """
    spark = steps.sparkSession
    far = stored(steps, "walk-steps")
    states = far.select(F.explode(F.array("i", "j")).alias("i")).distinct()
    visits = stored(states.select("i", F.col("i").alias("j"), F.lit(1.0).alias("p")), "walk-visits")
    while True:
        # What the walk has still to do after the steps so far.
        left = far.groupBy("i").agg(F.sum("p").alias("left")).agg(F.max("left")).first()[0]
        if left is None or left < WALK_TOLERANCE:
            return visits
        ahead = far.select(F.col("i").alias("via"), F.col("j").alias("to"), F.col("p").alias("q"))
        both = visits.withColumn("far", F.lit(False)).unionByName(far.withColumn("far", F.lit(True)))
        moved = both.join(ahead, both["j"] == ahead["via"]).select("far", "i", F.col("to").alias("j"), (F.col("p") * F.col("q")).alias("p"))
        summed = moved.unionByName(both.where("not far")).groupBy("far", "i", "j").agg(F.sum("p").alias("p"))
        path = fresh_dir(spark, "walk")
        summed.write.parquet(path)
        doubled = spark.read.schema(summed.schema).parquet(path)
        visits, far = (doubled.where(F.col("far") == which).drop("far") for which in (False, True))


def placement_removal_loss(ad_views: DataFrame) -> DataFrame:
    """Per placement: a sitting's expected revenue if it ended, unpaid, on reaching it, and the share lost by that.

    A sitting is a random walk over the placements with the starts, moves and
    ends seen in the log.  Removing a placement loses what the walk earns from
    the first visit on: the chance of ever reaching it times the revenue from there.
    """
    views = (
        _complete_views(ad_views)
        .groupBy(PLAYER, "time_utc", L.REASON)
        .agg(F.coalesce(F.max(L.REVENUE), F.lit(0.0)).alias("revenue"))
        .select(PLAYER, F.unix_micros("time_utc").alias("at"), L.placement().alias("placement"), "revenue")
    )
    moves = stored(
        _in_sittings(views)
        .groupBy(F.col("placement").alias("i"), F.col("next_placement").alias("j"))
        .agg(F.count(F.lit(1)).alias("views"), money_sum("revenue").alias("exact"), money_rest("revenue").alias("rest")),
        "placement-moves",
    )
    placements = moves.groupBy("i").agg(F.sum("views").alias("n"), _revenue("exact", "rest").alias("revenue"))
    steps = moves.where("j is not null").join(placements, "i").select("i", "j", (F.col("views") / F.col("n")).alias("p"))
    # Every sitting has one end.
    sittings, revenue = moves.agg(
        F.sum(F.when(F.col("j").isNull(), F.col("views"))).cast("double"), _revenue("exact", "rest")
    ).first()
    earns = placements.select(F.col("i").alias("j"), (F.col("revenue") / F.col("n")).alias("each"))
    visits = _visits(steps.select("i", "j", "p"))
    # Visits to a placement are the chance of reaching it times the visits once it is reached.
    onwards = (
        visits.join(earns, "j")
        .groupBy("i")
        .agg(F.sum(F.col("p") * F.col("each")).alias("earned"), F.max(F.when(F.col("i") == F.col("j"), F.col("p"))).alias("returns"))
    )
    expected = F.lit(revenue) / F.lit(sittings)
    # A placement that no move starts from or leads to is the whole sitting.
    earned, returns = F.coalesce("earned", F.col("revenue") / F.col("n")), F.coalesce("returns", F.lit(1.0))
    lost = F.col("n") / F.lit(sittings) / returns * earned
    return placements.join(onwards, "i", "left").select(
        F.col("i").alias("placement"),
        F.col("n").alias("views"),
        (expected - lost).alias("revenue_without"),
        F.when(expected != 0, lost / expected).alias("loss_share"),
    )


def _first_date(player_days: DataFrame) -> Column:
    return player_days.agg(F.min("date")).scalar()


def _last_date(player_days: DataFrame) -> Column:
    return player_days.agg(F.max("date")).scalar()


def _purchases_by_day(player_days: DataFrame) -> DataFrame:
    """Per player and date: in-app revenue, exact and the rest."""
    return (
        player_days.where(F.col(PLAYER).isNotNull() & F.col("date").isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"), F.col("date").alias("day"))
        .agg(money_sum(IAP_REVENUE).alias("exact"), money_rest(IAP_REVENUE).alias("rest"))
    )


def _revenue(exact: str, rest: str) -> Column:
    """Aggregate: total of partial sums, 0 when there are none."""
    return F.coalesce(money_total(F.sum(exact), F.sum(rest)), F.lit(0.0))


def first_purchase_attribution(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per placement: the players whose first purchase followed a view of it, and what they paid that day.

    A buyer counts for the placement watched last before the day of the first
    purchase.  Purchases on or before the first date of the snapshot are left
    out, because the ads before them are unknown.
    """
    buyers = (
        player_days.where(F.col(PLAYER).isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(F.min("first_transaction_date_iap").alias("purchase_day"))
        .where(F.col("purchase_day") > _first_date(player_days))
    )
    # The latest view of each day; of several at one moment the first placement by name.
    latest = F.min(F.struct((-F.unix_micros("time_utc")).alias("before"), L.placement().alias("placement")))
    last_views = (
        ad_views.where(F.col(PLAYER).isNotNull() & F.col("time_utc").isNotNull() & F.col(L.REASON).isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"), utc_date("time_utc").alias("view_day"))
        .agg(latest.alias("view"))
    )
    credited = (
        buyers.join(last_views, "player_id")
        .where(F.col("view_day") < F.col("purchase_day"))
        .groupBy("player_id")
        .agg(F.min(F.struct("view", "view_day")).alias("last"))
    )
    paid = _purchases_by_day(player_days).withColumnRenamed("day", "purchase_day")
    return (
        buyers.join(credited, "player_id", "left")
        .join(paid, ["player_id", "purchase_day"], "left")
        .groupBy(F.col("last.view.placement").alias("placement"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            _revenue("exact", "rest").alias("first_day_revenue"),
            F.avg(F.date_diff("purchase_day", "last.view_day")).alias("mean_days"),
        )
    )


COHORT_DAYS = (1, 7, 28)


def new_player_cohorts(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Per registration date, for players who watched an ad on their first day and for the rest:
    how many came back after 1, 7 and 28 days, and their revenue up to day 28.

    A figure whose last day lies after the end of the snapshot is NULL.
    """
    players = (
        player_days.where(F.col(PLAYER).isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(F.min("registration_date").alias("registration_date"))
        .where(F.col("registration_date") >= _first_date(player_days))
    )
    ads = (
        ad_views.where(F.col(PLAYER).isNotNull() & F.col("time_utc").isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"), utc_date("time_utc").alias("day"))
        .agg(
            money_sum(L.REVENUE).alias("ad_exact"),
            money_rest(L.REVENUE).alias("ad_rest"),
            F.bool_or(L.counted_view()).alias("watched"),
        )
    )
    plays = _purchases_by_day(player_days).withColumn("active", F.lit(True))
    days = ads.unionByName(plays, allowMissingColumns=True)
    age = F.date_diff("day", "registration_date")
    horizon = COHORT_DAYS[-1]
    per_player = (
        players.join(days, "player_id", "left")
        .withColumn("age", age)
        .groupBy("player_id", "registration_date")
        .agg(
            F.coalesce(F.bool_or(F.col("watched") & (F.col("age") == 0)), F.lit(False)).alias("first_day_ads"),
            *(F.bool_or(F.col("active") & (F.col("age") == n)).alias(f"active_{n}") for n in COHORT_DAYS),
            *(F.sum(F.when(F.col("age").between(0, horizon), F.col(c))).alias(c) for c in ("ad_exact", "ad_rest", "exact", "rest")),
        )
    )
    figures = {f"active_day_{n}": (n, F.count_if(f"active_{n}")) for n in COHORT_DAYS}
    figures |= {
        f"ad_revenue_{horizon}": (horizon, _revenue("ad_exact", "ad_rest")),
        f"iap_revenue_{horizon}": (horizon, _revenue("exact", "rest")),
    }
    cohorts = per_player.groupBy("registration_date", "first_day_ads").agg(
        F.count(F.lit(1)).alias("players"), *(value.alias(name) for name, (_, value) in figures.items())
    )
    end = _last_date(player_days)
    return cohorts.select(
        "registration_date",
        "first_day_ads",
        "players",
        *(F.when(F.date_add("registration_date", n) <= end, F.col(name)).alias(name) for name, (n, _) in figures.items()),
    )


# A player who has been away for longer than this many days counts as lost.
AWAY_DAYS = 7


def new_player_survival(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """How long new players keep playing (Kaplan-Meier), with and without an ad on their first day.

    One row per group and ``day`` on which someone's known play ends: players
    ``at_risk`` until then, those ``lost`` on it, and the share still playing
    after it.  Players seen in the last week of the snapshot may still be
    playing; they leave the risk set without counting as lost.
    """
    players = (
        player_days.where(F.col(PLAYER).isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(F.min("registration_date").alias("day"), F.max("date").alias("latest"))
        .where(F.col("latest").isNotNull() & (F.col("day") >= _first_date(player_days)))
    )
    watched = (
        ad_views.where(F.col(PLAYER).isNotNull() & L.counted_view())
        .select(F.col(PLAYER).alias("player_id"), utc_date("time_utc").alias("day"), F.lit(True).alias("ads"))
        .distinct()
    )
    ends = (
        players.join(watched, ["player_id", "day"], "left")
        .groupBy(
            F.coalesce("ads", F.lit(False)).alias("first_day_ads"),
            F.greatest(F.date_diff("latest", "day"), F.lit(0)).alias("day"),
        )
        .agg(
            F.count(F.lit(1)).alias("ended"),
            F.count_if(F.date_diff(_last_date(player_days), "latest") > AWAY_DAYS).alias("lost"),
        )
    )
    # One row per group and day from here on.
    by_day = Window.partitionBy("first_day_ads").orderBy("day")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(onwards))
    kept = F.product(F.lit(1.0) - F.col("lost") / F.col("at_risk")).over(by_day)
    return at_risk.select("first_day_ads", "day", "at_risk", "lost", kept.alias("survival"))


# Measures of play: output name, snapshot column and what one unit of the output is made of.
PLAY_MEASURES = (
    ("minutes", "playtime_daily", MS_PER_MINUTE),
    ("sessions", "session_count_daily", 1),
    ("trainings", "training_count", 1),
)


def first_vale_view_effect(ad_views: DataFrame, player_days: DataFrame) -> DataFrame:
    """Play by days since a player's first VALE view, beside players without one on the same dates."""
    starts = (
        ad_views.where(F.col(PLAYER).isNotNull() & F.col("time_utc").isNotNull() & L.counted_vale())
        .groupBy(F.col(PLAYER).alias("player_id"))
        .agg(utc_date(F.min("time_utc")).alias("start"))
    )
    names = [name for name, _, _ in PLAY_MEASURES]
    sums = [F.sum(F.col(column).cast("double")).alias(f"{name}_sum") for name, column, _ in PLAY_MEASURES]
    counts = [F.count(column).alias(f"{name}_n") for name, column, _ in PLAY_MEASURES]
    played = (
        player_days.where(F.col(PLAYER).isNotNull() & F.col("date").isNotNull())
        .groupBy(F.col(PLAYER).alias("player_id"), "date")
        .agg(F.count(F.lit(1)).alias("rows"), *sums, *counts)
    )
    # One row per date and offset; the controls have no offset.
    by_day = (
        played.join(starts, "player_id", "left")
        .groupBy("date", F.date_diff("date", "start").alias("day_offset"))
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("rows").alias("rows"),
            *(F.sum(f"{name}_{part}").alias(f"{name}_{part}") for name in names for part in ("sum", "n")),
        )
    )
    on_date = Window.partitionBy("date")
    control = {
        name: F.max(F.when(F.col("day_offset").isNull() & (F.col(f"{name}_n") > 0), F.col(f"{name}_sum") / F.col(f"{name}_n"))).over(on_date)
        for name in names
    }
    compared = by_day.select("*", *(value.alias(f"{name}_control") for name, value in control.items()))
    means = []
    for name, _, unit in PLAY_MEASURES:
        total, n, other = F.sum(f"{name}_sum"), F.sum(f"{name}_n"), F.col(f"{name}_control")
        weight = F.sum(F.when(other.isNotNull(), F.col("rows")))
        means += [
            F.when(n > 0, total / n / unit).alias(f"mean_{name}"),
            F.when(weight > 0, F.sum(other * F.col("rows")) / weight / unit).alias(f"control_{name}"),
        ]
    return (
        compared.where(F.col("day_offset").isNotNull())
        .groupBy("day_offset")
        .agg(F.sum("players").alias("players"), F.sum("rows").alias("rows"), *means)
    )


CHURN_WINDOW = 28
CHURN_HORIZON = 7
TRAINING_WEEKS = 3
# How many players' worth of evidence the coarser rate brings to a finer one.
PRIOR_PLAYERS = 30


def player_churn_scores(ad_views: DataFrame, player_days: DataFrame, cutoff: str) -> DataFrame:
    """The chance that each player active in the 28 days up to ``cutoff`` stays away for the next 7.

    The chance is the share of players who stayed away after three earlier
    cutoffs, a week apart, among those with as many active days, an equally
    recent last day and the same ad watching in the last week.  Groups with few
    players lean on the rate of all with as many active days, and that on the
    rate of everyone.  Rows after ``cutoff`` only say who did stay away.
    """
    weeks = F.array(*(F.date_sub(F.lit(cutoff).cast("date"), 7 * w) for w in range(TRAINING_WEEKS + 1)))
    ads = ad_views.where(L.counted_view()).select(PLAYER, "date", F.lit(True).alias("ad"))
    plays = player_days.select(PLAYER, "date", F.lit(False).alias("ad"))
    ahead = F.date_diff("date", "week")
    played, before = ~F.col("ad"), F.col("ahead") <= 0
    seen = (
        plays.unionByName(ads)
        .where(F.col(PLAYER).isNotNull() & F.col("date").isNotNull())
        .distinct()
        .withColumn("week", F.explode(weeks))
        .withColumn("ahead", ahead)
        .where((F.col("ahead") > -CHURN_WINDOW) & (F.col("ahead") <= CHURN_HORIZON))
        .groupBy(F.col(PLAYER).alias("player_id"), "week")
        .agg(
            F.count_if(played & before).alias("active_days"),
            F.max(F.when(played & before, F.col("ahead"))).alias("last"),
            F.bool_or(F.col("ad") & before & (F.col("ahead") > -7)).alias("watched"),
            (~F.bool_or(played & ~before)).alias("churned"),
        )
        .where(F.col("active_days") > 0)
        # Days since the last active one, in steps that double.
        .withColumn("away", F.ceil(F.log2(1 - F.col("last"))))
    )
    earlier = seen.where(F.col("week") < F.lit(cutoff).cast("date"))
    group = ["active_days", "away", "watched"]
    tally = lambda prefix: (F.count(F.lit(1)).alias(f"{prefix}_n"), F.count_if("churned").alias(f"{prefix}_churned"))
    everyone = earlier.agg(((F.count_if("churned") + 1) / (F.count(F.lit(1)) + 2))).scalar()

    def rate(prefix: str, coarser: Column) -> Column:
        n, churned = (F.coalesce(F.col(f"{prefix}_{part}"), F.lit(0)) for part in ("n", "churned"))
        return (churned + PRIOR_PLAYERS * coarser) / (n + PRIOR_PLAYERS)

    return (
        seen.where(F.col("week") == F.lit(cutoff).cast("date"))
        .join(earlier.groupBy("active_days").agg(*tally("days")), "active_days", "left")
        .join(earlier.groupBy(*group).agg(*tally("group")), group, "left")
        .select("player_id", "churned", rate("group", rate("days", everyone)).alias("churn_score"))
    )


# DuckDB statements of the same results over tables registered under their
# names; the tests run them as an independent check of the functions above.
PLACEMENT_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT global_user_id, time_utc, va_reward_reason FROM ad_views
           WHERE global_user_id IS NOT NULL AND time_utc IS NOT NULL AND va_reward_reason IS NOT NULL),
p AS (SELECT global_user_id, time_utc, {Q.PLACEMENT} AS placement FROM v),
n AS (SELECT placement, time_utc, lead(time_utc) OVER w AS next_time, lead(placement) OVER w AS following
      FROM p WINDOW w AS (PARTITION BY global_user_id ORDER BY time_utc, placement)),
c AS (SELECT placement, CASE WHEN next_time <= time_utc + INTERVAL 30 MINUTE THEN following END AS next_placement,
             count(*) AS views FROM n GROUP BY 1, 2)
SELECT placement, next_placement, views, views / sum(views) OVER (PARTITION BY placement) AS share FROM c
"""

FIRST_PURCHASE_ATTRIBUTION_SQL = f"""
WITH b AS (SELECT global_user_id AS u, min(first_transaction_date_iap) AS d FROM player_days
           WHERE global_user_id IS NOT NULL GROUP BY 1
           HAVING min(first_transaction_date_iap) > (SELECT min(date) FROM player_days)),
v AS (SELECT u, d, {Q.PLACEMENT} AS placement, CAST(time_utc AS DATE) AS seen,
             row_number() OVER (PARTITION BY u ORDER BY time_utc DESC, {Q.PLACEMENT}) AS k
      FROM b JOIN ad_views ON global_user_id = u
      WHERE va_reward_reason IS NOT NULL AND CAST(time_utc AS DATE) < d),
r AS (SELECT u, sum(net_revenue_usd_iap_daily) AS paid FROM b JOIN player_days ON global_user_id = u AND date = d GROUP BY 1)
SELECT placement, count(*) AS buyers, coalesce(sum(paid), 0) AS first_day_revenue, avg(b.d - seen) AS mean_days
FROM b LEFT JOIN (SELECT * FROM v WHERE k = 1) v USING (u) LEFT JOIN r USING (u) GROUP BY 1
"""

NEW_PLAYER_COHORTS_SQL = """
WITH e AS (SELECT min(date) AS lo, max(date) AS hi FROM player_days),
p AS (SELECT global_user_id AS u, min(registration_date) AS r FROM player_days WHERE global_user_id IS NOT NULL
      GROUP BY 1 HAVING min(registration_date) >= (SELECT lo FROM e)),
a AS (SELECT u, bool_or(va_reward_reason IS NOT NULL AND revenue_usd IS NOT NULL AND CAST(time_utc AS DATE) = r) AS f,
             sum(revenue_usd) FILTER (CAST(time_utc AS DATE) BETWEEN r AND r + 28) AS ads
      FROM p JOIN ad_views ON global_user_id = u GROUP BY 1),
s AS (SELECT u, bool_or(date = r + 1) AS d1, bool_or(date = r + 7) AS d7, bool_or(date = r + 28) AS d28,
             sum(net_revenue_usd_iap_daily) FILTER (date BETWEEN r AND r + 28) AS iap
      FROM p JOIN player_days ON global_user_id = u GROUP BY 1)
SELECT r AS registration_date, coalesce(f, false) AS first_day_ads, count(*) AS players,
       CASE WHEN r + 1 <= any_value(hi) THEN count_if(d1) END AS active_day_1,
       CASE WHEN r + 7 <= any_value(hi) THEN count_if(d7) END AS active_day_7,
       CASE WHEN r + 28 <= any_value(hi) THEN count_if(d28) END AS active_day_28,
       CASE WHEN r + 28 <= any_value(hi) THEN coalesce(sum(ads), 0) END AS ad_revenue_28,
       CASE WHEN r + 28 <= any_value(hi) THEN coalesce(sum(iap), 0) END AS iap_revenue_28
FROM p LEFT JOIN a USING (u) LEFT JOIN s USING (u), e GROUP BY 1, 2
"""

FIRST_VALE_VIEW_EFFECT_SQL = f"""
WITH s AS (SELECT global_user_id AS u, min(CAST(time_utc AS DATE)) AS start FROM ad_views
           WHERE global_user_id IS NOT NULL AND time_utc IS NOT NULL AND {Q.COUNTED_VALE} GROUP BY 1),
d AS (SELECT global_user_id AS u, date, start, playtime_daily / 60000 AS m, session_count_daily AS n, training_count AS t
      FROM player_days LEFT JOIN s ON u = global_user_id WHERE global_user_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT date, avg(m) AS cm, avg(n) AS cn, avg(t) AS ct FROM d WHERE start IS NULL GROUP BY 1)
SELECT CAST(date - start AS INTEGER) AS day_offset, count(DISTINCT u) AS players, count(*) AS rows,
       avg(m) AS mean_minutes, avg(cm) AS control_minutes, avg(n) AS mean_sessions, avg(cn) AS control_sessions,
       avg(t) AS mean_trainings, avg(ct) AS control_trainings
FROM d LEFT JOIN c USING (date) WHERE start IS NOT NULL GROUP BY 1
"""

NEW_PLAYER_SURVIVAL_SQL = """
WITH e AS (SELECT min(date) AS lo, max(date) AS hi FROM player_days),
p AS (SELECT global_user_id AS u, min(registration_date) AS r, max(date) AS latest FROM player_days WHERE global_user_id IS NOT NULL
      GROUP BY 1 HAVING max(date) IS NOT NULL AND min(registration_date) >= (SELECT lo FROM e)),
a AS (SELECT DISTINCT u FROM p JOIN ad_views ON global_user_id = u AND CAST(time_utc AS DATE) = r
      WHERE va_reward_reason IS NOT NULL AND revenue_usd IS NOT NULL),
l AS (SELECT a.u IS NOT NULL AS f, CAST(greatest(latest - r, 0) AS INTEGER) AS day, latest < hi - 7 AS lost
      FROM p LEFT JOIN a USING (u), e),
k AS (SELECT d.f, d.day, count(*) AS at_risk, count_if(l.lost AND l.day = d.day) AS lost
      FROM (SELECT DISTINCT f, day FROM l) d JOIN l ON l.f = d.f AND l.day >= d.day GROUP BY 1, 2)
SELECT f AS first_day_ads, day, at_risk, lost, product(1 - lost / at_risk) OVER (PARTITION BY f ORDER BY day) AS survival FROM k
"""
