"""Effects, forecasts, shifts, groups and reach against plain calculations over all rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from adpulse.operators import comparisons, forecasts, groups, journeys, shifts
from adpulse.plans import jobs, streams

from .conftest import data_root, duck_for


@pytest.fixture(params=["sf0.01", "odd"])
def data(request):
    return os.path.join(data_root(), request.param)


def test_removed_placements_equal_a_dense_solution(spark, data):
    rows = duck_for(data).sql(
        """SELECT global_user_id AS u, epoch_us(time_utc) AS t, coalesce(max(revenue_usd), 0) AS r,
                  CASE WHEN contains(va_reward_reason, '-') THEN 'VALE' ELSE va_reward_reason END AS p
           FROM ad_views WHERE u IS NOT NULL AND t IS NOT NULL AND va_reward_reason IS NOT NULL
           GROUP BY u, t, va_reward_reason ORDER BY u, t, encode(p)"""
    ).fetchall()
    names = sorted({row[3] for row in rows})
    at, n = {p: i for i, p in enumerate(names)}, len(names)
    starts, moves, ends, earned = np.zeros(n), np.zeros((n, n)), np.zeros(n), np.zeros(n)
    before = None
    for u, t, r, p in rows:
        earned[at[p]] += r
        if before and before[0] == u and t - before[1] <= 30 * 60 * 10**6:
            moves[at[before[2]], at[p]] += 1
        else:
            starts[at[p]] += 1
            if before:
                ends[at[before[2]]] += 1
        before = u, t, p
    ends[at[before[2]]] += 1
    views = moves.sum(axis=1) + ends
    step, each, start = moves / views[:, None], earned / views, starts / starts.sum()
    total = start @ np.linalg.solve(np.eye(n) - step, each)
    got = {r.placement: r for r in jobs.placement_removal_loss(spark, data).collect()}
    assert set(got) == set(names)
    for p, i in at.items():
        rest = np.arange(n) != i
        without = start[rest] @ np.linalg.solve(np.eye(n - 1) - step[np.ix_(rest, rest)], each[rest])
        assert (got[p].views, got[p].revenue_without) == (views[i], pytest.approx(without, abs=1e-9))
        assert got[p].loss_share == pytest.approx(1 - without / total, abs=1e-8)


def test_level_periods_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, *[8] * 60, *[11] * 20]:
        values = rng.integers(0, 3, n).astype(float) + np.repeat(rng.integers(0, 9, n), 4)[:n]
        penalty = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
        found = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                parts = np.split(values, cuts)
                found.append((round(sum(((x - x.mean()) ** 2).sum() for x in parts) + penalty * k, 8), k, cuts))
        assert tuple(shifts.level_periods(values)[1:]) == min(found)[2]


def test_shift_periods_cover_every_date(spark, data):
    got = jobs.placement_revenue_shifts(spark, data).toPandas()
    first, last, revenue = duck_for(data).execute("SELECT min(date), max(date), sum(revenue_usd) FROM ad_views WHERE date IS NOT NULL").fetchone()
    days = (pd.to_datetime(got.last_date) - pd.to_datetime(got.first_date)).dt.days + 1
    assert (days * got.mean_revenue).sum() == pytest.approx(revenue)
    for _, periods in got.assign(days=days).groupby("placement", dropna=False):
        periods = periods.sort_values("first_date")
        assert (periods.first_date.iloc[0], periods.last_date.iloc[-1]) == (first, last)
        assert periods.days.sum() == (last - first).days + 1


def test_co_watching_pairs_equal_all_comparisons(spark, data):
    requests = pd.read_parquet(f"{data}/ad_requests.parquet").dropna(subset=["requested_at", "global_user_id"])
    minutes = defaultdict(set)
    for player, at in zip(requests.global_user_id.astype("int64"), requests.requested_at.dt.floor("min")):
        minutes[player].add(at)
    held = defaultdict(list)
    for player in sorted(p for p, m in minutes.items() if len(m) >= 10):
        for at in minutes[player]:
            held[at].append(player)
    shared = defaultdict(int)
    for players in held.values():
        for pair in itertools.combinations(players, 2):
            shared[pair] += 1
    want = {(a, b): (n, n / (len(minutes[a] | minutes[b]))) for (a, b), n in shared.items()}
    want = {pair: found for pair, found in want.items() if found[1] >= 0.5}
    rows = jobs.co_watching_accounts(spark, data).collect()
    got = {(r.player_a, r.player_b): (r.shared_minutes, r.similarity) for r in rows}
    assert len(got) == len(rows) >= 0.9 * len(want)
    assert all(want[pair] == pytest.approx(found) for pair, found in got.items())
    group = {}
    for r in rows:
        assert r.group_id <= r.player_a and group.setdefault(r.player_a, r.group_id) == group.setdefault(r.player_b, r.group_id) == r.group_id
    assert all(group[g] == g for g in group.values())


def test_similar_accounts_meet_and_others_rarely_do(spark):
    # Made-up accounts: each pair has half of its minutes in common, and all accounts have one.
    rng = np.random.default_rng(4)
    rows = []
    for pair in range(2000):
        minutes = [0, *(int(m) for m in 1 + rng.choice(80_000, 29, replace=False))]
        rows += [(2 * pair, minutes[:20] + minutes[20:25]), (2 * pair + 1, minutes[:15] + minutes[25:])]
    accounts = spark.createDataFrame(rows, "account long, minutes array<int>")
    similar = {(a, a + 1) for a in range(0, 4000, 2)}
    met = {tuple(r) for r in groups._similar_candidates(accounts, 0.5).collect()}
    assert len(similar & met) >= 0.985 * len(similar)
    assert len(met - similar) < 0.02 * 4000**2 / 2
    # Every account has a key for each band, so their number decides the work.
    assert groups.band_shape(400_000, 0.5) == (40, 3)


def test_long_chains_form_one_group(spark):
    chain = [(i, i + 1) for i in range(1, 70)] + [(100, 101), (100, 102)]
    got = {r.member: r.group_id for r in groups.connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 71)}, 100: 100, 101: 100, 102: 100}


def test_weights_recover_a_planted_effect(spark):
    # Made-up players: the keen ones watch more and play more; watching itself adds 5.
    rng = np.random.default_rng(1)
    keen = rng.normal(size=6000)
    watches = rng.random(6000) < 1 / (1 + np.exp(-keen))
    play = 10 * keen + 5 * watches + rng.normal(size=6000)
    table = spark.createDataFrame(pd.DataFrame({"keen": keen, "watches": watches, "play": play}))
    model = comparisons.fit_logistic(table, "watches", ["keen"])
    assert model["keen"] == pytest.approx(1, abs=0.1)
    odds = np.exp(model[""] + model["keen"] * keen[~watches])
    assert play[watches].mean() - play[~watches].mean() > 10
    assert play[watches].mean() - np.average(play[~watches], weights=odds) == pytest.approx(5, abs=1)
    x = np.stack([np.ones(6000), keen], axis=1)
    p = 1 / (1 + np.exp(-x @ [model[""], model["keen"]]))
    assert x.T @ (watches - p) == pytest.approx([0, model["keen"]], abs=1e-6)


def test_comparable_players_are_alike(spark, data):
    rows = {r.measure: r for r in jobs.comparable_watcher_effect(spark, data).collect()}
    assert set(rows) == set(comparisons.MEASURES)
    if data.endswith("sf0.01"):
        for r in jobs.watcher_comparability(spark, data).collect():
            assert r.comparable_mean == pytest.approx(r.watcher_mean, abs=0.1), r.feature
    means = """
        WITH w AS (SELECT DISTINCT global_user_id AS u FROM ad_views WHERE va_reward_reason IS NOT NULL AND revenue_usd IS NOT NULL),
        p AS (SELECT global_user_id AS u, avg({0}) AS v FROM player_days WHERE u IS NOT NULL GROUP BY 1 HAVING max(date) IS NOT NULL)
        SELECT avg(v) FILTER (u IN (FROM w)), avg(v) FILTER (u NOT IN (SELECT u FROM w WHERE u IS NOT NULL)) FROM p"""
    con = duck_for(data)
    for measure, r in rows.items():
        assert (r.watcher_mean, r.other_mean) == pytest.approx(con.execute(means.format(measure)).fetchone())


def test_intervals_equal_a_direct_bootstrap(spark):
    data = os.path.join(data_root(), "sf0.01")
    rows = {r.measure: r for r in jobs.watcher_difference_intervals(spark, data).collect()}
    sums = duck_for(data).sql(
        """SELECT global_user_id IN (SELECT global_user_id FROM ad_views WHERE global_user_id IS NOT NULL
                  AND va_reward_reason IS NOT NULL AND revenue_usd IS NOT NULL) AS w,
                  sum(tokens_spent)::DOUBLE AS s, count(tokens_spent) AS n
           FROM player_days WHERE global_user_id IS NOT NULL GROUP BY global_user_id"""
    ).df()
    w, s, n = (sums[c].fillna(0).to_numpy(float) for c in "wsn")
    rng, drawn = np.random.default_rng(9), []
    for _ in range(4000):
        k = np.bincount(rng.integers(len(w), size=len(w)), minlength=len(w))
        drawn.append((k * w) @ s / ((k * w) @ n) - (k * (1 - w)) @ s / ((k * (1 - w)) @ n))
    low, high = np.percentile(drawn, [2.5, 97.5])
    got = rows["tokens_spent"]
    assert got.difference == pytest.approx((w @ s) / (w @ n) - ((1 - w) @ s) / ((1 - w) @ n))
    assert (got.low, got.high) == pytest.approx((low, high), abs=0.1 * (high - low))
    again = {r.measure: r for r in comparisons.watcher_difference_intervals(
        jobs.ad_views(spark, data).repartition(3), jobs.player_days(spark, data).repartition(5)).collect()}
    assert again == rows


def test_forecasts_know_nothing_of_later_rows(spark):
    data = os.path.join(data_root(), "sf0.01")
    ads, days = jobs.ad_views(spark, data), jobs.player_days(spark, data)
    full = forecasts.player_revenue_forecast(ads, days, "2026-04-12").toPandas().set_index("player_id")
    known = "date <= '2026-04-12'"
    past = forecasts.player_revenue_forecast(ads.where(known), days.where(known), "2026-04-12").toPandas().set_index("player_id")
    assert len(full) == len(past) and (past.actual_revenue == 0).all()
    assert (full.predicted_revenue - past.predicted_revenue).abs().max() < 1e-6
    assert (full.predicted_revenue >= 0).all() and full.actual_revenue.sum() > 0


def test_trailing_reach_equals_exact_counts(spark, data):
    seen = defaultdict(set)
    for day, player in duck_for(data).sql(
        "SELECT DISTINCT date, global_user_id FROM ad_views WHERE date IS NOT NULL AND global_user_id IS NOT NULL AND va_reward_reason IS NOT NULL"
    ).fetchall():
        seen[day].add(player)
    last = lambda day, n: set().union(*(seen.get(day - dt.timedelta(days=i), set()) for i in range(n)))
    rows = streams.trailing_ad_reach(spark, data).collect()
    assert sorted(r.date for r in rows) == [d.date() for d in pd.date_range(min(seen), max(seen))]
    for r in rows:
        week, before = last(r.date, 7), last(r.date - dt.timedelta(days=7), 7)
        assert r.reach_7 == pytest.approx(len(week), rel=0.05) and r.reach_28 == pytest.approx(len(last(r.date, 28)), rel=0.05)
        assert abs(r.returning_7 - len(week & before)) <= 0.05 * len(week | before)
