"""Correlation and approximate figures against brute-force computations."""

from __future__ import annotations

import math
import os
from itertools import product

import numpy as np
import pytest

from adpulse.operators import approx, features, segments
from adpulse.plans import jobs

from .conftest import data_root


def _series_p_value(r: float, n: int) -> float:
    """Two-sided p of the t test from the finite series for Student's t (integer degrees of freedom)."""
    v = n - 2
    x = 1.0 - r * r
    a = abs(r)
    if v % 2 == 0:
        total = sum(
            math.exp(math.lgamma(k + 0.5) - math.lgamma(0.5) - math.lgamma(k + 1)) * x**k
            for k in range(v // 2)
        )
        return 1.0 - a * total
    total = sum(
        math.exp(math.lgamma(k + 1) + math.lgamma(1.5) - math.lgamma(k + 1.5)) * x**k
        for k in range((v - 1) // 2)
    )
    return 1.0 - (2 / math.pi) * (math.asin(a) + a * math.sqrt(x) * total)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_correlation_matches_numpy(spark, sample):
    d = os.path.join(data_root(), sample)
    feats = jobs.player_features(spark, d).toPandas()
    cols = list(features.CORRELATED_FEATURES)
    m = feats[cols].astype(float).to_numpy()
    n = len(m)
    got = {(r.var_x, r.var_y): r for r in jobs.watch_engagement_correlation(spark, d).collect()}
    assert len(got) == 36
    for (i, a), (j, b) in product(enumerate(cols), repeat=2):
        row = got[(a, b)]
        assert row.n == n
        if i == j:
            assert row.r == 1.0 and row.p_value is None
            continue
        if m[:, i].std() == 0 or m[:, j].std() == 0:
            assert row.r is None and row.p_value is None
            continue
        want = float(np.corrcoef(m[:, i], m[:, j])[0, 1])
        assert row.r == pytest.approx(want, abs=1e-9)
        if n < 3:
            assert row.p_value is None
        elif n < 4000:
            assert row.p_value == pytest.approx(_series_p_value(want, n), abs=1e-6)


def test_p_value_of_a_known_case(spark):
    from pyspark.sql import functions as F

    from adpulse.functions.stats import pearson_p_value

    # r = 0.5 with n = 10: t = 1.633 on 8 degrees of freedom, two-sided p = 0.1411
    row = spark.range(1).select(pearson_p_value(F.lit(0.5), F.lit(10)).alias("p")).first()
    assert row.p == pytest.approx(_series_p_value(0.5, 10), abs=1e-12)
    assert row.p == pytest.approx(0.14111, abs=1e-4)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_approximate_daily_watchers(spark, sample):
    d = os.path.join(data_root(), sample)
    ads = jobs.ad_views(spark, d).where("global_user_id IS NOT NULL AND va_reward_reason IS NOT NULL")
    pairs = ads.selectExpr("date", "global_user_id").distinct()
    exact = {r["date"]: r["count"] for r in pairs.groupBy("date").count().collect()}
    est = {r.date: r.est_watchers for r in approx.approx_daily_watchers(jobs.ad_views(spark, d)).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approximate_country_reach(spark, sample):
    d = os.path.join(data_root(), sample)
    ads, snap = jobs.ad_views(spark, d), jobs.player_days(spark, d)
    from adpulse.operators import players, reach

    dim = players.player_dimension(snap)
    watching = reach.watchers(ads)
    exact = {
        r.country: r.n
        for r in dim.join(watching.selectExpr("player_id", "true AS w"), "player_id", "left")
        .groupBy("country").agg({"w": "count"}).withColumnRenamed("count(w)", "n").collect()
    }
    est = {r.country: r.est_watchers for r in approx.approx_country_reach(ads, snap).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approximate_median_rank_is_within_one_percent(spark, sample):
    d = os.path.join(data_root(), sample)
    ads, snap = jobs.ad_views(spark, d), jobs.player_days(spark, d)
    days = segments.segmented_player_days(ads, snap).where("playtime_daily IS NOT NULL")
    values = {}
    for r in days.selectExpr("date", "segment", "playtime_daily / 60000 AS m").collect():
        values.setdefault((r.date, r.segment), []).append(r.m)
    got = approx.approx_minutes_median_by_segment(ads, snap).collect()
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[(r.date, r.segment)])
        n = len(v)
        assert r.n_rows == n
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median_minutes]
        assert ranks, "the estimate must be a value of the group"
        assert min(abs(k - n / 2) for k in ranks) <= max(1, 0.01 * n)
