"""Properties: rules against plain-Python statements of them, and results that
do not depend on how the input is partitioned.  Reasons are generated text."""

from __future__ import annotations

import os
from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.measures import ceil_div, round_half_up_div
from adpulse.operators import placements, reach, segments
from adpulse.plans import jobs

from .conftest import canonical, data_root

PIECES = ["ATTACK", "DEFENCE", "MIDFIELD", "-", "–", " ", "_", "1", "X", "attack", "COUNTER_", "\n"]
reasons = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=6).map("".join))


def py_labels(r):
    if r is None:
        return (None, None, None, None)
    placement = "VALE" if "-" in r else r
    ad_class = "VALE" if "-" in r else "NOT_VALE"
    position = next((w for w in L.POSITIONS if r.startswith(w)), None)
    if "-" not in r:
        trend = "NOT_VALE"
    else:
        hits = [(r.find(w), w) for w in L.POSITIONS if w in r]
        trend = r[: min(hits)[0] + len(min(hits)[1])] if hits else r
    return (placement, ad_class, position, trend)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reasons, min_size=1, max_size=30))
def test_labels_match_a_plain_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "va_reward_reason string")
    got = df.select(
        L.REASON, L.placement(), L.ad_class(), L.position(), L.trend_label()
    ).collect()
    for row in got:
        assert tuple(row)[1:] == py_labels(row[0]), row[0]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(
            st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**6)),
            st.integers(-(10**6), 10**6).map(lambda k: (2 * k + 1, 2)),  # exact halves
        ),
        min_size=1,
        max_size=30,
    )
)
def test_exact_rounding_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_half_up_div(F.col("n"), F.col("d")).alias("h"),
                    ceil_div(F.col("n"), F.col("d")).alias("c")).collect()
    for r in got:
        # Quotients are at least 1 / (2d) away from a non-exact half, far above
        # the 28-digit precision of the division.
        q = Decimal(r.n) / Decimal(r.d)
        assert r.h == int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP))  # ties away from zero
        assert r.c == int(q.to_integral_value(rounding=ROUND_CEILING))


def test_results_do_not_depend_on_partitioning(spark):
    d = os.path.join(data_root(), "odd")
    ads, days = jobs.ad_views(spark, d), jobs.player_days(spark, d)
    shuffled_ads = ads.repartition(13, F.rand(7))
    shuffled_days = days.repartition(5, "season_day")
    for make in (
        lambda a, p: placements.placement_ranking(a),
        lambda a, p: placements.revenue_by_reason(a),
        lambda a, p: reach.ad_exposure(a, p),
        lambda a, p: segments.payer_segment_engagement(a, p),
        lambda a, p: segments.watcher_economy_comparison(a, p),
    ):
        assert canonical(make(ads, days).collect()) == canonical(make(shuffled_ads, shuffled_days).collect())


def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark):
    d = os.path.join(data_root(), "odd")
    names = ("late_ad_views", "placement_daily_revenue", "daily_engagement", "ad_log_load_audit")
    settings = {"spark.sql.session.timeZone": "Asia/Kolkata", "spark.sql.ansi.enabled": "false"}
    base = {n: canonical(getattr(jobs, n)(spark, d).collect()) for n in names}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for n in names:
            assert canonical(getattr(jobs, n)(spark, d).collect()) == base[n], n
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
