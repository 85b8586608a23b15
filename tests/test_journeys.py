"""Player journeys on small rows with results worked out by hand.

All player ids, reasons and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from adpulse.operators import journeys
from adpulse.schemas import AD_VIEWS_SCHEMA, PLAYER_DAYS_NAMES, PLAYER_DAYS_SCHEMA

from .conftest import canonical

START = dt.date(2026, 3, 1)


def _day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def _at(n: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 1, hour, minute, second, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def _ads(spark, rows):
    return spark.createDataFrame([Row(t and t.date(), p, t, reason, usd) for p, t, reason, usd in rows], AD_VIEWS_SCHEMA)


def _snap(spark, rows):
    return spark.createDataFrame([Row(*[r.get(n) for n in PLAYER_DAYS_NAMES]) for r in rows], PLAYER_DAYS_SCHEMA)


def test_sittings_cross_blocks_and_end_after_thirty_minutes(spark):
    ads = _ads(spark, [
        (1, _at(0, 5, 59, 59), "A", 0.1),
        (1, _at(0, 6, 29, 59), "B", None),  # exactly 30 minutes later, in the next block of hours
        (1, _at(0, 6, 29, 59), "B", None),  # a repeated row counts once
        (1, _at(0, 7, 0, 0), "A", 0.1),  # a second too late
        (1, _at(0, 7, 0, 0), "X-1", 0.1),  # at the same moment, after A by name
        (2, _at(0, 7, 1, 0), "A", 0.1),
        (None, _at(0), "A", 0.1), (3, None, "A", 0.1), (3, _at(0), None, 0.1),
    ])
    assert canonical(journeys.placement_transitions(ads).collect()) == canonical([
        ("A", "B", 1, 1 / 3), ("A", "VALE", 1, 1 / 3), ("A", None, 1, 1 / 3), ("B", None, 1, 1.0), ("VALE", None, 1, 1.0),
    ])


def test_repeated_rows_are_one_view_of_a_sitting(spark):
    ads = _ads(spark, [
        *[(1, _at(0, 5, 50), reason, usd) for reason in ("X-1", "X-2", "Z") for usd in (0.1, 0.2, None)],  # two featured views, then Z
        *[(1, _at(0, 6, 10), "A", 0.1)] * 3,  # in two blocks of hours
        *[(None, _at(0), "A", 0.1)] * 2,
    ])
    assert canonical(journeys.placement_transitions(ads).collect()) == canonical([
        ("VALE", "VALE", 1, 0.5), ("VALE", "Z", 1, 0.5), ("Z", "A", 1, 1.0), ("A", None, 1, 1.0),
    ])


def test_first_purchases_go_to_the_last_placement_before_them(spark):
    paid = lambda p, day, usd, first: dict(
        global_user_id=p, date=_day(day), net_revenue_usd_iap_daily=usd, first_transaction_date_iap=first and _day(first)
    )
    snap = _snap(spark, [
        dict(global_user_id=9, date=_day(0), first_transaction_date_iap=_day(0)),  # too early to know the ads before
        paid(1, 5, 2.0, 5), paid(1, 5, 2.0, 5), paid(1, 6, 50.0, 5), paid(2, 5, None, 5), paid(3, 4, 1.5, 4), paid(4, 4, 1.0, None),
    ])
    ads = _ads(spark, [
        (1, _at(1), "OLD", 0.1),
        (1, _at(3, 10), "X-1", None), (1, _at(3, 10), "B", None),  # the same moment: B comes first
        (1, _at(5), "SAME_DAY", 0.1),
        (2, _at(4, 23, 59, 59), "B", 0.1),
    ])
    assert canonical(journeys.first_purchase_attribution(ads, snap).collect()) == canonical([
        ("B", 2, 4.0, 1.5), (None, 1, 1.5, None),
    ])


def test_new_players_come_back_and_pay(spark):
    play = lambda p, day, registered, usd=None: dict(
        global_user_id=p, date=_day(day), registration_date=_day(registered), net_revenue_usd_iap_daily=usd
    )
    snap = _snap(spark, [
        play(1, 0, 0, 1.0), play(1, 1, 0, 1.0), play(1, 28, 0, 1.0), play(1, 29, 0, 1.0),
        play(2, 7, 0), play(2, 7, 0), play(3, 5, -1), play(4, 28, 28),
    ])
    ads = _ads(spark, [(1, _at(0, 23, 59), "A", 0.5), (1, _at(28), None, 0.25), (1, _at(29), "A", 9.0), (2, _at(1), "A", 0.5)])
    assert canonical(journeys.new_player_cohorts(ads, snap).collect()) == canonical([
        (_day(0), True, 1, 1, 0, 1, 0.75, 3.0),
        (_day(0), False, 1, 0, 1, 0, 0.5, 0.0),
        (_day(28), False, 1, 0, None, None, None, None),
    ])


def test_play_around_the_first_featured_view(spark):
    play = lambda p, day, minutes, sessions=None: dict(
        global_user_id=p, date=_day(day), playtime_daily=minutes and minutes * 60000, session_count_daily=sessions
    )
    snap = _snap(spark, [
        play(1, 0, 10, 1), play(1, 1, 20, 2), play(1, 1, 40), play(2, 2, 30),  # watchers, who start on days 1 and 2
        play(3, 1, 4, 3), play(4, 1, 8), play(3, 2, None),
    ])
    ads = _ads(spark, [(1, _at(1), "X-1", 0.1), (1, _at(2), "X-1", 0.1), (2, _at(2), "X-1", 0.1), (3, _at(0), "X-1", None), (4, _at(0), "A", 0.1)])
    assert canonical(journeys.first_vale_view_effect(ads, snap).collect()) == canonical([
        (-1, 1, 1, 10.0, None, 1.0, None, None, None),
        (0, 2, 3, 30.0, 6.0, 2.0, 3.0, None, None),
    ])


def test_churn_scores_use_nothing_after_the_cutoff(spark):
    # Players below 50 play every day, the others stopped ever earlier.
    snap = _snap(spark, [
        dict(global_user_id=p, date=_day(d)) for p in range(100) for d in range(60) if p < 50 or d < p - 40
    ])
    ads = _ads(spark, [(1, _at(45), "A", 0.1)])
    cutoff = _day(49).isoformat()
    scores = {r.player_id: r for r in journeys.player_churn_scores(ads, snap, cutoff).collect()}
    assert set(scores) == {p for p in range(100) if p < 50 or p - 41 >= 22}
    assert all(r.churned == (p >= 50 and p - 41 <= 49) for p, r in scores.items())
    assert all(0 <= r.churn_score <= 1 for r in scores.values())
    assert scores[70].churn_score > scores[2].churn_score
    known = journeys.player_churn_scores(ads, snap.where(f"date <= '{cutoff}'"), cutoff).collect()
    assert {r.player_id: r.churn_score for r in known} == pytest.approx({p: r.churn_score for p, r in scores.items()})


def test_empty_tables_give_empty_reports(spark):
    ads, snap = _ads(spark, []), _snap(spark, [])
    assert journeys.placement_transitions(ads).count() == 0
    for report in (journeys.first_purchase_attribution, journeys.new_player_cohorts, journeys.first_vale_view_effect):
        assert report(ads, snap).count() == 0
    assert journeys.player_churn_scores(ads, snap, "2026-03-30").count() == 0
