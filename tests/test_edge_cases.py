"""Label, rounding and dimension rules on small hand-built rows.

All player ids, reasons and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from adpulse.functions.measures import ceil_div, round_half_up_div
from adpulse.operators import placements, players, reach, segments
from adpulse.operators.joins import hot_keys, salted_join
from adpulse.operators.ranking import number_rows
from adpulse.schemas import AD_VIEWS_SCHEMA, PLAYER_DAYS_NAMES, PLAYER_DAYS_SCHEMA

from .conftest import canonical

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)

REASONS = [
    ("ATTACK-1", "VALE", "VALE", "ATTACK", "ATTACK"),
    ("ATTACK_BOOST", "ATTACK_BOOST", "NOT_VALE", "ATTACK", "NOT_VALE"),
    ("COUNTER_ATTACK-1", "VALE", "VALE", None, "COUNTER_ATTACK"),
    ("GOALKEEPER-1", "VALE", "VALE", None, "GOALKEEPER-1"),
    (" DEFENCE-1", "VALE", "VALE", None, " DEFENCE"),
    ("MIDFIELD-2 ", "VALE", "VALE", "MIDFIELD", "MIDFIELD"),
    ("attack-2", "VALE", "VALE", None, "attack-2"),
    ("ATTACK–1", "ATTACK–1", "NOT_VALE", "ATTACK", "NOT_VALE"),
    ("DEFENCE_1", "DEFENCE_1", "NOT_VALE", "DEFENCE", "NOT_VALE"),
    ("FREE_TOKENS", "FREE_TOKENS", "NOT_VALE", None, "NOT_VALE"),
    ("X-MIDFIELD-DEFENCE-1", "VALE", "VALE", None, "X-MIDFIELD"),
    (None, None, None, None, None),
]


def _ads(spark, rows):
    return spark.createDataFrame(rows, AD_VIEWS_SCHEMA)


def _snap(spark, rows):
    return spark.createDataFrame([Row(*[r.get(n) for n in PLAYER_DAYS_NAMES]) for r in rows], PLAYER_DAYS_SCHEMA)


def test_labelling_rules(spark):
    ads = _ads(spark, [Row(D1, 1, None, reason, 0.01) for reason, *_ in REASONS])
    got = {r.va_reward_reason: (r.placement, r.ad_class, r.position, r.trend_label)
           for r in placements.label_ad_views(ads).collect()}
    assert got == {reason: tuple(rest) for reason, *rest in REASONS}


def test_exact_rounding(spark):
    cases = [(150, 100, 2, 2), (149, 100, 1, 2), (-150, 100, -2, -1), (0, 7, 0, 0),
             (10**17 * 9 + 5, 10, 9 * 10**16 + 1, 9 * 10**16 + 1), (1, 0, None, None)]
    df = spark.createDataFrame([(a, b) for a, b, *_ in cases], "n long, d long")
    got = df.select(round_half_up_div(F.col("n"), F.col("d")).alias("h"),
                    ceil_div(F.col("n"), F.col("d")).alias("c")).collect()
    assert [(r.h, r.c) for r in got] == [(h, c) for *_, h, c in cases]


def test_money_is_summed_exactly_and_rounded_half_up(spark):
    ads = _ads(spark, [Row(D1, 1, None, "FREE_TOKENS", 0.005)] * 1 + [Row(D1, 1, None, "FREE_TOKENS", 1.0)]
               + [Row(D1, 2, None, "REST_BOOSTER", None)])
    got = {r.placement: (r.revenue_usd, r.views, r.revenue_rank, r.view_rank)
           for r in placements.placement_ranking(ads).collect()}
    assert got == {"FREE_TOKENS": (1.01, 2, 0, 0), "REST_BOOSTER": (None, 0, 1, 1)}


def test_dimension_flag_and_country_rules(spark):
    snap = _snap(spark, [
        dict(date=D2, global_user_id=1, is_payer_lifetime=False, registration_country_name="Brazil "),
        dict(date=D2, global_user_id=1, is_payer_lifetime=True, registration_country_name="Brazil"),
        dict(date=None, global_user_id=1, is_payer_lifetime=None, registration_country_name="Aruba"),
        dict(date=D3, global_user_id=2, is_payer_lifetime=None, registration_country_name=None),
        dict(date=None, global_user_id=2, is_payer_lifetime=None, registration_country_name="Chad"),
        dict(date=D1, global_user_id=3, is_payer_lifetime=False, registration_country_name=None),
        dict(date=D1, global_user_id=None, is_payer_lifetime=True, registration_country_name="Peru"),
    ])
    got = {r.player_id: (r.is_payer, r.country) for r in players.player_dimension(snap).collect()}
    # Ties on the date go to the smallest string ("Brazil" < "Brazil "); NULL dates count as latest.
    assert got == {1: (True, "Brazil"), 2: (None, "Chad"), 3: (False, None)}
    assert [tuple(r) for r in players.player_population(snap).collect()] == [(3, 1)]


def test_watcher_notions_disagree_on_purpose(spark):
    ads = _ads(spark, [
        Row(D1, 1, None, "ATTACK-1", None),  # a reason but no revenue: a watcher with (0, 0) views
        Row(D1, 2, None, None, 0.01),  # no reason: a non-watcher exposure
        Row(D1, 2, None, "FREE_TOKENS", 0.01),
        Row(D1, 4, None, "FREE_TOKENS", 0.02),  # only in the ad log
    ])
    snap = _snap(spark, [dict(date=D1, global_user_id=p, is_payer_lifetime=False) for p in (1, 2, 3)])
    assert canonical(reach.player_view_counts(ads).collect()) == [(1, 0, 0), (2, 0, 1), (4, 0, 1)]
    assert canonical(reach.non_watchers(ads, snap).collect()) == [(2,), (3,)]
    assert [tuple(r) for r in reach.ad_reach(ads, snap).collect()] == [(3, 2)]
    seg = {r.player_id: r.segment for r in segments.watch_segments(ads, snap).collect()}
    assert seg == {1: "NONE", 2: "ADS", 3: "NONE", 4: "ADS"}
    pairs = canonical(reach.non_payer_exposure(ads, snap).collect())
    assert pairs == [(1, "ADS"), (2, "ADS"), (2, "NONE"), (3, "NONE")]


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"),
        F.col("id").alias("v"),
    ).union(spark.createDataFrame([(None, -1)], "k long, v long"))
    small = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    assert hot_keys(big, "k", 0.05) == [7]
    for how in ("left", "inner"):
        salted = salted_join(big, small, "k", how, min_share=0.05, salts=13)
        plain = big.join(small, "k", how)
        assert canonical(salted.collect()) == canonical(plain.collect())


def test_number_rows_is_a_dense_total_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 37 % 101).alias("a"), F.col("id"))
    got = number_rows(df, [F.col("a").desc(), F.col("id").asc()], "n").collect()
    ordered = sorted(got, key=lambda r: (-r.a, r.id))
    assert [r.n for r in ordered] == list(range(5000))


def test_top_watchers_rank_and_ties(spark):
    ads = _ads(spark, [Row(D1, p, None, "FREE_TOKENS", 0.01) for p in (5, 3, 3, 9, 9)]
               + [Row(D1, 8, None, "FREE_TOKENS", None), Row(D1, 6, None, None, 0.01)])
    got = [tuple(r) for r in placements.top_watchers(ads, n=3).collect()]
    assert sorted(got) == [(1, 3, 0, 2, 2), (2, 9, 0, 2, 2), (3, 5, 0, 1, 1)]


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # A third of the rows belong to key 7.
        big = spark.range(0, 30000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
        )
        small = spark.range(0, 30000).select(F.col("id").alias("k"), F.lit(1).alias("w"))
        joined = salted_join(big, small, "k", "left", min_share=0.05, salts=16)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 30000
        assert max(sizes) < 10000  # the 10,000 hot rows did not land in one task
        plain = big.join(small, "k", "left")
        plain_sizes = [r["count"] for r in plain.groupBy(F.spark_partition_id()).count().collect()]
        assert max(plain_sizes) > 10000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_a_key_of_half_a_percent_is_spread_over_many_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "400",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        big = spark.range(0, 100_000).select(
            F.when(F.col("id") % 200 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
        )
        small = spark.range(0, 100_000).select(F.col("id").alias("k"), F.lit(1).alias("w"))
        rows = salted_join(big, small, "k").where("k = 7").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in rows) == 501 and len(rows) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_snapshot_rows_without_a_player_are_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        snap = _snap(spark, [dict(date=D1, playtime_daily=i) for i in range(400)] + [dict(date=D1, global_user_id=1)])
        ads = _ads(spark, [Row(D1, 1, None, "FREE_TOKENS", 0.01)])
        got = segments.segmented_player_days(ads, snap)
        assert got.groupBy("segment").count().orderBy("segment").collect() == [(None, 400), ("ADS", 1)]
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 200
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_every_amount_counts(spark):
    def total(*amounts):
        ads = _ads(spark, [Row(D1, 1, None, "FREE_TOKENS", amount) for amount in amounts])
        return placements.revenue_by_reason(ads).first()[1], placements.placement_ranking(ads).first().revenue_usd

    assert total(1e18, 0.25) == (1e18, 1e18)
    assert total(1e30, None, 1e30) == (2e30, 2e30)
    assert total(float("inf"), 0.25) == (float("inf"), float("inf"))
    assert all(math.isnan(x) for x in total(float("nan"), 0.25))
    assert total(0.125, 0.25) == (0.375, 0.38)


def test_ranks_are_dense_over_many_rows(spark):
    rows = spark.range(300_000).selectExpr("id", "id % 1000 as a", "repeat('x', 20) as wide")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        once = number_rows(rows, [F.col("a").desc(), F.col("id").asc()], "n")
        twice = number_rows(once, [F.col("a").asc(), F.col("id").desc()], "m")
        got = twice.agg(
            F.count("*"), F.count_distinct("n"), F.max("n"), F.count_distinct("m"), F.max("m"), F.min("m")
        ).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (300_000, 300_000, 299_999, 300_000, 299_999, 0)
