"""Streaming jobs: any batching, restarts from the checkpoint, late rows, watermark.

The ad rows here are made up for the test.  Files land in a fresh folder one or
two at a time; the query is stopped and restarted on the same checkpoint in
between, and the final result must equal the batch analysis of all rows.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Row

from adpulse.operators import placements, players
from adpulse.schemas import AD_VIEWS_SCHEMA, PLAYER_DAYS_NAMES, PLAYER_DAYS_SCHEMA
from adpulse.sources.tables import stream_ad_views, stream_player_days
from adpulse.streaming import ad_limits, ad_log, snapshot
from adpulse.streaming.results import read_result

from .conftest import canonical

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)


def _ts(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


# Three arrival files; the third holds a row logged two days after its view.
AD_FILES = [
    [
        Row(D1, 1, _ts(D1, 1), "ATTACK-1", 0.01),
        Row(D1, 1, _ts(D1, 1), "ATTACK-1", 0.01),
        Row(D1, 2, _ts(D1, 2), "FREE_TOKENS", None),
        Row(None, 3, _ts(D1, 3), None, 0.02),
    ],
    [
        Row(D2, 1, _ts(D2, 5), "COUNTER_ATTACK-1", 0.005),
        Row(D2, None, _ts(D2, 6), "MIDFIELD-2 ", 0.004),
        Row(D2, 4, _ts(D2, 7), "DEFENCE_1", 0.003),
    ],
    [
        Row(D3, 2, _ts(D1, 23), "GOALKEEPER-1", 0.002),
        Row(D3, 5, _ts(D3, 8), "attack-2", 0.001),
        Row(D1, 1, _ts(D1, 4), "ATTACK–1", 0.03),
    ],
]


def _land(spark, folder: str, rows, schema, name: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _all_rows(spark, files, schema):
    rows = [r for f in files for r in f]
    return spark.createDataFrame(rows, schema)


def _run_in_steps(spark, start, files, schema, stream, steps):
    """Land files step by step; restart the query on the same checkpoint each time."""
    base = tempfile.mkdtemp(prefix="adpulse-stream-")
    landing, result, checkpoint = (os.path.join(base, n) for n in ("landing", "result", "cp"))
    os.makedirs(landing)
    landed = 0
    for count in steps:
        for _ in range(count):
            _land(spark, landing, files[landed], schema, f"part-{landed}")
            landed += 1
        query = start(stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1), result, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return result


def test_daily_position_views_survive_restarts(spark):
    result = _run_in_steps(spark, ad_log.daily_position_views, AD_FILES, AD_VIEWS_SCHEMA,
                           stream_ad_views, [1, 0, 2])
    want = placements.daily_views_by_position(_all_rows(spark, AD_FILES, AD_VIEWS_SCHEMA))
    assert canonical(read_result(spark, result).collect()) == canonical(want.collect())


def test_placement_totals_survive_restarts(spark):
    result = _run_in_steps(spark, ad_log.placement_totals, AD_FILES, AD_VIEWS_SCHEMA,
                           stream_ad_views, [2, 1])
    got = {r.placement: (r.rows, r.views, r.revenue_usd) for r in read_result(spark, result).collect()}
    # ATTACK-1 twice, COUNTER_ATTACK-1, "MIDFIELD-2 ", GOALKEEPER-1 and attack-2: 0.032 in total
    assert got["VALE"] == (6, 6, 0.03)
    assert got["ATTACK–1"] == (1, 1, 0.03)  # an en dash is not the marker
    assert got[None] == (1, 1, 0.02)
    assert got["FREE_TOKENS"] == (1, 0, None)


def test_daily_watchers_are_exact_distinct_counts(spark):
    base = tempfile.mkdtemp(prefix="adpulse-watchers-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    for i, f in enumerate(AD_FILES):
        _land(spark, landing, f, AD_VIEWS_SCHEMA, f"part-{i}")
        for start, name in ((ad_log.daily_watcher_counts, "w"), (ad_log.daily_watching_views, "v")):
            q = start(stream_ad_views(spark, os.path.join(landing, "*"), 1), os.path.join(base, name), os.path.join(base, f"cp_{name}"))
            q.awaitTermination()
    from adpulse.plans.streams import daily_watchers_result

    got = {r.date: (r.watchers, r.views) for r in daily_watchers_result(spark, os.path.join(base, "w"), os.path.join(base, "v")).collect()}
    # D1: player 1 (three rows, one late-arriving), player 2; D2: players 1 and 4; D3: players 2 and 5
    assert got == {D1: (2, 4), D2: (2, 2), D3: (2, 2)}


def _snapshot_row(**values):
    return Row(*[values.get(n) for n in PLAYER_DAYS_NAMES])


def test_daily_engagement_stream_matches_batch(spark):
    files = [
        [_snapshot_row(date=D1, global_user_id=1, playtime_daily=90000, session_count_daily=2),
         _snapshot_row(date=D1, global_user_id=2, playtime_daily=60000, session_count_daily=3)],
        [_snapshot_row(date=D2, global_user_id=1, playtime_daily=None, session_count_daily=None),
         _snapshot_row(date=None, global_user_id=3, playtime_daily=30000, session_count_daily=1)],
        [_snapshot_row(date=D1, global_user_id=1, playtime_daily=90000, session_count_daily=2)],
    ]
    result = _run_in_steps(spark, snapshot.daily_engagement, files, PLAYER_DAYS_SCHEMA,
                           stream_player_days, [1, 2])
    want = players.daily_engagement(_all_rows(spark, files, PLAYER_DAYS_SCHEMA))
    assert canonical(read_result(spark, result).collect()) == canonical(want.collect())


def test_watermark_drops_rows_older_than_the_watermark(spark):
    base = tempfile.mkdtemp(prefix="adpulse-hourly-")
    landing, out, cp = (os.path.join(base, n) for n in ("landing", "out", "cp"))
    os.makedirs(landing)
    first = [Row(D2, 1, _ts(D2, h), "ATTACK-1", 0.01) for h in (1, 2, 2, 9)]
    late = [Row(D2, 1, _ts(D1, 5), "ATTACK-1", 0.01), Row(D2, 1, _ts(D2, 10), "ATTACK-1", 0.01),
            Row(D2, 1, _ts(D2, 23), "ATTACK-1", 0.01)]
    for i, rows in enumerate([first, late]):
        _land(spark, landing, rows, AD_VIEWS_SCHEMA, f"part-{i}")
        q = ad_log.hourly_views_watermarked(stream_ad_views(spark, os.path.join(landing, "*"), 1), out, cp, delay="1 hour")
        q.awaitTermination()
    got = {r.hour_start: r.views for r in spark.read.parquet(out).collect()}
    assert got[_ts(D2, 1)] == 1 and got[_ts(D2, 2)] == 2 and got[_ts(D2, 9)] == 1
    assert got[_ts(D2, 10)] == 1
    assert _ts(D1, 5) not in got  # older than the watermark when it arrived: dropped
    assert _ts(D2, 23) not in got  # still open: the watermark has not passed it


def test_a_result_not_yet_published_reads_as_empty(spark):
    from pyspark.sql import types as T

    root = os.path.join(tempfile.mkdtemp(prefix="adpulse-empty-"), "result")
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("views", T.LongType())])
    assert read_result(spark, root, schema).count() == 0


def test_registered_hourly_stream_matches_batch_counts_for_closed_hours(spark):
    from pyspark.sql import functions as F

    from adpulse.plans import jobs, streams

    from .conftest import data_root

    d = os.path.join(data_root(), "sf0.01")
    got = {r.hour_start: (r.rows, r.views, r.paid_views) for r in streams.stream_hourly_views_watermarked(spark, d).collect()}
    ads = jobs.ad_views(spark, d).where(F.col("time_utc").isNotNull())
    newest = ads.agg(F.max("time_utc")).first()[0]
    hours = ads.groupBy(F.window("time_utc", "1 hour").start.alias("h")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("va_reward_reason").alias("views"), F.count("revenue_usd").alias("paid")
    )
    want = {r.h: (r.rows, r.views, r.paid) for r in hours.collect()}
    closed = {h for h in want if h + dt.timedelta(hours=1) <= newest - dt.timedelta(days=4)}
    assert set(got) <= set(want)
    assert closed <= set(got)
    assert all(got[h] == want[h] for h in got)


def test_ad_limits_survive_restarts_and_forget_closed_hours(spark):
    minute = lambda day, m: _ts(day, 9) + dt.timedelta(minutes=m)
    view = lambda logged, day, m, player=1: Row(logged, player, minute(day, m), "FREE_TOKENS", None)
    late, too_late, much_later = D1 + dt.timedelta(days=3), D1 + dt.timedelta(days=4), D1 + dt.timedelta(days=20)
    files = [
        # Ten views are allowed; the repeated one is one view, and one clock runs years ahead.
        [view(D1, D1, m) for m in range(10, 20)] + [view(D1, D1, 10), view(D1, dt.date(2031, 1, 1), 0)],
        # The rest of the same date.
        [view(D1, D1, 30), view(D1, D1, 19), view(D1, D1, 5, player=2)],
        # An earlier view that was recorded late moves the moment to minute 19.
        [view(late, D1, 1), view(late, D1, 30)],
        [view(too_late, D1, 2)],
        [view(much_later, much_later, 0)],
    ]
    for steps in ([1, 1, 1, 1, 1], [5], [2, 0, 3]):
        queries = []

        def start(stream, result, checkpoint):
            queries.append(ad_limits.ad_limit_changes(stream, result, checkpoint))
            return queries[-1]

        result = _run_in_steps(spark, start, files, AD_VIEWS_SCHEMA, stream_ad_views, steps)
        got = [tuple(row) for row in ad_limits.ad_limit_alerts(spark, result).collect()]
        assert got == [(1, _ts(D1, 9), minute(D1, 19), 12)]
        # Only the newest hour and the one ahead of its time can still get views.
        assert queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_ad_limits_hold_for_each_hour_but_keep_one_state_a_day(spark):
    at = lambda hour, second: _ts(D1, hour) + dt.timedelta(seconds=second)
    view = lambda hour, second, reason="FREE_TOKENS": Row(D1, 1, at(hour, second), reason, None)
    # Eleven views up to the last second of an hour, ten in the next, then twelve with two at one moment.
    files = [
        [view(9, 3599 - i) for i in range(11)] + [view(10, i) for i in range(10)],
        [view(12, i) for i in range(11)] + [view(12, 10, "REST_BOOSTER")],
    ]
    queries = []

    def start(stream, result, checkpoint):
        queries.append(ad_limits.ad_limit_changes(stream, result, checkpoint))
        return queries[-1]

    result = _run_in_steps(spark, start, files, AD_VIEWS_SCHEMA, stream_ad_views, [1, 1])
    got = sorted(tuple(row) for row in ad_limits.ad_limit_alerts(spark, result).collect())
    assert got == [(1, _ts(D1, 9), at(9, 3599), 11), (1, _ts(D1, 12), at(12, 10), 12)]
    assert queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"] == 1
