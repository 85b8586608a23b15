"""Incremental jobs: stored tables that survive stops, re-runs and any batch order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adpulse.operators import reach
from adpulse.plans import incremental, jobs, streams

from .conftest import canonical, data_root, duck_for, duck_rows, spark_rows
from .test_plans import plan_of


def _root(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="adpulse-inc-"), name)


def _sample() -> str:
    return os.path.join(data_root(), "sf0.001")


def _named(keys, delivery: str = "log") -> set[str]:
    return {f"{delivery}/{k}" for k in keys}


def test_player_merge_resumes_and_ignores_repeats_and_order(spark):
    snap = jobs.player_days(spark, _sample())
    keys = incremental.date_batches(snap)
    root = _root("players")
    incremental.merge_player_dimension(spark, snap, root, "log", batches=keys, stop_after=5)
    store = incremental.player_store(spark, root)
    assert len(store.applied()) == 5
    resumed = incremental.merge_player_dimension(spark, snap, root, "log", batches=keys)
    assert store.applied() == _named(keys)

    reverse = incremental.merge_player_dimension(spark, snap, _root("reverse"), "log", batches=keys[::-1])
    assert canonical(resumed.collect()) == canonical(reverse.collect())

    # Merging a batch again changes nothing.
    twice = incremental.merge_player_batch(store.read(), incremental.batch_rows(snap, keys[3]))
    assert canonical(incremental.player_table(twice).collect()) == canonical(resumed.collect())

    con = duck_for(_sample())
    cols, want = duck_rows(con, streams.MERGED_PLAYER_TABLE_SQL)
    assert spark_rows(resumed) == (cols, want)


def test_view_upsert_counts_each_batch_once_across_restarts(spark):
    ads = jobs.ad_views(spark, _sample())
    keys = incremental.date_batches(ads)
    root = _root("views")
    incremental.upsert_view_counts(spark, ads, root, "log", batches=keys, stop_after=3)
    store = incremental.view_store(spark, root)
    head = store.head()

    # A stop after the next delta was written but before it was logged: the
    # orphan delta is never read, and its batch is applied again.
    pending = keys[3]
    orphan = incremental.add_view_batch(store.read(head), incremental.batch_rows(ads, pending))
    orphan.write.parquet(f"{root}/delta/orphan")
    assert store.applied() == _named(keys[:3])

    final = incremental.upsert_view_counts(spark, ads, root, "log", batches=keys)
    assert store.applied() == _named(keys)
    assert canonical(final.collect()) == canonical(reach.player_view_counts(ads).collect())

    # Running again applies nothing new.
    again = incremental.upsert_view_counts(spark, ads, root, "log", batches=keys)
    assert store.head().version == len(keys)
    assert store.head().base is not None  # the deltas were compacted along the way
    assert canonical(again.collect()) == canonical(final.collect())


def test_registered_merge_jobs_match_sql_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    con = duck_for(odd)
    assert spark_rows(streams.player_dimension_merge(spark, odd)) == duck_rows(
        con, streams.MERGED_PLAYER_TABLE_SQL
    )
    assert spark_rows(streams.player_view_counts_upsert(spark, odd)) == duck_rows(
        con, reach.PLAYER_VIEW_COUNTS_SQL
    )


def test_unnamed_batches_are_found_by_the_delta_job_and_resume(spark):
    ads = jobs.ad_views(spark, _sample())
    root = _root("views-default")
    incremental.upsert_view_counts(spark, ads, root, "log", stop_after=4)
    store = incremental.view_store(spark, root)
    keys = incremental.date_batches(ads)
    assert store.applied() == _named(keys[:4])  # the earliest dates first
    final = incremental.upsert_view_counts(spark, ads, root, "log")
    assert store.applied() == _named(keys)
    assert canonical(final.collect()) == canonical(reach.player_view_counts(ads).collect())


def test_late_rows_of_an_old_date_are_added(spark):
    odd = os.path.join(data_root(), "odd")
    ads, snap = jobs.ad_views(spark, odd), jobs.player_days(spark, odd)
    # Each part has rows of every date and rows without a date.
    part = F.pmod(F.xxhash64("time_utc", "revenue_usd"), F.lit(3))
    day_part = F.pmod(F.xxhash64("playtime_daily", "tokens_stash"), F.lit(3))
    views, people = _root("late-views"), _root("late-players")
    for i in (0, 1, 1, 2, 0):  # two deliveries are run again
        counts = incremental.upsert_view_counts(spark, ads.where(part == i), views, f"part-{i}")
        table = incremental.merge_player_dimension(spark, snap.where(day_part == i), people, f"part-{i}")
    assert canonical(counts.collect()) == canonical(reach.player_view_counts(ads).collect())
    whole = incremental.merge_player_dimension(spark, snap, _root("whole"), "all")
    assert canonical(table.collect()) == canonical(whole.collect())


def test_a_resumed_run_reads_only_the_missing_dates(spark):
    ads = jobs.ad_views(spark, _sample())
    rest = incremental._without(ads, {"2026-03-02", "2026-03-03", "null"})
    scan = next(line for line in plan_of(rest).splitlines() if "PushedFilters" in line)
    assert "IsNotNull(date)" in scan and "In(date" in scan
    assert rest.where("date is null or date < '2026-03-04'").count() == 0
    assert rest.count() == ads.where("date >= '2026-03-04'").count()


def test_each_date_has_few_files(spark):
    root = _root("files")
    incremental.upsert_view_counts(spark, jobs.ad_views(spark, _sample()).repartition(16), root, "log")
    files = [len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(f"{root}/delta")]
    assert max(files) == 1
