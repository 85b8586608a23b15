"""Physical plans: pruned scans, pushed filters, no joins where one aggregate does, no Python."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from adpulse.plans import jobs

from .conftest import data_root

BATCH_JOBS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__ and name not in ("ad_views", "player_days")
)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sample():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_any_plan(spark, sample, name):
    plan = plan_of(getattr(jobs, name)(spark, sample))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["player_engagement", "player_view_counts", "daily_engagement", "top_watchers"])
def test_one_aggregate_no_join(spark, sample, name):
    assert "Join" not in plan_of(getattr(jobs, name)(spark, sample))


def test_scans_read_only_the_columns_they_need(spark, sample):
    plan = plan_of(jobs.revenue_by_reason(spark, sample))
    assert "ReadSchema: struct<va_reward_reason:string,revenue_usd:double>" in plan
    plan = plan_of(jobs.daily_auction_players(spark, sample))
    assert "ReadSchema: struct<date:date,in_squad_auction_player_count:bigint>" in plan


def test_filters_reach_the_scan(spark, sample):
    plan = plan_of(jobs.watchers(spark, sample))
    assert "PushedFilters: [IsNotNull(global_user_id)]" in plan
    plan = plan_of(jobs.payer_flag_changes(spark, sample))
    assert "IsNotNull(is_payer_lifetime)" in plan


def test_per_player_join_reuses_the_aggregate_partitioning(spark, sample):
    tree = plan_of(jobs.player_features(spark, sample)).split("\n\n")[0]
    # Each per-player aggregate shuffles by player once; the full outer join
    # between them is planned on that partitioning and adds no exchange.
    assert "SortMergeJoin FullOuter" in tree
    assert tree.count("Exchange (") == 2


def test_watcher_filters_reach_the_scan(spark, sample):
    plan = plan_of(jobs.segmented_player_days(spark, sample))
    assert "IsNotNull(va_reward_reason)" in plan and "IsNotNull(revenue_usd)" in plan


def test_repeated_days_are_found_with_one_shuffle(spark, sample):
    assert plan_of(jobs.repeated_player_days(spark, sample)).count(") Exchange") == 1


def test_transitions_shuffle_the_ad_log_once(spark, sample):
    # The other two exchanges move the counts of placement pairs.
    assert plan_of(jobs.placement_transitions(spark, sample)).count(") Exchange") == 3
