"""Every analysis against an independent DuckDB statement of its result.

Runs on the sf0.01 sample and on the 'odd' sample (NULLs, repeated rows and
repeated keys).  Rows are compared as multisets; doubles to six places.
"""

from __future__ import annotations

import os

import pytest

from adpulse.operators import features, journeys, placements, players, quality, reach, segments
from adpulse.plans import jobs, streams
from adpulse.streaming import ad_limits

from .conftest import data_root, duck_for, duck_rows, spark_rows

CASES = {
    "new_player_survival": (jobs.new_player_survival, journeys.NEW_PLAYER_SURVIVAL_SQL),
    "watch_engagement_rank_correlation": (jobs.watch_engagement_rank_correlation, features.RANK_CORRELATION_SQL),
    "watch_summary_cube": (jobs.watch_summary_cube, segments.WATCH_SUMMARY_CUBE_SQL),
    "placement_transitions": (jobs.placement_transitions, journeys.PLACEMENT_TRANSITIONS_SQL),
    "first_purchase_attribution": (jobs.first_purchase_attribution, journeys.FIRST_PURCHASE_ATTRIBUTION_SQL),
    "new_player_cohorts": (jobs.new_player_cohorts, journeys.NEW_PLAYER_COHORTS_SQL),
    "first_vale_view_effect": (jobs.first_vale_view_effect, journeys.FIRST_VALE_VIEW_EFFECT_SQL),
    "revenue_by_reason": (jobs.revenue_by_reason, placements.REVENUE_BY_REASON_SQL),
    "placement_ranking": (jobs.placement_ranking, placements.PLACEMENT_RANKING_SQL),
    "label_ad_views": (jobs.label_ad_views, placements.LABELLED_AD_VIEWS_SQL),
    "position_view_counts": (jobs.position_view_counts, placements.POSITION_VIEW_COUNTS_SQL),
    "position_view_total": (jobs.position_view_total, placements.POSITION_VIEW_TOTAL_SQL),
    "daily_views_by_position": (jobs.daily_views_by_position, placements.DAILY_VIEWS_BY_TREND_LABEL_SQL),
    "position_period_totals": (jobs.position_period_totals, placements.POSITION_PERIOD_TOTALS_SQL),
    "daily_views_by_class": (jobs.daily_views_by_class, placements.DAILY_VIEWS_BY_CLASS_SQL),
    "placement_daily_revenue": (jobs.placement_daily_revenue, placements.PLACEMENT_DAILY_REVENUE_SQL),
    "daily_vale_share": (jobs.daily_vale_share, placements.DAILY_VALE_SHARE_SQL),
    "top_watchers": (jobs.top_watchers, placements.TOP_WATCHERS_SQL),
    "player_dimension": (jobs.player_dimension, players.PLAYER_DIMENSION_SQL),
    "non_payers": (jobs.non_payers, players.NON_PAYERS_SQL),
    "player_population": (jobs.player_population, players.PLAYER_POPULATION_SQL),
    "registration_countries": (jobs.registration_countries, players.REGISTRATION_COUNTRIES_SQL),
    "player_engagement": (jobs.player_engagement, players.PLAYER_ENGAGEMENT_SQL),
    "daily_engagement": (jobs.daily_engagement, players.DAILY_ENGAGEMENT_SQL),
    "season_training": (jobs.season_training, players.SEASON_TRAINING_SQL),
    "season_auctions": (jobs.season_auctions, players.SEASON_AUCTIONS_SQL),
    "daily_auction_players": (jobs.daily_auction_players, players.DAILY_AUCTION_PLAYERS_SQL),
    "daily_scout_players": (jobs.daily_scout_players, players.DAILY_SCOUT_PLAYERS_SQL),
    "ad_exposure": (jobs.ad_exposure, reach.AD_EXPOSURE_SQL),
    "non_watchers": (jobs.non_watchers, reach.NON_WATCHERS_SQL),
    "watchers": (jobs.watchers, reach.WATCHERS_SQL),
    "ad_reach": (jobs.ad_reach, reach.AD_REACH_SQL),
    "player_view_counts": (jobs.player_view_counts, reach.PLAYER_VIEW_COUNTS_SQL),
    "view_totals": (jobs.view_totals, reach.VIEW_TOTALS_SQL),
    "watchers_by_payer": (jobs.watchers_by_payer, reach.WATCHERS_BY_PAYER_SQL),
    "watcher_payer_counts": (jobs.watcher_payer_counts, reach.WATCHER_PAYER_COUNTS_SQL),
    "non_payer_views_by_country": (jobs.non_payer_views_by_country, reach.NON_PAYER_VIEWS_BY_COUNTRY_SQL),
    "non_payer_exposure": (jobs.non_payer_exposure, reach.NON_PAYER_EXPOSURE_SQL),
    "non_payer_reach": (jobs.non_payer_reach, reach.NON_PAYER_REACH_SQL),
    "player_features": (jobs.player_features, features.PLAYER_FEATURES_SQL),
    "feature_totals": (jobs.feature_totals, features.FEATURE_TOTALS_SQL),
    "view_scatter": (jobs.view_scatter, features.VIEW_SCATTER_SQL),
    "view_scatter_capped": (jobs.view_scatter_capped, features.VIEW_SCATTER_CAPPED_SQL),
    "watch_segments": (jobs.watch_segments, segments.WATCH_SEGMENTS_SQL),
    "segmented_player_days": (jobs.segmented_player_days, segments.SEGMENTED_PLAYER_DAYS_SQL),
    "player_payer_segments": (jobs.player_payer_segments, segments.PLAYER_PAYER_SEGMENTS_SQL),
    "payers_by_segment": (jobs.payers_by_segment, segments.PAYERS_BY_SEGMENT_SQL),
    "payer_reach": (jobs.payer_reach, segments.PAYER_REACH_SQL),
    "watcher_economy_comparison": (jobs.watcher_economy_comparison, segments.WATCHER_ECONOMY_SQL),
    "season_day_segment_sessions": (jobs.season_day_segment_sessions, segments.SEASON_DAY_SEGMENT_SESSIONS_SQL),
    "payer_segment_engagement": (jobs.payer_segment_engagement, segments.PAYER_SEGMENT_ENGAGEMENT_SQL),
    "country_watch_summary": (jobs.country_watch_summary, segments.COUNTRY_WATCH_SUMMARY_SQL),
    "late_ad_views": (jobs.late_ad_views, quality.LATE_AD_VIEWS_SQL),
    "repeated_ad_view_rows": (jobs.repeated_ad_view_rows, quality.REPEATED_AD_VIEW_ROWS_SQL),
    "repeated_player_days": (jobs.repeated_player_days, quality.REPEATED_PLAYER_DAYS_SQL),
    "payer_flag_changes": (jobs.payer_flag_changes, quality.PAYER_FLAG_CHANGES_SQL),
    "player_country_conflicts": (jobs.player_country_conflicts, quality.PLAYER_COUNTRY_CONFLICTS_SQL),
    "collapse_featured_reasons": (jobs.collapse_featured_reasons, placements.COLLAPSED_REASONS_SQL),
    "classify_ad_views": (jobs.classify_ad_views, placements.CLASSIFIED_AD_VIEWS_SQL),
    "position_views": (jobs.position_views, placements.POSITION_LABELLED_ROWS_SQL),
    "placement_revenue_rank": (jobs.placement_revenue_rank, placements.PLACEMENT_REVENUE_RANK_SQL),
    "placement_view_rank": (jobs.placement_view_rank, placements.PLACEMENT_VIEW_RANK_SQL),
    "segment_tokens_earned": (jobs.segment_tokens_earned, segments.SEGMENT_METRIC_SQL["mean_tokens_earned"]),
    "segment_tokens_spent": (jobs.segment_tokens_spent, segments.SEGMENT_METRIC_SQL["mean_tokens_spent"]),
    "segment_tokens_stash": (jobs.segment_tokens_stash, segments.SEGMENT_METRIC_SQL["mean_tokens_stash"]),
    "segment_tokens_bought": (jobs.segment_tokens_bought, segments.SEGMENT_METRIC_SQL["mean_tokens_bought"]),
    "segment_trainings": (jobs.segment_trainings, segments.SEGMENT_METRIC_SQL["mean_trainings"]),
    "segment_sessions": (jobs.segment_sessions, segments.SEGMENT_METRIC_SQL["mean_sessions"]),
    "segment_playtime": (jobs.segment_playtime, segments.SEGMENT_METRIC_SQL["mean_minutes"]),
    "booster_economy_comparison": (jobs.booster_economy_comparison, segments.BOOSTER_ECONOMY_SQL),
    "payer_conversion_by_segment": (jobs.payer_conversion_by_segment, segments.PAYER_CONVERSION_SQL),
    "cohort_engagement": (jobs.cohort_engagement, segments.COHORT_ENGAGEMENT_SQL),
    "daily_ad_revenue_per_player": (jobs.daily_ad_revenue_per_player, reach.DAILY_AD_REVENUE_PER_PLAYER_SQL),
    "stream_daily_position_views": (streams.stream_daily_position_views, placements.DAILY_VIEWS_BY_TREND_LABEL_SQL),
    "stream_placement_totals": (streams.stream_placement_totals, streams.PLACEMENT_RUNNING_TOTALS_SQL),
    "stream_daily_watchers": (streams.stream_daily_watchers, streams.DAILY_WATCHERS_SQL),
    "ad_limit_alerts": (streams.ad_limit_alerts, ad_limits.AD_LIMIT_ALERTS_SQL),
    "stream_daily_engagement": (streams.stream_daily_engagement, players.DAILY_ENGAGEMENT_SQL),
}

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck_by_sample():
    cons = {s: duck_for(os.path.join(data_root(), s)) for s in SAMPLES}
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck_by_sample, name, sample):
    job, sql = CASES[name]
    got_cols, got = spark_rows(job(spark, os.path.join(data_root(), sample)))
    want_cols, want = duck_rows(duck_by_sample[sample], sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
