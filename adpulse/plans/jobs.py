"""Batch jobs over a data folder, one per analysis.

Each job takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas and returns the analysis as a lazy DataFrame; nothing runs
until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import (
    approx,
    comparisons,
    features,
    forecasts,
    groups,
    journeys,
    loads,
    placements,
    players,
    quality,
    reach,
    segments,
    shifts,
)
from adpulse.sources.tables import (
    read_ad_requests,
    read_ad_view_lines,
    read_ad_views,
    read_player_day_lines,
    read_player_days,
    table_path,
)


def ad_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad log of a data folder."""
    return read_ad_views(spark, table_path(data_dir, "ad_views"))


def player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily snapshot of a data folder."""
    return read_player_days(spark, table_path(data_dir, "player_days"))


def revenue_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.revenue_by_reason` on the ad log."""
    return placements.revenue_by_reason(ad_views(spark, data_dir))


def placement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.placement_ranking` on the ad log."""
    return placements.placement_ranking(ad_views(spark, data_dir))


def label_ad_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.label_ad_views` on the ad log."""
    return placements.label_ad_views(ad_views(spark, data_dir))


def position_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.position_view_counts` on the ad log."""
    return placements.position_view_counts(ad_views(spark, data_dir))


def position_view_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.position_view_total` on the ad log."""
    return placements.position_view_total(ad_views(spark, data_dir))


def daily_views_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.daily_views_by_position` on the ad log."""
    return placements.daily_views_by_position(ad_views(spark, data_dir))


def position_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.position_period_totals` on the ad log."""
    return placements.position_period_totals(ad_views(spark, data_dir))


def daily_views_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.daily_views_by_class` on the ad log."""
    return placements.daily_views_by_class(ad_views(spark, data_dir))


def placement_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.placement_daily_revenue` on the ad log."""
    return placements.placement_daily_revenue(ad_views(spark, data_dir))


def daily_vale_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.daily_vale_share` on the ad log."""
    return placements.daily_vale_share(ad_views(spark, data_dir))


def top_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.top_watchers` on the ad log."""
    return placements.top_watchers(ad_views(spark, data_dir))


def watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.watchers` on the ad log."""
    return reach.watchers(ad_views(spark, data_dir))


def player_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.player_view_counts` on the ad log."""
    return reach.player_view_counts(ad_views(spark, data_dir))


def view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.view_totals` on the ad log."""
    return reach.view_totals(ad_views(spark, data_dir))


def late_ad_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.quality.late_ad_views` on the ad log."""
    return quality.late_ad_views(ad_views(spark, data_dir))


def repeated_ad_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.quality.repeated_ad_view_rows` on the ad log."""
    return quality.repeated_ad_view_rows(ad_views(spark, data_dir))


def approx_daily_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.approx.approx_daily_watchers` on the ad log."""
    return approx.approx_daily_watchers(ad_views(spark, data_dir))


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.player_dimension` on the daily snapshot."""
    return players.player_dimension(player_days(spark, data_dir))


def non_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.non_payers` on the daily snapshot."""
    return players.non_payers(player_days(spark, data_dir))


def player_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.player_population` on the daily snapshot."""
    return players.player_population(player_days(spark, data_dir))


def registration_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.registration_countries` on the daily snapshot."""
    return players.registration_countries(player_days(spark, data_dir))


def player_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.player_engagement` on the daily snapshot."""
    return players.player_engagement(player_days(spark, data_dir))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.daily_engagement` on the daily snapshot."""
    return players.daily_engagement(player_days(spark, data_dir))


def season_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.season_training` on the daily snapshot."""
    return players.season_training(player_days(spark, data_dir))


def season_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.season_auctions` on the daily snapshot."""
    return players.season_auctions(player_days(spark, data_dir))


def daily_auction_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.daily_auction_players` on the daily snapshot."""
    return players.daily_auction_players(player_days(spark, data_dir))


def daily_scout_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.players.daily_scout_players` on the daily snapshot."""
    return players.daily_scout_players(player_days(spark, data_dir))


def repeated_player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.quality.repeated_player_days` on the daily snapshot."""
    return quality.repeated_player_days(player_days(spark, data_dir))


def payer_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.quality.payer_flag_changes` on the daily snapshot."""
    return quality.payer_flag_changes(player_days(spark, data_dir))


def player_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.quality.player_country_conflicts` on the daily snapshot."""
    return quality.player_country_conflicts(player_days(spark, data_dir))


def ad_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.ad_exposure` on the ad log and the daily snapshot."""
    return reach.ad_exposure(ad_views(spark, data_dir), player_days(spark, data_dir))


def non_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.non_watchers` on the ad log and the daily snapshot."""
    return reach.non_watchers(ad_views(spark, data_dir), player_days(spark, data_dir))


def ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.ad_reach` on the ad log and the daily snapshot."""
    return reach.ad_reach(ad_views(spark, data_dir), player_days(spark, data_dir))


def watchers_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.watchers_by_payer` on the ad log and the daily snapshot."""
    return reach.watchers_by_payer(ad_views(spark, data_dir), player_days(spark, data_dir))


def watcher_payer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.watcher_payer_counts` on the ad log and the daily snapshot."""
    return reach.watcher_payer_counts(ad_views(spark, data_dir), player_days(spark, data_dir))


def non_payer_views_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.non_payer_views_by_country` on the ad log and the daily snapshot."""
    return reach.non_payer_views_by_country(ad_views(spark, data_dir), player_days(spark, data_dir))


def non_payer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.non_payer_exposure` on the ad log and the daily snapshot."""
    return reach.non_payer_exposure(ad_views(spark, data_dir), player_days(spark, data_dir))


def non_payer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.non_payer_reach` on the ad log and the daily snapshot."""
    return reach.non_payer_reach(ad_views(spark, data_dir), player_days(spark, data_dir))


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.features.player_features` on the ad log and the daily snapshot."""
    return features.player_features(ad_views(spark, data_dir), player_days(spark, data_dir))


def feature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.features.feature_totals` on the ad log and the daily snapshot."""
    return features.feature_totals(ad_views(spark, data_dir), player_days(spark, data_dir))


def view_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.features.view_scatter` on the ad log and the daily snapshot."""
    return features.view_scatter(ad_views(spark, data_dir), player_days(spark, data_dir))


def view_scatter_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.features.view_scatter_capped` on the ad log and the daily snapshot."""
    return features.view_scatter_capped(ad_views(spark, data_dir), player_days(spark, data_dir))


def watch_engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.features.watch_engagement_correlation` on the ad log and the daily snapshot."""
    return features.watch_engagement_correlation(ad_views(spark, data_dir), player_days(spark, data_dir))


def watch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.watch_segments` on the ad log and the daily snapshot."""
    return segments.watch_segments(ad_views(spark, data_dir), player_days(spark, data_dir))


def segmented_player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segmented_player_days` on the ad log and the daily snapshot."""
    return segments.segmented_player_days(ad_views(spark, data_dir), player_days(spark, data_dir))


def player_payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.player_payer_segments` on the ad log and the daily snapshot."""
    return segments.player_payer_segments(ad_views(spark, data_dir), player_days(spark, data_dir))


def payers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.payers_by_segment` on the ad log and the daily snapshot."""
    return segments.payers_by_segment(ad_views(spark, data_dir), player_days(spark, data_dir))


def payer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.payer_reach` on the ad log and the daily snapshot."""
    return segments.payer_reach(ad_views(spark, data_dir), player_days(spark, data_dir))


def watcher_economy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.watcher_economy_comparison` on the ad log and the daily snapshot."""
    return segments.watcher_economy_comparison(ad_views(spark, data_dir), player_days(spark, data_dir))


def season_day_segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.season_day_segment_sessions` on the ad log and the daily snapshot."""
    return segments.season_day_segment_sessions(ad_views(spark, data_dir), player_days(spark, data_dir))


def payer_segment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.payer_segment_engagement` on the ad log and the daily snapshot."""
    return segments.payer_segment_engagement(ad_views(spark, data_dir), player_days(spark, data_dir))


def country_watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.country_watch_summary` on the ad log and the daily snapshot."""
    return segments.country_watch_summary(ad_views(spark, data_dir), player_days(spark, data_dir))


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.approx.approx_country_reach` on the ad log and the daily snapshot."""
    return approx.approx_country_reach(ad_views(spark, data_dir), player_days(spark, data_dir))


def approx_minutes_median_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.approx.approx_minutes_median_by_segment` on the ad log and the daily snapshot."""
    return approx.approx_minutes_median_by_segment(ad_views(spark, data_dir), player_days(spark, data_dir))


def ad_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.loads.ad_log_load` on the raw export lines."""
    return loads.ad_log_load(read_ad_view_lines(spark, table_path(data_dir, "ad_view_lines")))


def ad_log_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.loads.ad_log_load_audit` on the raw export lines."""
    return loads.ad_log_load_audit(read_ad_view_lines(spark, table_path(data_dir, "ad_view_lines")))


def player_days_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.loads.player_days_load` on the raw export lines."""
    return loads.player_days_load(read_player_day_lines(spark, table_path(data_dir, "player_day_lines")))


def player_days_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.loads.player_days_load_audit` on the raw export lines."""
    return loads.player_days_load_audit(read_player_day_lines(spark, table_path(data_dir, "player_day_lines")))


def collapse_featured_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.collapse_featured_reasons` on the ad log."""
    return placements.collapse_featured_reasons(ad_views(spark, data_dir))


def classify_ad_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.classify_ad_views` on the ad log."""
    return placements.classify_ad_views(ad_views(spark, data_dir))


def position_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.position_views` on the ad log."""
    return placements.position_views(ad_views(spark, data_dir))


def placement_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.placement_revenue_rank` on the ad log."""
    return placements.placement_revenue_rank(ad_views(spark, data_dir))


def placement_view_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.placements.placement_view_rank` on the ad log."""
    return placements.placement_view_rank(ad_views(spark, data_dir))


def pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.features.pearson_tests` on the ad log and the daily snapshot."""
    return features.pearson_tests(ad_views(spark, data_dir), player_days(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.features.feature_correlation_matrix` on the ad log and the daily snapshot."""
    return features.feature_correlation_matrix(ad_views(spark, data_dir), player_days(spark, data_dir))


def segment_tokens_earned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segment_tokens_earned` on the ad log and the daily snapshot."""
    return segments.segment_tokens_earned(ad_views(spark, data_dir), player_days(spark, data_dir))


def segment_tokens_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segment_tokens_spent` on the ad log and the daily snapshot."""
    return segments.segment_tokens_spent(ad_views(spark, data_dir), player_days(spark, data_dir))


def segment_tokens_stash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segment_tokens_stash` on the ad log and the daily snapshot."""
    return segments.segment_tokens_stash(ad_views(spark, data_dir), player_days(spark, data_dir))


def segment_tokens_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segment_tokens_bought` on the ad log and the daily snapshot."""
    return segments.segment_tokens_bought(ad_views(spark, data_dir), player_days(spark, data_dir))


def segment_trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segment_trainings` on the ad log and the daily snapshot."""
    return segments.segment_trainings(ad_views(spark, data_dir), player_days(spark, data_dir))


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segment_sessions` on the ad log and the daily snapshot."""
    return segments.segment_sessions(ad_views(spark, data_dir), player_days(spark, data_dir))


def segment_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.segment_playtime` on the ad log and the daily snapshot."""
    return segments.segment_playtime(ad_views(spark, data_dir), player_days(spark, data_dir))


def booster_economy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.booster_economy_comparison` on the ad log and the daily snapshot."""
    return segments.booster_economy_comparison(ad_views(spark, data_dir), player_days(spark, data_dir))


def payer_conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.payer_conversion_by_segment` on the ad log and the daily snapshot."""
    return segments.payer_conversion_by_segment(ad_views(spark, data_dir), player_days(spark, data_dir))


def cohort_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.segments.cohort_engagement` on the ad log and the daily snapshot."""
    return segments.cohort_engagement(ad_views(spark, data_dir), player_days(spark, data_dir))


def daily_ad_revenue_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`adpulse.operators.reach.daily_ad_revenue_per_player` on the ad log and the daily snapshot."""
    return reach.daily_ad_revenue_per_player(ad_views(spark, data_dir), player_days(spark, data_dir))


def placement_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per placement, which one players watch next in the same sitting, or that they stop."""
    return journeys.placement_transitions(ad_views(spark, data_dir))


def first_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First purchases credited to the ad placement watched last before them."""
    return journeys.first_purchase_attribution(ad_views(spark, data_dir), player_days(spark, data_dir))


def new_player_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue of new players per registration date, by ads watched on the first day."""
    return journeys.new_player_cohorts(ad_views(spark, data_dir), player_days(spark, data_dir))


def first_vale_view_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play around a player's first VALE view, beside players without one on the same dates."""
    return journeys.first_vale_view_effect(ad_views(spark, data_dir), player_days(spark, data_dir))


def player_churn_scores(spark: SparkSession, data_dir: str, cutoff: str = "2026-04-19") -> DataFrame:
    """Every recently active player's chance of staying away in the week after ``cutoff``."""
    return journeys.player_churn_scores(ad_views(spark, data_dir), player_days(spark, data_dir), cutoff)


def placement_removal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad revenue that a sitting loses if a placement is withdrawn."""
    return journeys.placement_removal_loss(ad_views(spark, data_dir))


def new_player_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long new players keep playing, with and without an ad on their first day."""
    return journeys.new_player_survival(ad_views(spark, data_dir), player_days(spark, data_dir))


def comparable_watcher_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play and tokens of ad watchers beside those of comparable other players."""
    return comparisons.comparable_watcher_effect(ad_views(spark, data_dir), player_days(spark, data_dir))


def watcher_comparability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike watchers and their comparable players were on their first day."""
    return comparisons.watcher_comparability(ad_views(spark, data_dir), player_days(spark, data_dir))


def watcher_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between ad watchers and other players, with the bounds that chance allows."""
    return comparisons.watcher_difference_intervals(ad_views(spark, data_dir), player_days(spark, data_dir))


def player_revenue_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2026-04-12") -> DataFrame:
    """Every recently active player's revenue in the two weeks after ``cutoff``, forecast and actual."""
    return forecasts.player_revenue_forecast(ad_views(spark, data_dir), player_days(spark, data_dir), cutoff)


def placement_revenue_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods between shifts of each placement's daily revenue."""
    return shifts.placement_revenue_shifts(ad_views(spark, data_dir))


def co_watching_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that ask for ads at the same moments, in groups."""
    return groups.co_watching_accounts(read_ad_requests(spark, table_path(data_dir, "ad_requests")))


def watch_engagement_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation between engagement and ad-view features."""
    return features.watch_engagement_rank_correlation(ad_views(spark, data_dir), player_days(spark, data_dir))


def watch_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and views by country, payer flag and segment, with all subtotals."""
    return segments.watch_summary_cube(ad_views(spark, data_dir), player_days(spark, data_dir))
