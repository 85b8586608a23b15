"""Readers for the input tables and their raw CSV exports."""

from adpulse.sources.tables import (
    read_ad_view_lines,
    read_ad_views,
    read_ad_views_csv,
    read_player_day_lines,
    read_player_days,
    read_player_days_csv,
    stream_ad_views,
    stream_player_days,
    table_path,
)

__all__ = [
    "read_ad_view_lines",
    "read_ad_views",
    "read_ad_views_csv",
    "read_player_day_lines",
    "read_player_days",
    "read_player_days_csv",
    "stream_ad_views",
    "stream_player_days",
    "table_path",
]
