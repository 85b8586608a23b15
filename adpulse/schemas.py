"""Declared schemas of the two input tables.

Column order matters: raw CSV exports bind fields by position, so the lists
below are in file order.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ad log, in export order.
AD_VIEWS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("date", T.DateType()),
    ("global_user_id", T.LongType()),
    ("time_utc", T.TimestampType()),
    ("va_reward_reason", T.StringType()),
    ("revenue_usd", T.DoubleType()),
]

# The daily player snapshot, in export order.
PLAYER_DAYS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("date", T.DateType()),
    ("season", T.IntegerType()),
    ("season_day", T.IntegerType()),
    ("global_user_id", T.LongType()),
    ("registration_date", T.DateType()),
    ("cohort_day", T.IntegerType()),
    ("registration_country_name", T.StringType()),
    ("registration_platform", T.StringType()),
    ("last_session_country", T.StringType()),
    ("last_session_platform", T.StringType()),
    ("session_count_daily", T.IntegerType()),
    ("playtime_daily", T.LongType()),
    ("training_count", T.LongType()),
    ("iap_transaction_count_daily", T.IntegerType()),
    ("net_revenue_usd_iap_daily", T.DoubleType()),
    ("is_payer_lifetime", T.BooleanType()),
    ("first_transaction_date_iap", T.DateType()),
    ("tokens_earned", T.LongType()),
    ("rest_boosters_earned", T.LongType()),
    ("morale_boosters_earned", T.LongType()),
    ("treatment_boosters_earned", T.LongType()),
    ("rest_boosters_bought_for_tokens", T.LongType()),
    ("morale_boosters_bought_for_tokens", T.LongType()),
    ("treatment_boosters_bought_for_tokens", T.LongType()),
    ("tokens_bought_by_iap", T.LongType()),
    ("rest_boosters_bought_by_iap", T.LongType()),
    ("morale_boosters_bought_by_iap", T.LongType()),
    ("treatment_boosters_bought_by_iap", T.LongType()),
    ("tokens_spent", T.LongType()),
    ("rest_boosters_spent", T.LongType()),
    ("morale_boosters_spent", T.LongType()),
    ("treatment_boosters_spent", T.LongType()),
    ("tokens_stash", T.IntegerType()),
    ("rest_boosters_stash", T.IntegerType()),
    ("morale_boosters_stash", T.IntegerType()),
    ("treatment_boosters_stash", T.IntegerType()),
    ("in_squad_auction_player_count", T.LongType()),
    ("tokens_spent_on_auction_player", T.LongType()),
    ("in_squad_scout_count", T.LongType()),
    ("tokens_spent_on_scout", T.LongType()),
    ("in_squad_daily_assistant_player_count", T.LongType()),
    ("tokens_spent_on_daily_assistant_player", T.LongType()),
    ("in_squad_recommended_player_count", T.LongType()),
    ("tokens_spent_on_recommended_player", T.LongType()),
]

# Raw CSV exports: one row per text line of an export file.
LINES_COLUMNS: list[tuple[str, T.DataType]] = [
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
]

# The ad server's log: one row per request for an ad.
AD_REQUESTS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("requested_at", T.TimestampType()),
    ("global_user_id", T.LongType()),
    ("outcome", T.StringType()),
]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """Build a nullable StructType from an ordered (name, type) list."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


AD_VIEWS_SCHEMA = struct_of(AD_VIEWS_COLUMNS)
PLAYER_DAYS_SCHEMA = struct_of(PLAYER_DAYS_COLUMNS)
LINES_SCHEMA = struct_of(LINES_COLUMNS)
AD_REQUESTS_SCHEMA = struct_of(AD_REQUESTS_COLUMNS)

AD_VIEWS_NAMES = [name for name, _ in AD_VIEWS_COLUMNS]
PLAYER_DAYS_NAMES = [name for name, _ in PLAYER_DAYS_COLUMNS]
