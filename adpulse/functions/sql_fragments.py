"""DuckDB SQL fragments that restate the label and measure rules.

The tests compare each analysis with an independent SQL statement of its
result, run by DuckDB over the same tables; these fragments keep those
statements consistent with :mod:`adpulse.functions.labels` and
:mod:`adpulse.functions.measures` without sharing code with them.
"""

from __future__ import annotations

R = "va_reward_reason"

PLACEMENT = f"CASE WHEN contains({R}, '-') THEN 'VALE' ELSE {R} END"
AD_CLASS = f"CASE WHEN contains({R}, '-') THEN 'VALE' WHEN {R} IS NOT NULL THEN 'NOT_VALE' END"
POSITION = (
    f"CASE WHEN starts_with({R}, 'ATTACK') THEN 'ATTACK' "
    f"WHEN starts_with({R}, 'DEFENCE') THEN 'DEFENCE' "
    f"WHEN starts_with({R}, 'MIDFIELD') THEN 'MIDFIELD' END"
)
_CUT = f"regexp_extract({R}, '(?s)^(.*?(?:ATTACK|DEFENCE|MIDFIELD))', 1)"
TREND_LABEL = (
    f"CASE WHEN {R} IS NULL THEN NULL WHEN NOT contains({R}, '-') THEN 'NOT_VALE' "
    f"WHEN {_CUT} <> '' THEN {_CUT} ELSE {R} END"
)
COUNTED_VALE = f"(contains({R}, '-') AND revenue_usd IS NOT NULL)"
COUNTED_NOT_VALE = f"({R} IS NOT NULL AND NOT contains({R}, '-') AND revenue_usd IS NOT NULL)"
MONEY_CENTS = "CAST(round(sum(TRY_CAST(revenue_usd AS DECIMAL(28,10))), 2) AS DOUBLE)"
MONEY_EXACT = "CAST(sum(TRY_CAST(revenue_usd AS DECIMAL(28,10))) AS DOUBLE)"


def half_up_div(num: str, den: str) -> str:
    """Exact num / den rounded half away from zero, as BIGINT."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"NULLIF(CAST({den} AS HUGEINT), 0)"
    return (
        f"CAST(CASE WHEN {n} < 0 THEN -((2 * (-{n}) + {d}) // (2 * {d})) "
        f"ELSE (2 * {n} + {d}) // (2 * {d}) END AS BIGINT)"
    )


def ceil_div(num: str, den: str) -> str:
    """Exact ceiling of num / den, as BIGINT."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"NULLIF(CAST({den} AS HUGEINT), 0)"
    return f"CAST({n} // {d} + CASE WHEN {n} % {d} > 0 THEN 1 ELSE 0 END AS BIGINT)"


AVG_MINUTES = half_up_div("sum(playtime_daily)", "count(playtime_daily) * 60000")
TOTAL_MINUTES = half_up_div("sum(playtime_daily)", "60000")
AVG_SESSIONS = ceil_div("sum(session_count_daily)", "count(session_count_daily)")

EARLIEST_COUNTRY = (
    "first(registration_country_name ORDER BY date IS NULL, date, registration_country_name) "
    "FILTER (WHERE registration_country_name IS NOT NULL)"
)

DIMENSION_CTE = f"""dim AS (
    SELECT global_user_id AS player_id,
           bool_or(is_payer_lifetime) AS is_payer,
           {EARLIEST_COUNTRY} AS country
    FROM player_days WHERE global_user_id IS NOT NULL GROUP BY global_user_id)"""

STATS_CTE = f"""stats AS (
    SELECT global_user_id AS player_id,
           bool_or({R} IS NOT NULL) AS has_reason,
           bool_or({R} IS NULL) AS has_null_reason,
           count_if({COUNTED_VALE}) AS vale_views,
           count_if({COUNTED_NOT_VALE}) AS not_vale_views
    FROM ad_views WHERE global_user_id IS NOT NULL GROUP BY global_user_id)"""

VIEW_COUNTS_CTE = """counts AS (
    SELECT player_id, vale_views, not_vale_views FROM stats WHERE has_reason)"""

ENGAGEMENT_CTE = f"""eng AS (
    SELECT global_user_id AS player_id,
           {AVG_MINUTES} AS avg_minutes,
           {TOTAL_MINUTES} AS total_minutes,
           {AVG_SESSIONS} AS avg_sessions,
           count(date) AS active_days,
           max(cohort_day) AS cohort_day,
           bool_or(is_payer_lifetime) AS is_payer
    FROM player_days WHERE global_user_id IS NOT NULL GROUP BY global_user_id)"""

FEATURES_CTE = f"""{ENGAGEMENT_CTE},
{STATS_CTE},
{VIEW_COUNTS_CTE},
features AS (
    SELECT coalesce(e.player_id, c.player_id) AS player_id,
           coalesce(e.avg_minutes, 0) AS avg_minutes,
           coalesce(e.total_minutes, 0) AS total_minutes,
           coalesce(e.avg_sessions, 0) AS avg_sessions,
           coalesce(e.active_days, 0) AS active_days,
           coalesce(e.cohort_day, 0) AS cohort_day,
           e.is_payer,
           coalesce(c.vale_views, 0) AS vale_views,
           coalesce(c.not_vale_views, 0) AS not_vale_views
    FROM eng e FULL OUTER JOIN counts c ON e.player_id = c.player_id)"""

SEGMENTED_DAYS_CTE = f"""{STATS_CTE},
seg_days AS (
    SELECT p.*,
           CASE WHEN p.global_user_id IS NULL THEN NULL
                WHEN s.vale_views + s.not_vale_views > 0 THEN 'ADS' ELSE 'NONE' END AS segment
    FROM player_days p LEFT JOIN stats s ON p.global_user_id = s.player_id)"""
