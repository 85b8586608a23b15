"""Loading the raw CSV exports of the two logs, and auditing them.

The loads bind fields by position to the declared schemas (never inferring
types) and keep file name and line number, so every typed row can be traced
back to its line.  The audits count, per export file, the lines that are too
short, too long or hold a value that fails its column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adpulse.schemas import AD_VIEWS_COLUMNS, AD_VIEWS_NAMES, PLAYER_DAYS_COLUMNS, PLAYER_DAYS_NAMES
from adpulse.sources.csv_lines import audit_lines, parse_lines

AD_LOG_HEADER = ",".join(AD_VIEWS_NAMES)
PLAYER_DAYS_HEADER = ",".join(PLAYER_DAYS_NAMES)


def ad_log_load(ad_view_lines: DataFrame) -> DataFrame:
    """Typed ad-log rows (file_name, line_no and the five ad_views columns)."""
    return parse_lines(ad_view_lines, AD_VIEWS_COLUMNS)


def ad_log_load_audit(ad_view_lines: DataFrame) -> DataFrame:
    """Per ad-log export file: data, short, long and bad lines, and the header check."""
    return audit_lines(ad_view_lines, AD_VIEWS_COLUMNS, AD_LOG_HEADER)


def player_days_load(player_day_lines: DataFrame) -> DataFrame:
    """Typed snapshot rows (file_name, line_no and the 44 player_days columns)."""
    return parse_lines(player_day_lines, PLAYER_DAYS_COLUMNS)


def player_days_load_audit(player_day_lines: DataFrame) -> DataFrame:
    """Per snapshot export file: data, short, long and bad lines, and the header check."""
    return audit_lines(player_day_lines, PLAYER_DAYS_COLUMNS, PLAYER_DAYS_HEADER)
