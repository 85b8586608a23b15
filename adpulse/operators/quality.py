"""Data-quality reports on the two logs.

The ad log has exact repeats and late rows; the snapshot has repeated
(player, date) rows, payer flags that flip, and players whose registration
country is spelled differently on different days.  These reports size each
problem so analysts know what the other results absorb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.measures import utc_date
from adpulse.operators.players import earliest_country
from adpulse.schemas import AD_VIEWS_NAMES, PLAYER_DAYS_NAMES


def late_ad_views(ad_views: DataFrame) -> DataFrame:
    """Per log date: rows, rows logged after (late) or before (early) their UTC view day, largest lag."""
    lag = F.datediff(F.col("date"), utc_date("time_utc"))
    return (
        ad_views.where(F.col("date").isNotNull() & F.col("time_utc").isNotNull())
        .select("date", lag.alias("lag_days"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_days") > 0).alias("late_rows"),
            F.count_if(F.col("lag_days") < 0).alias("early_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def repeated_ad_view_rows(ad_views: DataFrame) -> DataFrame:
    """Per log date: rows, distinct five-column rows and the extra copies.

    Exact copies are combined map-side by the first aggregate, so the shuffle
    carries each distinct row once per partition.
    """
    distinct_rows = ad_views.groupBy(*AD_VIEWS_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("date")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))
    )


def repeated_player_days(player_days: DataFrame) -> DataFrame:
    """(player, date) pairs with several snapshot rows, and whether the copies are identical.

    Copies are identical when the least and the greatest row are equal, which
    one aggregate finds.
    """
    row = F.struct(*PLAYER_DAYS_NAMES)
    return (
        player_days.where(F.col("global_user_id").isNotNull() & F.col("date").isNotNull())
        .groupBy(F.col("global_user_id").alias("player_id"), "date")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("least"), F.max(row).alias("greatest"))
        .where(F.col("copies") > 1)
        .select("player_id", "date", "copies", F.col("least").eqNullSafe(F.col("greatest")).alias("identical"))
    )


def payer_flag_changes(player_days: DataFrame) -> DataFrame:
    """Players whose lifetime payer flag is false on some days and true on others."""
    rows = player_days.where(
        F.col("global_user_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("is_payer_lifetime").isNotNull()
    )
    flag = F.col("is_payer_lifetime")
    return (
        rows.groupBy(F.col("global_user_id").alias("player_id"))
        .agg(
            F.min(F.when(flag, F.col("date"))).alias("first_true_date"),
            F.max(F.when(~flag, F.col("date"))).alias("last_false_date"),
        )
        .where(F.col("first_true_date").isNotNull() & F.col("last_false_date").isNotNull())
        .withColumn("reverted", F.col("last_false_date") > F.col("first_true_date"))
    )


def player_country_conflicts(player_days: DataFrame) -> DataFrame:
    """Players with several distinct registration countries, and the one the dimension keeps."""
    rows = player_days.where(
        F.col("global_user_id").isNotNull() & F.col("registration_country_name").isNotNull()
    )
    return (
        rows.groupBy(F.col("global_user_id").alias("player_id"))
        .agg(
            F.count_distinct("registration_country_name").alias("countries"),
            earliest_country().alias("kept_country"),
        )
        .where(F.col("countries") > 1)
    )


# DuckDB statements of the same results over tables registered under their
# names; the tests run them as an independent check of the functions above.

LATE_AD_VIEWS_SQL = """
WITH t AS (
    SELECT date, date - CAST(timezone('UTC', time_utc) AS DATE) AS lag_days
    FROM ad_views WHERE date IS NOT NULL AND time_utc IS NOT NULL)
SELECT date, count(*) AS rows, count_if(lag_days > 0) AS late_rows, count_if(lag_days < 0) AS early_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM t GROUP BY date
"""

REPEATED_AD_VIEW_ROWS_SQL = """
WITH d AS (
    SELECT date, count(*) AS copies FROM ad_views
    GROUP BY date, global_user_id, time_utc, va_reward_reason, revenue_usd)
SELECT date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_rows
FROM d GROUP BY date
"""

REPEATED_PLAYER_DAYS_SQL = f"""
WITH v AS (
    SELECT global_user_id, date, count(*) AS copies FROM player_days
    WHERE global_user_id IS NOT NULL AND date IS NOT NULL
    GROUP BY {", ".join(PLAYER_DAYS_NAMES)})
SELECT global_user_id AS player_id, date, CAST(sum(copies) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM v GROUP BY 1, 2 HAVING sum(copies) > 1
"""

PAYER_FLAG_CHANGES_SQL = """
WITH t AS (
    SELECT global_user_id AS player_id,
           min(date) FILTER (WHERE is_payer_lifetime) AS first_true_date,
           max(date) FILTER (WHERE NOT is_payer_lifetime) AS last_false_date
    FROM player_days
    WHERE global_user_id IS NOT NULL AND date IS NOT NULL AND is_payer_lifetime IS NOT NULL
    GROUP BY global_user_id)
SELECT player_id, first_true_date, last_false_date, last_false_date > first_true_date AS reverted
FROM t WHERE first_true_date IS NOT NULL AND last_false_date IS NOT NULL
"""

PLAYER_COUNTRY_CONFLICTS_SQL = """
SELECT global_user_id AS player_id, count(DISTINCT registration_country_name) AS countries,
       first(registration_country_name ORDER BY date IS NULL, date, registration_country_name) AS kept_country
FROM player_days
WHERE global_user_id IS NOT NULL AND registration_country_name IS NOT NULL
GROUP BY global_user_id HAVING count(DISTINCT registration_country_name) > 1
"""
