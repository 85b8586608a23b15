"""Joins that stay balanced when one key owns a large share of the rows.

In the ad log a single heavy watcher can hold a tenth (or more) of all rows.  A
sort-merge join sends every row of a key to one task, so that task would do a
tenth of the whole join.  :func:`salted_join` finds the hot keys - those with
more rows than an even partition holds, so at most one per partition - in one
scan with a frequent-items sketch (``approx_top_k``), which never shuffles the
per-key counts.  A key misjudged near the threshold only changes how its rows
are spread, never the result.  A hot key gets salts in proportion to its rows:
each of its rows takes one by a hash of the row (deterministic, so a retried
task salts the same way), and its row of the small side is repeated once per
salt.  All salts together number at most three per partition.  The join key
becomes (key, salt), every other key keeps salt 0, and each input is scanned
once by the join.  Adaptive execution's skew-join splitting stays on as a second
line of defence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sketch follows at most this many keys; adaptive execution splits what is left.
MAX_HOT_KEYS = 50_000
_SALT = "__salt"
_SALTS = "__salts"


def hot_key_shares(df: DataFrame, key: str, min_share: float) -> dict:
    """Non-NULL keys holding (by a sketch's count) at least ``min_share`` of the rows of ``df``, with their share.

    One aggregate returns the row count and the sketch's ``1 / min_share`` most
    frequent keys, which bounds what is collected.
    """
    k = min(math.ceil(1 / min_share), MAX_HOT_KEYS)
    tracked = max(10_000, 10 * k)
    row = (
        df.where(F.col(key).isNotNull())
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"),
        )
        .first()
    )
    if row is None or not row["rows"]:
        return {}
    shares = {t["item"]: t["count"] / row["rows"] for t in row["top"]}
    return {item: share for item, share in shares.items() if share >= min_share}


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """The keys of :func:`hot_key_shares`."""
    return list(hot_key_shares(df, key, min_share))


def default_salts(df: DataFrame) -> int:
    """One salt per shuffle partition of the session."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    min_share: float | None = None,
    hot: list | None = None,
    salts: int | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` salted.

    ``small`` must have at most one row per key.  ``how`` is an inner or a left
    join (big on the left).  ``salts`` is the number of partitions to spread
    over, ``min_share`` the share of the rows that makes a key hot (default: that
    of one partition).  ``hot`` may name the hot keys when they are already
    known; each is then spread over all partitions.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError(f"unsupported join type for a salted join: {how}")
    n = salts or default_salts(big)
    shares = hot_key_shares(big, key, min_share or 1 / n) if hot is None else dict.fromkeys(hot, 1.0)
    if not shares:
        return big.join(small, key, how)
    # At most one row per partition, so it can be broadcast.
    schema = T.StructType([T.StructField(key, big.schema[key].dataType), T.StructField(_SALTS, T.IntegerType())])
    spread = F.broadcast(
        big.sparkSession.createDataFrame([(k, min(n, math.ceil(2 * share * n))) for k, share in shares.items()], schema)
    )
    of_key = F.coalesce(F.col(_SALTS), F.lit(1))
    row_hash = F.xxhash64(*(F.col(c) for c in big.columns))
    big_salted = big.join(spread, key, "left").withColumn(_SALT, F.pmod(row_hash, of_key).cast("int")).drop(_SALTS)
    small_salted = (
        small.join(spread, key, "left").withColumn(_SALT, F.explode(F.sequence(F.lit(0), of_key - 1))).drop(_SALTS)
    )
    return big_salted.join(small_salted, [key, _SALT], how).drop(_SALT)
