"""Accounts that ask for ads at the same moments, and the groups that they form."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.joins import default_salts, hot_keys, salted_join
from adpulse.operators.players import PLAYER
from adpulse.session import stored

MINUTE = 60_000_000  # microseconds
# How often two unrelated accounts have the same minimum hash. Few of their minutes are the same,
# though many ask for ads just after the daily reset.
CHANCE_SIMILARITY = 0.01
# The chance of missing a pair that is just similar enough.
MISSED = 0.005
# Accounts of one bucket that a task compares with the whole bucket.
BUCKET_PIECE = 1000


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Every id in the columns ``a`` and ``b`` with the smallest id it is connected with, as ``member``, ``group_id``.

    Each round a member takes the smallest group among its own and its
    neighbours', then that group's own group, so even long chains take few
    rounds.  Members with very many neighbours are spread over several tasks.
    """
    links = stored(pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    hot = hot_keys(links, "b", 1 / default_salts(links))
    groups = stored(links.groupBy(F.col("a").alias("b")).agg(F.least("a", F.min("b")).alias("group_id")), "groups")
    while True:
        near = salted_join(links, groups, "b", "inner", hot=hot).groupBy("a").agg(F.min("group_id").alias("near"))
        grown = near.join(groups.withColumnRenamed("b", "a"), "a").select(
            F.col("a").alias("member"), F.least("near", "group_id").alias("b"), F.col("group_id").alias("before")
        )
        # The group is named after a member, which may have found a smaller group by now.
        leaders = groups.where("b <> group_id").select("b", F.col("group_id").alias("beyond"))
        after = stored(
            grown.join(leaders, "b", "left").select("member", "before", F.least("b", F.coalesce("beyond", "b")).alias("group_id")),
            "groups",
        )
        if after.where("group_id <> before").isEmpty():
            return after.select("member", "group_id")
        groups = after.select(F.col("member").alias("b"), "group_id")


def account_minutes(ad_requests: DataFrame, min_minutes: int) -> DataFrame:
    """Per account with at least ``min_minutes`` of them: the distinct UTC minutes of its requests, as an array.

    An account has at most as many minutes as the log, so its array is bounded by the calendar.
    """
    at = F.unix_micros("requested_at")
    return (
        ad_requests.where(F.col(PLAYER).isNotNull() & at.isNotNull())
        .select(PLAYER, ((at - F.pmod(at, F.lit(MINUTE))) / F.lit(MINUTE)).cast("int").alias("minute"))
        .groupBy(F.col(PLAYER).alias("account"))
        .agg(F.collect_set("minute").alias("minutes"))
        .where(F.size("minutes") >= min_minutes)
    )


def _mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def band_shape(accounts: int, threshold: float) -> tuple[int, int]:
    """How many bands, of how many minimum hashes each, find the similar pairs among so many accounts."""
    rows = max(2, math.ceil(math.log(max(2, accounts)) / -math.log(CHANCE_SIMILARITY)))
    return math.ceil(math.log(MISSED) / math.log1p(-(threshold**rows))), rows


def _bucket_keys(bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns accounts with their minutes into ``account``, ``bucket``: one key a band, of ``rows`` minimum hashes."""
    factors = np.random.default_rng(1).integers(2**63, size=(bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            minutes = batch.column("minutes")
            starts = minutes.offsets.to_numpy()[:-1] - minutes.offsets[0].as_py()
            hashes = _mixed(_mixed(minutes.flatten().to_numpy().astype(np.uint64) + np.uint64(1)))
            for band in range(bands):
                key = np.full(batch.num_rows, band, dtype=np.uint64)
                for factor in factors[band]:
                    key = _mixed(key ^ np.minimum.reduceat(hashes * factor, starts))
                yield pa.record_batch([batch.column("account"), pa.array(key.view(np.int64))], names=["account", "bucket"])

    return keys


def _similar_candidates(accounts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of accounts that agree on a whole band of minimum hashes.

    A band has so many hashes that an account meets few others by chance, however
    many there are, and there are enough bands to miss hardly any similar pair.
    """
    bands, rows = band_shape(accounts.count(), threshold)
    # A similar pair needs hundreds of hashes of every minute, which only whole arrays are fast enough for.
    keys = stored(accounts.mapInArrow(_bucket_keys(bands, rows), "account bigint, bucket bigint"), "account-buckets")
    pieces = F.ceil(F.col("n") / F.lit(BUCKET_PIECE)).cast("int")
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", pieces.alias("pieces"))
    met = keys.join(shared, "bucket")
    # A crowded bucket is cut into pieces, each compared with the whole bucket in a task of its own.
    left = met.select("bucket", F.pmod(F.xxhash64("account"), "pieces").cast("int").alias("piece"), F.col("account").alias("a"))
    right = met.select("bucket", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.col("account").alias("b"))
    return left.join(right, ["bucket", "piece"]).where("a < b").select("a", "b").distinct()


def co_watching_accounts(ad_requests: DataFrame, threshold: float = 0.5, min_minutes: int = 10) -> DataFrame:
    """Pairs of accounts that ask for ads in the same minutes, and the group each pair belongs to.

    ``similarity`` is the number of minutes that both have, divided by those that
    either has.  Pairs are found by MinHash (over 99 % of those at the
    threshold, more of closer ones) and then checked exactly, so no returned
    pair is below it.
    """
    accounts = stored(account_minutes(ad_requests, min_minutes), "account-minutes")
    side = lambda name: accounts.select(F.col("account").alias(name), F.col("minutes").alias(f"{name}_minutes"))
    shared = F.size(F.array_intersect("a_minutes", "b_minutes"))
    pairs = (
        _similar_candidates(accounts, threshold)
        .join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", shared.alias("shared"), (F.size("a_minutes") + F.size("b_minutes")).alias("total"))
        .withColumn("similarity", F.col("shared") / (F.col("total") - F.col("shared")))
        .where(F.col("similarity") >= threshold)
    )
    pairs = stored(pairs, "account-pairs")
    return pairs.join(connected_groups(pairs).withColumnRenamed("member", "a"), "a").select(
        F.col("a").alias("player_a"),
        F.col("b").alias("player_b"),
        F.col("shared").cast("bigint").alias("shared_minutes"),
        "similarity",
        "group_id",
    )
