"""Keeping stored per-player tables current as daily batches arrive.

Two jobs:

* :func:`merge_player_dimension` folds each day's snapshot rows into a stored
  player table.  Every column is combined with an idempotent, order-free
  operation (any-true, earliest, latest), so batches may come in any order and
  merging a batch twice changes nothing.
* :func:`upsert_view_counts` adds each log date's view counts to stored
  per-player counts.  Sums are not idempotent, so the commit log records which
  batches each version contains: a restart neither skips nor repeats a batch.

Rows arrive in *deliveries*, each with a name of its own (a day's file, a
stream's batch number).  A batch is one date of one delivery: rows that arrive
late for an old date come in another delivery and are added, while running a
delivery again adds only what its first run left out.

The deltas of all pending batches are computed by one Spark job that
aggregates the input per (batch, player) - partial aggregation absorbs the
heavy watcher - and writes them partitioned by batch.  The batches are then
committed one at a time, each commit adding its batch's delta to the stored
table; the stored table is the base plus the deltas, combined per player, and
the deltas are folded into a new base every few batches (see
:mod:`adpulse.plans.stored`).  Work is in proportion to the new input, not to
the stored table, and reading parts back from files cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions import labels as L
from adpulse.plans.stored import StoredTable

NULL_BATCH = "null"


PLAYER_STATE_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("is_payer", T.BooleanType()),
        T.StructField(
            "country_key",
            T.StructType(
                [
                    T.StructField("k0", T.BooleanType()),
                    T.StructField("k1", T.DateType()),
                    T.StructField("k2", T.StringType()),
                ]
            ),
        ),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
    ]
)

VIEW_STATE_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("has_reason", T.BooleanType()),
        T.StructField("vale_views", T.LongType()),
        T.StructField("not_vale_views", T.LongType()),
    ]
)


def batch_key(value) -> str:
    """Text key of a date batch; the NULL-date rows form the batch 'null'."""
    return NULL_BATCH if value is None else value.isoformat()


def date_batches(df: DataFrame, column: str = "date") -> list[str]:
    """Keys of the date batches present in ``df``, in date order with 'null' last.

    The list holds one entry per calendar day, which bounds what is collected.
    """
    days = [r[0] for r in df.select(column).distinct().collect()]
    known = sorted(d for d in days if d is not None)
    return [batch_key(d) for d in known] + ([NULL_BATCH] if None in days else [])


def batch_rows(df: DataFrame, key: str, column: str = "date") -> DataFrame:
    """Rows of one date batch; on a date-partitioned table the filter prunes partitions."""
    if key == NULL_BATCH:
        return df.where(F.col(column).isNull())
    return df.where(F.col(column) == F.lit(key).cast("date"))



BATCH = "batch"


def batch_column(column: str = "date") -> F.Column:
    """The batch key of each row: its date as text, 'null' for a NULL date."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_BATCH))


def _player_rows(snapshot: DataFrame, by: tuple = ()) -> DataFrame:
    # Per-player partial state of snapshot rows, per batch when ``by`` names it.
    c = F.col("registration_country_name")
    d = F.col("date")
    key = F.when(c.isNotNull(), F.struct(d.isNull().alias("k0"), d.alias("k1"), c.alias("k2")))
    return (
        snapshot.where(F.col("global_user_id").isNotNull())
        .groupBy(*by, F.col("global_user_id").alias("player_id"))
        .agg(
            F.bool_or("is_payer_lifetime").alias("is_payer"),
            F.min(key).alias("country_key"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _combine_players(rows: DataFrame) -> DataFrame:
    return rows.groupBy("player_id").agg(
        F.bool_or("is_payer").alias("is_payer"),
        F.min("country_key").alias("country_key"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def merge_player_batch(state: DataFrame, snapshot_batch: DataFrame) -> DataFrame:
    """The player table after merging one batch of snapshot rows into ``state``."""
    return _combine_players(state.unionByName(_player_rows(snapshot_batch)))


def player_table(state: DataFrame) -> DataFrame:
    """Public view of the stored player table."""
    return state.select(
        "player_id",
        "is_payer",
        F.col("country_key").getField("k2").alias("country"),
        "first_date",
        "last_date",
    )


def _batch_order(key: str) -> tuple:
    # Dates in calendar order, the NULL-date batch last.
    return (key == NULL_BATCH, key)


def _only(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    # Rows of the named batches; a plain filter on the date, so the scan can use it.
    days = [dt.date.fromisoformat(k) for k in keys if k != NULL_BATCH]
    dated = F.col("date").isin(days)
    return rows.where(dated | F.col("date").isNull() if NULL_BATCH in keys else dated)


def _without(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    # Rows of all other batches.
    days = [dt.date.fromisoformat(k) for k in keys if k != NULL_BATCH]
    if days:
        rows = rows.where(F.col("date").isNull() | ~F.col("date").isin(days))
    return rows.where(F.col("date").isNotNull()) if NULL_BATCH in keys else rows


def _run_batches(
    store: StoredTable,
    source: DataFrame,
    delivery: str,
    batches: Iterable[str] | None,
    delta_of,
    stop_after: int | None,
) -> None:
    head = store.head()
    done = set(head.batches) if head else set()
    name = f"{delivery}/"
    earlier = {k.removeprefix(name) for k in done if k.startswith(name)}
    if batches is None:
        pending = None
        rows = _without(source, earlier)
    else:
        pending = [k for k in batches if k not in earlier][:stop_after]
        if not pending:
            return
        rows = _only(source, pending)
    # One job computes the delta of every pending batch; when the batches are
    # not named, the batches it wrote are the pending ones.
    deltas = store.write_deltas(delta_of(rows.withColumn(BATCH, batch_column()), by=(BATCH,)), BATCH, pending)
    if pending is None:
        pending = sorted(deltas, key=_batch_order)[:stop_after]
    for i, key in enumerate(pending):
        done = done | {name + key}
        head = store.apply_written(deltas[key], sorted(done), head, last_in_run=i == len(pending) - 1)


def player_store(spark: SparkSession, root: str, compact_every: int | None = None) -> StoredTable:
    """The stored player table at ``root``."""
    extra = {"compact_every": compact_every} if compact_every else {}
    return StoredTable(spark, root, PLAYER_STATE_SCHEMA, _combine_players, **extra)


def view_store(spark: SparkSession, root: str, compact_every: int | None = None) -> StoredTable:
    """The stored per-player view counts at ``root``."""
    extra = {"compact_every": compact_every} if compact_every else {}
    return StoredTable(spark, root, VIEW_STATE_SCHEMA, _combine_views, **extra)


def merge_player_dimension(
    spark: SparkSession,
    player_days: DataFrame,
    root: str,
    delivery: str,
    batches: list[str] | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge the snapshot into the stored player table at ``root``, one date at a time.

    ``player_days`` holds the rows of one ``delivery`` (one day in a daily run,
    or many when catching up).  Its dates already in the newest version are
    skipped, so a stopped job resumes where it left off.  ``stop_after`` merges at most
    that many batches (to stop early on purpose).  Returns the stored table as
    it now stands.
    """
    store = player_store(spark, root)
    _run_batches(store, player_days, delivery, batches, _player_rows, stop_after)
    return player_table(store.read())


def _view_rows(ad_batch: DataFrame, by: tuple = ()) -> DataFrame:
    return (
        ad_batch.where(F.col("global_user_id").isNotNull())
        .groupBy(*by, F.col("global_user_id").alias("player_id"))
        .agg(
            F.bool_or(F.col(L.REASON).isNotNull()).alias("has_reason"),
            F.count_if(L.counted_vale()).alias("vale_views"),
            F.count_if(L.counted_not_vale()).alias("not_vale_views"),
        )
    )


def _combine_views(rows: DataFrame) -> DataFrame:
    return rows.groupBy("player_id").agg(
        F.bool_or("has_reason").alias("has_reason"),
        F.sum("vale_views").cast("bigint").alias("vale_views"),
        F.sum("not_vale_views").cast("bigint").alias("not_vale_views"),
    )


def add_view_batch(state: DataFrame, ad_batch: DataFrame) -> DataFrame:
    """The view counts after adding one batch of ad rows to ``state``."""
    return _combine_views(state.unionByName(_view_rows(ad_batch)))


def view_count_table(state: DataFrame) -> DataFrame:
    """Public view of the stored counts: players with a reason on some row."""
    return state.where("has_reason").select("player_id", "vale_views", "not_vale_views")


def upsert_view_counts(
    spark: SparkSession,
    ad_views: DataFrame,
    root: str,
    delivery: str,
    batches: list[str] | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Add the ad log to the stored view counts at ``root``, one log date at a time.

    ``ad_views`` holds the rows of one ``delivery``, whose name no other rows may
    have.  The commit log names the dates of each delivery in each version; a
    restart applies exactly those missing from the newest version.  Returns the stored counts.
    """
    store = view_store(spark, root)
    _run_batches(store, ad_views, delivery, batches, _view_rows, stop_after)
    return view_count_table(store.read())


WATCHER_STATE_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("players", T.BinaryType())])
# Up to 2^14 players a day are counted exactly; beyond, the standard error is 0.8 %.
SKETCH_LOG_SIZE = 14


def _watcher_rows(ad_batch: DataFrame, by: tuple = ()) -> DataFrame:
    watching = F.col("date").isNotNull() & F.col("global_user_id").isNotNull() & F.col(L.REASON).isNotNull()
    sketch = F.theta_sketch_agg("global_user_id", SKETCH_LOG_SIZE)
    return ad_batch.where(watching).groupBy(*by, "date").agg(sketch.alias("players"))


def _combine_watchers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(F.theta_union_agg("players", SKETCH_LOG_SIZE).alias("players"))


def trailing_reach(daily: DataFrame) -> DataFrame:
    """Distinct watchers of the last 7 and 28 days, and returning ones, for each calendar date.

    ``daily`` has a sketch of the ``players`` of each ``date``.  Weeks are merged
    from days, and longer spans from weeks, so no date's sketch is copied more
    than a few times.
    """
    day = F.explode(F.sequence("first", "last")).alias("date")
    calendar = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null").select(day)
    union = lambda sketch: F.theta_union_agg(sketch, SKETCH_LOG_SIZE)
    weeks = (
        daily.select(F.explode(F.sequence("date", F.date_add("date", 6))).alias("date"), "players")
        .groupBy("date")
        .agg(union("players").alias("players"))
    )
    # The week that ends with a date, and those that end 7, 14 and 21 days before it.
    back = F.explode(F.array(*(F.lit(7 * w) for w in range(4)))).alias("back")
    spans = (
        weeks.select("date", "players", back)
        .select(F.date_add("date", F.col("back")).alias("date"), "players", "back")
        .groupBy("date")
        .agg(
            union(F.when(F.col("back") == 0, F.col("players"))).alias("week"),
            union(F.when(F.col("back") == 7, F.col("players"))).alias("before"),
            union("players").alias("month"),
        )
    )
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")
    return calendar.join(spans, "date", "left").select(
        "date",
        size("week").alias("reach_7"),
        size("month").alias("reach_28"),
        size(F.theta_intersection("week", "before")).alias("returning_7"),
    )


def update_trailing_reach(
    spark: SparkSession,
    ad_views: DataFrame,
    root: str,
    delivery: str,
    batches: list[str] | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Add the ad log to the daily watcher sketches stored at ``root``, and return :func:`trailing_reach` of them all.

    Only the rows of dates that this ``delivery`` has not added yet are read.
    Repeated rows, and dates added again, change nothing.
    """
    store = StoredTable(spark, root, WATCHER_STATE_SCHEMA, _combine_watchers)
    _run_batches(store, ad_views, delivery, batches, _watcher_rows, stop_after)
    return trailing_reach(store.read())
