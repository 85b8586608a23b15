"""Removal of lines that many documents share, against levelled sorted runs of line hashes.

Each batch of documents is joined with the runs before it and adds one run: its
line hashes, sorted, each with the number of documents so far that hold the
line.  Only lines that no run has start a count of their own.  When a level has
``FAN_IN`` runs they are merged into one run of the next level, so a history of
n batches is read as about log(n) runs.  Documents are then anti-joined with the
lines whose document counts reach a threshold.

A line is compared by its key: the line without ASCII white space at both ends,
A-Z lower-cased.  Keys are held as 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import SPACES, lower_ascii
from adpulse.session import stored

FAN_IN = 4


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Per row of ``docs``: ``text_hash`` and ``keys``, one hash per line (null for keys under ``min_chars``)."""
    trimmed = F.transform(_lines(), lambda line: F.btrim(line, F.lit(SPACES)))
    hashes = F.transform(trimmed, lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(lower_ascii(key))))
    return docs.select(F.xxhash64("text").alias("text_hash"), hashes.alias("keys"))


class LineRuns:
    """The history of line keys, as levels of sorted runs in shared storage.

    Level i holds fewer than ``fan_in`` runs, each merged from ``fan_in ** i`` batches.
    """

    def __init__(self, fan_in: int = FAN_IN):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, keys: DataFrame) -> None:
        """Count a batch (rows of :func:`line_keys`, one per document) on from the runs, add it as a run, and merge full levels."""
        lines = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        batch = lines.groupBy("key").agg(F.count("*").alias("n_docs"))
        if runs := self._runs():
            before = self._merged(runs).withColumnRenamed("n_docs", "n_before")
            total = F.col("n_docs") + F.coalesce("n_before", F.lit(0))
            batch = batch.join(before, "key", "left").select("key", total.alias("n_docs"))
        self._put(batch, 0)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            merged = self._merged(self.levels[level])
            self._put(merged, level + 1)
            self.levels[level] = []

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        # Counts only grow, so the latest is the largest.
        return runs[0] if len(runs) == 1 else reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.max("n_docs").alias("n_docs"))

    def common(self, min_docs: int) -> DataFrame:
        """The ``key`` of every line found in at least ``min_docs`` documents."""
        return self._merged(self._runs()).where(F.col("n_docs") >= min_docs).select("key")


def drop_lines(docs: DataFrame, keys: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``common``; adds ``n_lines`` (before) and ``n_dropped``.

    ``keys`` are the :func:`line_keys` of ``docs``.  What is dropped depends on
    the text alone, so copies of a text are worked out once.
    """
    dropped = (
        keys.select("text_hash", F.posexplode("keys").alias("line", "key"))
        .join(common, "key", "left_semi")
        .groupBy(F.col("text_hash").alias("__text_hash"))
        .agg(F.collect_set("line").alias("__dropped"))
    )
    # The lines are split below the join, so that they are split once and not for each line kept.
    split = docs.withColumns({"__text_hash": F.xxhash64("text"), "__lines": _lines()}).drop("text")
    joined = split.join(dropped, "__text_hash", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__dropped")
    text = F.when(F.col("__dropped").isNull(), F.array_join("__lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("__lines")[i]), "\n")
    )
    added = {
        "text": text,
        "n_lines": F.size("__lines").cast("long"),
        "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
    }
    names = [*docs.columns, *(n for n in ("n_lines", "n_dropped") if n not in docs.columns)]
    return joined.select(*[added[n].alias(n) if n in added else F.col(n) for n in names])


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = FAN_IN) -> DataFrame:
    """``docs`` without the lines whose keys occur in at least ``min_docs`` of its rows.

    The documents enter the history in ``batches`` batches of about equal size.
    Lines with keys of under ``min_chars`` characters stay.  A null text counts
    as one empty line and comes back empty, as does a text that loses all its
    lines.  Repeated rows are documents of their own.  Columns named
    ``n_lines`` and ``n_dropped`` are replaced.
    """
    keys = stored(line_keys(docs, min_chars).withColumn("batch", F.pmod("text_hash", F.lit(batches))), "line-keys")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch))
    return drop_lines(docs, keys, stored(runs.common(min_docs), "common-lines"))
