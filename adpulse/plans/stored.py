"""A stored table kept as a base plus deltas, with a commit log.

Each batch writes only its own rows - a *delta*, one row per key touched - to
a fresh folder; then a log entry is written that names the base, every delta
and every batch applied so far.  Reading the table combines the base with the
deltas.  Every few batches the deltas are folded into a new base (compaction),
so a batch costs work in proportion to the batch, not to the whole table.

A reader (or a restarted job) trusts the newest log entry alone: a job that
stops after writing a delta but before logging it leaves an orphan folder that
is never read, and the batch is applied again.  Nothing is ever overwritten
or deleted.

Table parts are written by Spark; the log entries are small JSON files written
through Hadoop's FileSystem API (hidden temporary name, then rename), so the
root may be on any file system Spark can use - on a cluster, the shared
checkpoint folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.sources.files import HadoopFiles

DEFAULT_COMPACT_EVERY = 8


@dataclass(frozen=True)
class Commit:
    """One log entry: version, the base folder, delta folders and batches applied."""

    version: int
    base: str | None
    deltas: tuple[str, ...] = field(default_factory=tuple)
    batches: tuple[str, ...] = field(default_factory=tuple)


class StoredTable:
    """A keyed table under ``root``: base and deltas in Parquet, and a commit log.

    ``combine`` folds any union of base and delta rows into one row per key; it
    must be associative and commutative (sums, any-true, minimum, ...).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = DEFAULT_COMPACT_EVERY,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.combine = combine
        self.compact_every = compact_every
        self._files = HadoopFiles(spark, self.root)

    @property
    def log_dir(self) -> str:
        return f"{self.root}/log"

    def head(self) -> Commit | None:
        """The newest commit, or None for a table never written."""
        entries = sorted(n for n in self._files.names(self.log_dir) if n.endswith(".json"))
        if not entries:
            return None
        entry = json.loads(self._files.read_text(f"{self.log_dir}/{entries[-1]}"))
        return Commit(entry["version"], entry["base"], tuple(entry["deltas"]), tuple(entry["batches"]))

    def applied(self) -> set[str]:
        """Batches contained in the newest version."""
        head = self.head()
        return set(head.batches) if head else set()

    def _parts(self, head: Commit | None) -> DataFrame:
        paths = ([head.base] if head and head.base else []) + (list(head.deltas) if head else [])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, head: Commit | None = None) -> DataFrame:
        """The table at ``head`` (default: the newest version), one row per key."""
        head = head or self.head()
        return self.combine(self._parts(head))

    def _write(self, df: DataFrame, kind: str, version: int) -> str:
        path = f"{self.root}/{kind}/{version:012d}-{uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.parquet(path)
        return path

    def write_deltas(
        self, rows: DataFrame, key: str, keys: list[str] | None = None
    ) -> dict[str, str | None]:
        """Write the deltas of several batches in one job, partitioned by the batch column ``key``.

        Returns the folder of each batch's delta: for ``keys`` when given (None
        for a batch without rows), else for every batch the job wrote.  Rows are
        brought together by batch first, so that a batch has few files.
        """
        folder = f"{self.root}/delta/{uuid.uuid4().hex}"
        rows.select(key, *self.schema.fieldNames()).hint("rebalance", key).write.partitionBy(key).parquet(folder)
        prefix = f"{key}="
        present = {n[len(prefix):] for n in self._files.names(folder) if n.startswith(prefix)}
        wanted = keys if keys is not None else list(present)
        return {k: (f"{folder}/{prefix}{k}" if k in present else None) for k in wanted}

    def apply(self, delta: DataFrame, batches: list[str], head: Commit | None = None) -> Commit:
        """Add ``delta`` as the version after ``head`` (default: the newest).

        ``batches`` are all batches contained once this version is committed.
        """
        head = head or self.head()
        version = (head.version + 1) if head else 1
        return self.apply_written(self._write(delta, "delta", version), batches, head)

    def apply_written(
        self,
        delta: str | None,
        batches: list[str],
        head: Commit | None = None,
        last_in_run: bool = True,
    ) -> Commit:
        """Commit an already written delta folder (or none) as the version after ``head``.

        The deltas are compacted into a new base when they reach ``compact_every``
        at the last commit of a run, or four times that in the middle of one.
        """
        head = head or self.head()
        version = (head.version + 1) if head else 1
        base = head.base if head else None
        deltas = (list(head.deltas) if head else []) + ([delta] if delta else [])
        limit = self.compact_every if last_in_run else 4 * self.compact_every
        if len(deltas) >= limit:
            pending = Commit(version, base, tuple(deltas), ())
            base = self._write(self.read(pending), "base", version)
            deltas = []
        commit = Commit(version, base, tuple(deltas), tuple(sorted(batches)))
        entry = {"version": version, "base": base, "deltas": deltas, "batches": list(commit.batches)}
        self._files.write_text_atomically(f"{self.log_dir}/{version:012d}.json", json.dumps(entry))
        return commit
