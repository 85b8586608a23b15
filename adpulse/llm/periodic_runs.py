"""Stretches of text that repeat the same words over and over.

A run is a maximal stretch of words that repeats with some smallest period.  The
suffix trees of a document and of its reversal (Ukkonen's construction) tell how
far any two places agree to the right and to the left: that is the depth of the
lowest common ancestor of two leaves, looked up in constant time on the Euler
tour.  Every run contains a Lyndon word of its period, so it is enough to extend
the longest Lyndon word at each place, under both orders of the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import with_arrow_columns

MIN_LENGTH = 6
MIN_REPEATS = 4


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of ``symbols``, whose last one must occur only there.

    Returns the edges ``{node * width + first symbol: child}``, the start and end
    of the label above each node, and ``width``.  Node 0 is the root.
    """
    n, width = len(symbols), max(symbols) + 1
    edges: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node, edge, length, pending = 0, 0, 0, 0
    for i, symbol in enumerate(symbols):
        pending += 1
        inner = 0  # the node made last, which still lacks its suffix link
        while pending:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                size = min(end[child], i + 1) - start[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                at = start[child] + length
                if symbols[at] == symbol:
                    if inner:
                        link[inner] = node
                    length += 1
                    break
                split = len(start)
                start += [start[child], i]
                end += [at, n]
                link += [0, 0]
                edges[key] = split
                edges[split * width + symbol] = split + 1
                start[child] = at
                edges[split * width + symbols[at]] = child
                if inner:
                    link[inner] = split
                inner = split
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return edges, start, end, width


class CommonExtension:
    """How many symbols two suffixes share, in constant time, and the order of all suffixes."""

    def __init__(self, symbols: list[int]):
        edges, start, end, width = suffix_tree(symbols)
        n = len(symbols)
        children: list[list[int]] = [[] for _ in start]
        for key in sorted(edges, reverse=True):
            children[key // width].append(edges[key])
        # The Euler tour, of which the leaves and the shallowest node between two of them are kept.
        leaves, between = [], []
        turn, open_nodes = 0, [(0, 0)]
        while open_nodes:
            node, above = open_nodes.pop()
            depth = above + end[node] - start[node]
            turn = min(turn, above)
            if children[node]:
                open_nodes += [(child, depth) for child in children[node]]
            else:
                leaves.append(n - depth)
                between.append(turn)
                turn = n
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        # Level k holds the least depth among 2**k places of the tour.
        self.levels = [np.array(between, np.int32)]
        while 2 << (len(self.levels) - 1) <= n:
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shared symbols of the suffixes at ``a`` and at ``b``, which differ in every pair."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        shared = np.empty(len(low), np.int64)
        for k in np.unique(level):
            of = level == k
            shared[of] = np.minimum(self.levels[k][low[of]], self.levels[k][high[of] - (1 << k)])
        return shared


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or the number of places."""
    n = len(rank)
    following = [n] * n
    for i in range(n - 2, -1, -1):
        j = i + 1
        while j < n and rank[j] > rank[i]:
            j = following[j]
        following[i] = j
    return following


def _runs_of(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows of (start, length, period) in a sequence of numbers above 0."""
    n = len(symbols)
    ahead = CommonExtension([*symbols.tolist(), 0])
    back = CommonExtension([*symbols[::-1].tolist(), 0])
    found = []
    for rank in (ahead.rank, -ahead.rank):
        j = np.array(_next_smaller(rank[:n].tolist()))
        i = np.flatnonzero(j < n)
        j = j[i]
        # Place p is n - 1 - p in the reversal; the suffix there begins with the word before the root.
        start, end = i - back(n - i, n - j), j + ahead(i, j)
        found.append(np.stack([start, end - start, j - i], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]


def find_runs(words: list, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of (start, length, period), in order, of all runs with ``min_repeats`` (2 or more) periods.

    Every word of a run occurs at least ``min_repeats`` times in it.  So rarer
    words end all runs, and only the stretches between them need trees; within a
    stretch the same holds again.
    """
    numbers: dict = {}
    symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    places = np.arange(len(words))
    while len(places):
        stretch = np.cumsum(np.diff(places, prepend=places[0]) != 1)
        _, which, times = np.unique(stretch * len(numbers) + symbols[places], return_inverse=True, return_counts=True)
        kept = (times[which] >= min_repeats) & (np.bincount(stretch)[stretch] >= min_length)
        if kept.all():
            break
        places = places[kept]
    if not len(places):
        return np.empty((0, 3), np.int64)
    found = []
    for stretch in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1):
        runs = _runs_of(np.unique(symbols[stretch], return_inverse=True)[1] + 1, min_length, min_repeats)
        found.append(runs + [stretch[0], 0, 0])
    return np.concatenate(found)


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, the text that keeps one period of each run.

    Words are what ASCII white space separates; ``runs`` lists (start, length,
    period) in words, by start, then period.  A word is dropped if any run holds
    it after its first period, and one space joins the others.  Null and empty
    texts have no words, no runs and collapse to an empty text.  Columns with the
    names of the new ones are replaced.  Work and memory grow in proportion to a
    text and its logarithm; a text must fit in a task.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, runs, kept = [], [], []
        for text in batch.column("text"):
            words = (text.as_py() or "").encode().split()
            found = find_runs(words, min_length, min_repeats)
            if len(found):
                # +1 where a run's repeats begin, -1 behind their end.
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                stays = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                kept.append(b" ".join([words[i] for i in stays.tolist()]).decode())
            else:
                kept.append(b" ".join(words).decode())
            sizes.append(len(words))
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return [pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(kept, pa.string())]

    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_arrow_columns(docs, added, lambda: compute)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: how many runs its text has, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the first of equally long ones; its columns are null in
    texts without runs.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    ranked = F.transform(
        "runs",
        lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("place"), (-r["period"]).alias("rest")),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.place")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.rest")).alias("period"),
        F.expr("1000 * longest.length div -longest.rest").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
