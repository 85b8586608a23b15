"""Benchmark decontamination with an FM-index per shard of documents.

A *phrase* is a run of ``width`` consecutive words of a benchmark item (or the
whole item if it is shorter).  Each task indexes its documents shard by shard
and looks every phrase up by backward search; sampled suffix positions locate
the occurrences, and overlapping occurrences merge into removal spans.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  A word that occurs in no phrase ends every match, so a shard's
index holds only the runs of phrase words that are long enough for a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import with_arrow_columns
from adpulse.session import stored

WIDTH = 13
SHARD_WORDS = 1 << 20
BLOCK_WORDS = 1 << 20
SAMPLE_EVERY = 8

_KEEP = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_TO_WORDS = bytes(b if b in _KEEP else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8; a null text has none."""
    return text.encode().translate(_TO_WORDS).split() if text else []


class Phrases:
    """The distinct phrases of some benchmark items, as rows of word numbers (from 1)."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int):
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            for at in range(max(1, len(ids) - width + 1)):
                owners.setdefault(tuple(ids[at : at + width]), set()).add(number[name])
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for phrase in owners:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [
            (np.array(phrases, dtype=np.int64), [sorted(owners[p]) for p in phrases])
            for _, phrases in sorted(by_length.items())
        ]
        self.shortest = min(by_length, default=1)


class WaveletRanks:
    """A wavelet matrix: how often a symbol occurs before a position, for arrays of both."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for level in reversed(range(max(1, int(n_symbols).bit_length()))):
            bits = ((symbols >> level) & 1).astype(np.uint8)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for level, packed, before, zeros in self.levels:
            one = (symbol >> level) & 1 == 1
            moved = []
            for x in (start, at):
                mask = (np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[x >> 6] + np.bitwise_count(packed[x >> 6] & mask)
                moved.append(np.where(one, zeros + ones, x - ones))
            start, at = moved
        return at - start


class FmIndex:
    """FM-index over word numbers in which 0 separates the runs (and ends the last one)."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        n = len(text)
        separators = np.flatnonzero(text == 0)
        # Each separator sorts as a symbol of its own, so no comparison goes beyond a run.
        rank = text + len(separators)
        rank[separators] = np.arange(len(separators))
        step = 1
        while True:
            following = np.concatenate([rank[step:], np.zeros(min(step, n), dtype=np.int64)])[:n]
            key = rank * (n + n_symbols + 2) + following
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if rank[order[-1]] == n - 1:
                break
            step *= 2
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last, n_symbols)
        self.first_row = np.searchsorted(text[order], np.arange(n_symbols + 2))
        in_run = np.arange(n) - np.concatenate([[0], separators + 1])[np.searchsorted(separators, np.arange(n))]
        self.sampled = np.where(in_run % SAMPLE_EVERY == 0, np.arange(n), -1)[order]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``phrases``, position in the text) of every occurrence."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low = self.first_row[symbol] + self.ranks.rank(symbol, low)
            high = self.first_row[symbol] + self.ranks.rank(symbol, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        which = np.repeat(alive, counts)
        rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return which, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to a sampled position, counting the steps."""
        steps = np.zeros_like(rows)
        rows = rows.copy()
        walking = np.flatnonzero(self.sampled[rows] < 0)
        while len(walking):
            at = rows[walking]
            symbol = self.last[at]
            rows[walking] = self.first_row[symbol] + self.ranks.rank(symbol, at)
            steps[walking] += 1
            walking = walking[self.sampled[rows[walking]] < 0]
        return self.sampled[rows] + steps


def _shards(texts: Iterator[str | None], phrases: Phrases) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of whole documents: word counts, and for the indexed words their numbers, documents and places."""
    sizes: list[int] = []
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    held, number = 0, phrases.vocabulary.get

    def flush():
        joined = [np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (zip(*parts) if parts else ((), (), ()))]
        return (sizes, *joined)

    for text in texts:
        words = words_of(text)
        ids = np.fromiter((number(w, 0) for w in words), dtype=np.int64, count=len(words))
        edges = np.diff(np.concatenate([[0], ids != 0, [0]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = ends - starts >= phrases.shortest
        for start, end in zip(starts[long], ends[long]):
            parts.append(
                (np.append(ids[start:end], 0), np.full(end - start + 1, len(sizes)), np.arange(start, end + 1))
            )
            held += end - start + 1
        sizes.append(len(words))
        if held >= SHARD_WORDS:
            yield flush()
            sizes, parts, held = [], [], 0
    if sizes:
        yield flush()


def _annotate(texts: list[str | None], phrases: Phrases) -> list[tuple[int, int, list[str], list[dict[str, int]]]]:
    """Per text: words, words hit, names of the items found, merged spans."""
    out = []
    for sizes, symbols, docs, places in _shards(iter(texts), phrases):
        items: list[set[int]] = [set() for _ in sizes]
        change = np.zeros(len(symbols) + 1, dtype=np.int64)
        if len(symbols):
            index = FmIndex(symbols, len(phrases.vocabulary))
            for group, owners in phrases.groups:
                which, at = index.search(group)
                np.add.at(change, at, 1)
                np.add.at(change, at + group.shape[1], -1)
                for doc, phrase in set(zip(docs[at].tolist(), which.tolist())):
                    items[doc].update(owners[phrase])
        hit = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
        edges = np.diff(hit)
        spans: list[list[dict[str, int]]] = [[] for _ in sizes]
        for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            spans[docs[start]].append({"start": int(places[start]), "end": int(places[end - 1]) + 1})
        for size, found, merged in zip(sizes, items, spans):
            out.append(
                (size, sum(s["end"] - s["start"] for s in merged), [phrases.names[i] for i in sorted(found)], merged)
            )
    return out


def _phrase_blocks(benchmark: DataFrame, width: int) -> Iterator[Phrases]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words, so that what a task holds is bounded."""
    block: list[tuple[str, list[bytes]]] = []
    held = 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for name, text in rows.toLocalIterator():
        words = words_of(text)
        if words:
            block.append((name, words))
            held += len(words)
        if held >= BLOCK_WORDS:
            yield Phrases(block, width)
            block, held = [], 0
    yield Phrases(block, width)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans`` of the benchmark text found in them.

    ``docs`` needs a string column ``text``; ``benchmark`` has ``item_id`` and
    ``text``.  ``items`` lists the ids (as strings, sorted) of items with a
    phrase in the document; ``spans`` are the merged occurrences as word
    offsets, end exclusive; ``n_hit`` is their total length.

    Null and empty texts have no words and no hits; items without words match
    nothing; an item without an id counts under the empty id; repeated items
    count once.  Columns of ``docs`` with the new names are replaced.
    """
    added = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    spark = docs.sparkSession
    for number, phrases in enumerate(_phrase_blocks(benchmark, width)):
        shared = spark.sparkContext.broadcast(phrases)

        def prepare(shared=shared, first=number == 0):
            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                found = _annotate(batch.column("text").to_pylist(), shared.value)
                if not first:
                    earlier = zip(batch.column("earlier_items").to_pylist(), batch.column("earlier_spans").to_pylist())
                    found = [_merged(new, *old) for new, old in zip(found, earlier)]
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                return [pa.array([row[i] for row in found], type=kind) for i, kind in enumerate(kinds)]

            return compute

        if number:
            # A pass of its own for each block, so that a task holds one block at a time.
            docs = stored(docs, "benchmark-block")
            docs = docs.withColumnsRenamed({"items": "earlier_items", "spans": "earlier_spans"})
        docs = with_arrow_columns(docs, added, prepare)
        if number:
            docs = docs.drop("earlier_items", "earlier_spans")
    return docs


def _merged(new: tuple, items: list[str], spans: list[dict[str, int]]) -> tuple:
    """The findings of two benchmark blocks in one document, taken together."""
    size, _, more, others = new
    union: list[dict[str, int]] = []
    for span in sorted([*spans, *others], key=lambda s: s["start"]):
        if union and span["start"] <= union[-1]["end"]:
            union[-1]["end"] = max(union[-1]["end"], span["end"])
        else:
            union.append(dict(span))
    return size, sum(s["end"] - s["start"] for s in union), sorted({*items, *more}), union


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """True where benchmark text makes up at least a twentieth of a document's words."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))
