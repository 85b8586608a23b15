"""Language-model scoring with a probabilistic suffix tree over words.

A state of the tree is a context of the last 0, 1 or 2 words.  The empty
context, the root, knows every word of the corpus.  A longer context becomes a
candidate when it is followed by some word ``MIN_COUNT`` times, and stays if the
next-word distribution diverges from that of its parent (the context without
its oldest word) by more than chance.  A text is scored by the longest state
that ends its history at each word, smoothed with the shorter ones.

The least count is the same for every corpus, so the tree grows with it and is
kept as a table.  Each word, pair and triple of words adds a term of its own to
a text's log probability; scoring therefore is a join of the texts' n-grams with
that table.  The most frequent n-grams, which most texts share, are held by
every task, so that none of them is a hot key of the join.

N-grams are known by 64-bit hashes; two different ones share a hash with a
chance of 5e-20 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adpulse.llm.common import with_arrow_columns
from adpulse.session import stored

MIN_COUNT = 8
PRIOR = 4.0
# Log-likelihood gain that a context must bring for each next word it stores.
GAIN_PER_WORD = 6.0
# N-grams that every task holds; the others are joined.
HELD_GRAMS = 1 << 20
_CACHED_WORDS = 1 << 18
# Bytes of text worked on at once, which bounds a task's memory.
_PIECE_BYTES = 1 << 20
_FILTER_BITS = 30
_SEGMENT_BITS = 8
# The context of a single word.
_ROOT = 0


def _words(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


def _key(word: bytes) -> int:
    """The word's XXH64 as a signed number."""
    value = xxhash.xxh64_intdigest(word, 42)
    return value - (1 << 64) if value >> 63 else value


# No word holds white space.
_BEGIN, _END = _key(b" "), _key(b"\n")


class _Keys(dict):
    """Keys of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = _key(word)
        return key


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``_PIECE_BYTES`` of ``text``; a longer text is in one piece."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            piece = np.cumsum(sizes, dtype=np.int64) // _PIECE_BYTES
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
                yield batch.slice(start, end - start)


def _encode(texts: pa.Array, keys: _Keys) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, with a begin and an end around each text, and the number of keys per text."""
    parts = [np.zeros(0, np.int64)]
    for text in texts:
        words = _words(text.as_py())
        part = np.empty(len(words) + 2, np.int64)
        part[0], part[-1] = _BEGIN, _END
        part[1:-1] = np.fromiter(map(keys.__getitem__, words), np.int64, len(words))
        parts.append(part)
    if len(keys) > _CACHED_WORDS:
        keys.clear()
    return np.concatenate(parts), np.array([len(part) for part in parts[1:]], np.int64)


def _gram(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Keys of n-grams, from those of all their words but the last and of all but the first."""
    x = context.view(np.uint64) * np.uint64(0x9E3779B185EBCA87) + shorter.view(np.uint64)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


class GramFilter:
    """A bit per hash value: tells of most keys outside a set that they are not in it, and errs on no member."""

    def __init__(self, keys: DataFrame):
        """From the column ``code``; about eight bits a key, until the filter has its full size."""
        bits = min(_FILTER_BITS, max(16, (8 * keys.count()).bit_length()))
        self.shift = np.uint64(64 - bits)
        inner = bits - _SEGMENT_BITS

        def fill(rows: pa.Table) -> pa.Table:
            place = rows["code"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            flags = np.zeros(1 << inner, bool)
            flags[place & np.uint64((1 << inner) - 1)] = True
            return pa.table({"segment": [int(place[0]) >> inner], "flags": pa.array([np.packbits(flags).tobytes()], pa.binary())})

        segment = F.shiftrightunsigned("code", 64 - _SEGMENT_BITS).alias("segment")
        filled = keys.select("code", segment).groupBy("segment").applyInArrow(fill, "segment long, flags binary")
        self.flags = np.zeros((1 << _SEGMENT_BITS, (1 << inner) // 8), np.uint8)
        for row in filled.toLocalIterator():
            self.flags[row.segment] = np.frombuffer(row.flags, np.uint8)
        self.flags = self.flags.ravel()

    def may_hold(self, codes: np.ndarray) -> np.ndarray:
        place = codes.view(np.uint64) >> self.shift
        return (self.flags[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _count(texts: DataFrame, pairs: GramFilter | None = None) -> DataFrame:
    """``context``, ``shorter`` and count ``n`` of every word and word pair; given the frequent pairs, of triples of them."""
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pairs = _Keys(), shared.value
        for batch in _pieces(batches):
            codes, _ = _encode(batch.column("text"), keys)
            inside = codes[1:] != _BEGIN
            context, shorter = codes[:-1][inside], codes[1:][inside]
            if pairs is None:
                words, n = np.unique(shorter, return_counts=True)
                yield _counted(np.full(len(words), _ROOT), words, n)
            else:
                pair = _gram(context, shorter)
                frequent = pairs.may_hold(pair)
                # Two pairs in a row are a triple, unless a text ends between them.
                inside = frequent[:-1] & frequent[1:] & (context[1:] != _BEGIN)
                context, shorter = pair[:-1][inside], pair[1:][inside]
            _, first, n = np.unique(_gram(context, shorter), return_index=True, return_counts=True)
            yield _counted(context[first], shorter[first], n)

    counted = texts.select("text").mapInArrow(run, "context long, shorter long, n long")
    return counted.groupBy("context", "shorter").agg(F.sum("n").alias("n"))


def _counted(context: np.ndarray, shorter: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (context, shorter, n)], names=["context", "shorter", "n"])


def _with_codes(grams: DataFrame) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        context, shorter = (batch.column(name).to_numpy() for name in ("context", "shorter"))
        return [pa.array(np.where(context == _ROOT, shorter, _gram(context, shorter)))]

    return with_arrow_columns(grams, "code long", lambda: compute)


def _level(grams: DataFrame, contexts: DataFrame, lower: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test the contexts of ``grams`` against their parents and keep those that diverge.

    ``contexts``: ``code`` and count ``n`` of each context.  ``lower``: log
    probability ``value`` of the last word of each shorter gram (``code``).
    Gives ``grams`` with the ``value`` of their last word and what it ``adds`` to
    that of the shorter gram and the context's rest; and the states kept, by
    ``code``, with their ``rest``: what they add for any next word.
    """
    known = stored(grams.join(lower.select(F.col("code").alias("shorter"), F.col("value").alias("parent")), "shorter"), "followers")
    held = known.groupBy("context").agg(F.sum("n").alias("held"))
    held = held.join(contexts.select(F.col("code").alias("context"), F.col("n").alias("total")), "context")
    # What is not stored, and a small prior, are spread as in the parent.
    spread = F.col("total") - F.col("held") + F.lit(PRIOR)
    rest = F.log(spread / (F.col("total") + F.lit(PRIOR)))
    held = held.select("context", "total", spread.alias("spread"), rest.alias("rest"))
    value = F.log((F.col("n") + F.exp("parent") * F.col("spread")) / (F.col("total") + F.lit(PRIOR)))
    valued = stored(known.join(held, "context").withColumn("own", value), "tested-followers")
    gained = valued.groupBy("context").agg(
        F.sum(F.col("n") * (F.col("own") - F.col("parent")) - F.lit(GAIN_PER_WORD)).alias("gain"),
        F.max("rest").alias("rest"),
        F.max((F.col("spread") - F.lit(PRIOR)) * F.col("rest")).alias("lost"),
    )
    states = stored(gained.where(F.col("gain") + F.col("lost") > 0).select("context", "rest"), "states")
    joined = valued.drop("rest").join(states, "context", "left")
    is_state = F.col("rest").isNotNull()
    values = joined.select(
        "code",
        "n",
        F.when(is_state, F.col("own")).otherwise(F.col("parent")).alias("value"),
        F.when(is_state, F.col("own") - F.col("parent") - F.col("rest")).otherwise(0.0).alias("adds"),
    )
    return stored(values, "values"), states.withColumnRenamed("context", "code")


@dataclass
class SuffixTree:
    """The tree as a table of n-grams.

    ``grams`` has per n-gram its ``code``, count ``n``, the ``base`` of a single
    word (log of its count plus one; null for pairs and triples), what the n-gram
    ``adds`` at its last word, and the ``rest`` it adds at the next one.
    """

    grams: DataFrame
    n_tokens: int
    n_words: int

    @property
    def log_total(self) -> float:
        return float(np.log(self.n_tokens + self.n_words + 1))


def fit_suffix_tree(texts: DataFrame) -> SuffixTree:
    """Fit on every row of ``texts`` (column ``text``; null and empty texts are a mere end).

    All words are stored, and the pairs and triples that occur ``MIN_COUNT``
    times.  An empty table gives a tree for which every word is new.
    """
    frequent = (F.col("context") == _ROOT) | (F.col("n") >= MIN_COUNT)
    counts = stored(_with_codes(_count(texts).where(frequent)), "word-counts")
    words = counts.where(F.col("context") == _ROOT).select("code", "n")
    pairs = counts.where(F.col("context") != _ROOT)
    n_tokens, n_words, n_texts = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("code") == _END, F.col("n"))), F.lit(0))
    ).first()
    triples = stored(_with_codes(_count(texts, GramFilter(pairs)).where(F.col("n") >= MIN_COUNT)), "triple-counts")

    tree = SuffixTree(words, n_tokens, n_words)
    begin = texts.sparkSession.range(1).select(F.lit(_BEGIN).alias("code"), F.lit(n_texts).cast("long").alias("n"))
    root = words.withColumn("value", F.log(F.col("n") + F.lit(1.0)) - F.lit(tree.log_total))
    pair_values, word_states = _level(pairs, words.unionByName(begin), root)
    triple_values, pair_states = _level(triples, pairs, pair_values)

    no_base, nothing = F.lit(None).cast("double").alias("base"), F.lit(0.0)
    rest = F.coalesce("rest", nothing).alias("rest")
    parts = [
        words.join(word_states, "code", "left").select("code", "n", F.log(F.col("n") + F.lit(1.0)).alias("base"), nothing.alias("adds"), rest),
        begin.join(word_states, "code").select("code", "n", no_base, nothing.alias("adds"), rest),
        pair_values.join(pair_states, "code", "left").select("code", "n", no_base, "adds", rest),
        triple_values.select("code", "n", no_base, "adds", nothing.alias("rest")),
    ]
    grams = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    tree.grams = stored(grams.where("base is not null or adds <> 0 or rest <> 0"), "suffix-tree")
    return tree


def _least_held(grams: DataFrame) -> int:
    """The least count from which on at most ``HELD_GRAMS`` n-grams are left."""
    # Counts in steps of a quarter of an octave, so that there are few of them.
    steps = grams.groupBy(F.floor(F.log2(F.col("n")) * 4).alias("step")).count().collect()
    left, least = HELD_GRAMS, 2**63 - 1
    for row in sorted(steps, key=lambda row: -row.step):
        left -= row["count"]
        if left < 0:
            break
        least = int(np.ceil(2 ** (row.step / 4) - 1e-6))
    return least


def score_texts(docs: DataFrame, tree: SuffixTree, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text and its end in the
    tree, ``base_score`` that of its words taken alone; ``n_known`` counts the
    tokens seen in training.  A null text is empty.  Repeated rows stay.
    """
    weights = tree.grams.select(
        "code", "n", F.col("base").isNotNull().cast("long").alias("known"), F.coalesce("base", F.lit(0.0)).alias("base"), (F.col("adds") + F.col("rest")).alias("more")
    )
    least = _least_held(weights)
    held = weights.where(F.col("n") >= least).toArrow().sort_by("code")
    joined = weights.where(F.col("n") < least)
    # A last entry without weight stands for every n-gram that is not held.
    columns = [np.append(held[name].to_numpy(), 0) for name in ("known", "base", "more")]
    shared = docs.sparkSession.sparkContext.broadcast((held["code"].to_numpy(), columns, GramFilter(joined)))
    code, row, *figures = StructType.fromDDL("code long, row long, n_tokens long, held_known long, held_base double, held_more double")
    schema = StructType([code, row, StructField("of", docs.schema[key].dataType), *figures])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = _Keys()
        codes, columns, others = shared.value
        for batch in _pieces(batches):
            tokens, sizes = _encode(batch.column("text"), keys)
            text = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.zeros(len(sizes)) for _ in columns]
            owners, left = [], []
            grams = tokens
            for length in range(3):
                if length:
                    same = text[length:] == text[:-length]
                    # Each n-gram stands at its first word; those that run over a text's end are never looked up.
                    grams = _gram(grams[:-1], grams[1:])
                    wanted, owner = grams[same], text[length:][same]
                else:
                    wanted, owner = grams, text
                distinct, of = np.unique(wanted, return_inverse=True)
                at = np.searchsorted(codes, distinct)
                found = np.zeros(len(distinct), bool)
                found[at < len(codes)] = codes[at[at < len(codes)]] == distinct[at < len(codes)]
                at[~found] = len(codes)
                for total, column in zip(sums, columns):
                    total += np.bincount(owner, weights=column[at][of], minlength=len(sizes))
                asked = (~found & others.may_hold(distinct))[of]
                owners.append(owner[asked])
                left.append(wanted[asked])
            rows = batch.column("row").to_numpy()
            # One row for each text, under a key of its own that spreads evenly and is no n-gram's ...
            own = np.fromiter((_key(b" %d" % row) for row in rows), np.int64, len(rows))
            figures = [batch.column(key), *map(pa.array, (sizes - 1, sums[0].astype(np.int64), *sums[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(rows), *figures], names=names)
            # ... and one for each of its n-grams that the tree may know and the task does not hold.
            owner, code = np.concatenate(owners), np.concatenate(left)
            empty = [pa.nulls(len(code), figure.type) for figure in figures]
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(rows[owner]), *empty], names=names)

    rows = docs.select(key, "text").withColumn("row", F.monotonically_increasing_id())
    parts = rows.mapInArrow(run, schema)
    summed = parts.join(joined, "code", "left").groupBy("row").agg(
        F.max("of").alias(key),
        F.sum("n_tokens").alias("n_tokens"),
        *(F.sum(F.coalesce(name, f"held_{name}")).alias(name) for name in ("known", "base", "more")),
    )
    ten = F.lit(float(np.log(10)))
    base = F.col("base") - F.col("n_tokens") * F.lit(tree.log_total)
    return summed.select(
        key,
        "n_tokens",
        F.col("known").alias("n_known"),
        (base / ten).alias("base_score"),
        ((base + F.col("more")) / ten).alias("score"),
    )
