"""Toxicity by class-conditional Kneser-Ney models of how words are spelled.

Two models, one of toxic and one of ordinary text, give the probability of each
character of a word after the three before it.  Both back off to the same
shorter contexts, whose Kneser-Ney continuation counts come from all text, so
rare expressions cancel out and only well-attested differences count.  A
document's log-likelihood ratio per word, calibrated on labelled documents that
the models have not seen, is its score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import with_arrow_columns
from adpulse.session import stored

ORDER = 4
DISCOUNT = 0.75
CLASS_DISCOUNT = 3
SAMPLE_ROWS = 4000
THRESHOLD = 0.3
_CACHED_WORDS = 1 << 20
_START, _END = b"\x01", b"\x02"


def _grams(word: bytes) -> list[bytes]:
    """Each byte of a word (and its end) with the ``ORDER - 1`` bytes before it."""
    padded = _START * (ORDER - 1) + word + _END
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


class SharedBackoff:
    """Interpolated Kneser-Ney over contexts below the full order, from the distinct grams of all classes."""

    def __init__(self, grams: set[bytes]):
        self.levels: list[tuple[Counter, Counter, Counter]] = []
        for _ in range(ORDER - 1):
            # How many different bytes precede each shorter gram.
            before = Counter(gram[1:] for gram in grams)
            total, kinds = Counter(), Counter()
            for gram, n in before.items():
                total[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            self.levels.append((before, total, kinds))
            grams = set(before)

    def probability(self, gram: bytes) -> float:
        """Of the last byte of a gram after the others."""
        p = 1 / 256
        for before, total, kinds in reversed(self.levels):
            short = gram[len(gram) - len(next(iter(before))) :]
            if n := total.get(short[:-1]):
                p = (max(before.get(short, 0) - DISCOUNT, 0) + DISCOUNT * kinds[short[:-1]] * p) / n
        return p


class ClassRatio:
    """Log-likelihood ratio of toxic to ordinary text, per word."""

    def __init__(self, words: list[tuple[bytes, int, int]]):
        """``words``: each word with its count in ordinary and in toxic text."""
        counts = (Counter(), Counter())
        for word, *seen in words:
            for gram in _grams(word):
                for count, n in zip(counts, seen):
                    count[gram] += n
        shared = SharedBackoff(set(counts[0])) if words else None
        # Per context: all its counts, and the part that goes to the shared backoff
        # (a count of one is added, so a context that a class lacks is backoff alone).
        totals, backoffs = (Counter(), Counter()), (Counter(), Counter())
        for count, total, backoff in zip(counts, totals, backoffs):
            for gram, n in count.items():
                total[gram[:-1]] += n
                backoff[gram[:-1]] += min(n, CLASS_DISCOUNT)

        def ratio(gram: bytes, p: float) -> float:
            ordinary, toxic = (
                (max(count[gram] - CLASS_DISCOUNT, 0) + (backoff[gram[:-1]] + 1) * p) / (total[gram[:-1]] + 1)
                for count, total, backoff in zip(counts, totals, backoffs)
            )
            return math.log(toxic / ordinary)

        self.seen = {gram: ratio(gram, shared.probability(gram)) for gram in counts[0]}
        # For a byte new to a context the shared probability cancels out.
        self.unseen = {context: ratio(context + b"\x00", 1.0) for context in totals[0]}
        self.of_word: dict[bytes, float] = {}

    def word(self, word: bytes) -> float:
        return sum(self.seen.get(gram, self.unseen.get(gram[:-1], 0.0)) for gram in _grams(word))

    def text(self, text: str | None) -> float:
        """Mean over the words of a text; 0 without words."""
        words = text.encode().lower().split() if text else []
        known = self.of_word
        if len(known) > _CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return sum(map(known.__getitem__, words)) / len(words) if words else 0.0


def _calibrated(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on one input: (intercept, slope), lightly regularised."""
    inputs = np.stack([np.ones_like(x), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - np.array([0, 1e-3]) * beta
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + np.diag([1e-6, 1e-3])
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


class ToxicityModel:
    """A fitted :class:`ClassRatio` with its calibration."""

    def __init__(self, ratio: ClassRatio, intercept: float, slope: float):
        self.ratio, self.intercept, self.slope = ratio, intercept, slope

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        x = self.intercept + self.slope * self.ratio.text(text)
        return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` toxic and three times as many ordinary documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null in either
    are ignored).  The sample is drawn by a hash of the id.  Equally many
    documents of each class train the models; the others calibrate the score.  Without labels of both classes every text scores 0.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("id"), "toxic")
    usable = usable.withColumn("place", F.xxhash64("id"))
    sizes = {row.toxic: row["count"] for row in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(ClassRatio([]), -math.inf, 0.0)
    rows = min(sample_rows, *sizes.values())
    chosen = [usable.where(F.col("toxic") == t).orderBy("place", "id").limit(n) for t, n in ((0, 3 * rows), (1, rows))]
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy("place", "id"))
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]).withColumn("rank", rank))
    # Equally much of both classes trains the models; the rest calibrates.  Going by
    # rank, two labels of a class are enough for it to be in both parts.
    trains = F.when(F.col("toxic") == 1, F.col("rank") % 5 != 2).otherwise((F.col("rank") % 15).isin(1, 5, 9, 13))
    found = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id"))
    sample = stored(found.select("text", "toxic", trains.alias("trains")), "toxicity-sample")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(text.encode().lower().split() if text else [])
            words = list({**seen[0], **seen[1]})
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array([n[w] for w in words], pa.int64()) for n in seen)],
                names=["word", "ordinary", "toxic"],
            )

    words = (
        sample.where("trains")
        .mapInArrow(count_words, "word binary, ordinary long, toxic long")
        .groupBy("word")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .orderBy("word")
        .toArrow()
    )
    counted = zip(words["word"].to_pylist(), words["ordinary"].to_pylist(), words["toxic"].to_pylist())
    ratio = ClassRatio(list(counted))
    model = docs.sparkSession.sparkContext.broadcast(ratio)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([model.value.text(t.as_py()) for t in batch.column("text")], pa.float64())]

    held = with_arrow_columns(sample.where("not trains"), "ratio double", lambda: compute).select("ratio", "toxic").toArrow()
    x, y = held["ratio"].to_numpy(), held["toxic"].to_numpy().astype(float)
    if len(set(y.tolist())) < 2:
        # Without evidence, a text is as likely toxic as a labelled one.
        return ToxicityModel(ratio, math.log(sizes[1] / sizes[0]), 1.0)
    # Each class counts as often as it is among all labels, however evenly it was sampled.
    weight = np.where(y == 1, sizes[1] / (y == 1).sum(), sizes[0] / (y == 0).sum())
    return ToxicityModel(ratio, *_calibrated(x, y, weight * len(y) / weight.sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of the whole ``text``.

    Null and empty texts score as texts without evidence.  A column named
    ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shared.value.score(t.as_py()) for t in batch.column("text")], pa.float64())]

    return with_arrow_columns(docs, "toxicity double", lambda: compute)
