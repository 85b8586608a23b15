"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF weights of their n-grams of one to three characters, hashed
into a fixed number of buckets.  How many texts hold each bucket is counted over
all learnt documents.  A multinomial model is fitted on a bounded sample of them
by follow-the-regularised-leader with elastic-net penalties, which leaves the
weights of uninformative buckets at zero; one temperature, fitted on sampled
texts that the model has not seen, calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import with_arrow_columns

BUCKET_BITS = 16
SAMPLE_ROWS = 1000
EPOCHS = 3
RATE, SMOOTHING = 0.5, 1.0
L1, L2 = 0.002, 0.001
UNKNOWN = "und"
# Characters of a text that are hashed at a time.
_PIECE = 1 << 20
_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of a whole text in lower case, and how often each occurs."""
    text = (text or "").lower()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for at in range(0, len(text), _PIECE):
        # Two more characters complete the n-grams that begin in this piece.
        part = np.frombuffer(text[at : at + _PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        gram = np.zeros(len(part), np.uint32)
        for size, mix in enumerate(_MIX):
            if len(part) <= size:
                break
            gram = (gram[: len(part) - size] + part[size:] + np.uint32(1)) * mix
            gram ^= gram >> 15
            counts += np.bincount(gram[:_PIECE] >> (32 - BUCKET_BITS), minlength=len(counts))
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def _weights(buckets: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights of unit length."""
    weights = (1 + np.log(counts)) * rarity[buckets]
    return weights / max(np.sqrt(weights @ weights), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """FTRL-proximal multinomial logistic regression: one step per text, weights read off the summed gradients."""

    def __init__(self, features: int, classes: int):
        self.summed = np.zeros((features, classes))
        self.squares = np.zeros((features, classes))

    def weights(self, rows: np.ndarray | slice) -> np.ndarray:
        summed = self.summed[rows]
        shrunk = np.sign(summed) * np.maximum(np.abs(summed) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.squares[rows])) / RATE + L2)

    def learn(self, buckets: np.ndarray, x: np.ndarray, label: int) -> None:
        weights = self.weights(buckets)
        error = _softmax(x @ weights)
        error[label] -= 1
        gradient = x[:, None] * error
        squares = self.squares[buckets]
        grown = squares + gradient**2
        self.summed[buckets] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / RATE * weights
        self.squares[buckets] = grown


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest, between 1/50 and 50."""
    places = np.arange(len(labels))

    def loss(log_temperature: float) -> float:
        return -np.log(_softmax(scores / np.exp(log_temperature))[places, labels] + 1e-300).mean()

    low, high = -np.log(50), np.log(50)
    for _ in range(40):  # the loss has one minimum: narrow it down by thirds
        third = (high - low) / 3
        low, high = (low, high - third) if loss(low + third) <= loss(high - third) else (low + third, high)
    return float(np.exp((low + high) / 2))


@dataclass
class LanguageModel:
    """Languages in order, each bucket's rarity and weights per language, and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str | None) -> np.ndarray:
        buckets, counts = gram_counts(text)
        return _weights(buckets, counts, self.rarity) @ self.weights[buckets]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language (the first of equals) and its probability."""
        chances = _softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _texts_per_bucket(docs: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many hold each bucket; tasks add up before they shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The place behind the buckets counts the texts.
        held = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                held[gram_counts(text.as_py())[0]] += 1
            held[-1] += batch.num_rows
        buckets = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(held[buckets])], names=["bucket", "texts"])

    counted = docs.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    table = counted.toArrow()  # at most one row per bucket
    held = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    held[table["bucket"].to_numpy()] = table["texts"].to_numpy()
    return int(held[-1]), held[:-1]


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn the values of ``lang`` from ``text``; rows in which either is null are ignored.

    The weights are fitted on at most ``sample_rows`` texts of each language,
    drawn by a hash of the text; every fifth serves for the temperature.  The rarity of n-grams comes from all
    rows.  Without usable rows the model knows no language.
    """
    usable = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    n, held = _texts_per_bucket(usable)
    rarity = np.log((1 + n) / (1 + held)) + 1
    model = LanguageModel(languages, rarity, np.zeros((len(rarity), len(languages))))
    if len(languages) < 2:
        return model
    # Ranks are only needed among the texts whose hash may be low enough.
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / (1 << 32)
    enough = F.create_map(*(F.lit(part) for lang, n in sizes.items() for part in (lang, 4 * sample_rows / n)))
    likely = usable.withColumn("place", place).where(F.col("place") < enough[F.col("lang")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = likely.withColumn("rank", rank).where(F.col("rank") <= sample_rows)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [gram_counts(text.as_py()) for text in batch.column("text")]
        return [pa.array([part[i] for part in found], pa.list_(pa.int64())) for i in range(2)]

    grams = with_arrow_columns(sample, "buckets array<long>, counts array<long>", lambda: compute)
    rows = grams.select("lang", "rank", "buckets", "counts").orderBy("rank", "lang").toArrow()
    labels = np.array([languages.index(lang) for lang in rows["lang"].to_pylist()])
    texts = []
    for buckets, counts in zip(rows["buckets"], rows["counts"]):
        buckets = buckets.values.to_numpy()
        texts.append((buckets, _weights(buckets, counts.values.to_numpy(), rarity)))
    kept_back = rows["rank"].to_numpy() % 5 == 0
    learner = FollowTheLeader(len(rarity), len(languages))
    for _ in range(EPOCHS):
        for i in np.flatnonzero(~kept_back):
            learner.learn(*texts[i], labels[i])
    model.weights = learner.weights(slice(None))
    if kept_back.any():
        scores = np.array([texts[i][1] @ model.weights[texts[i][0]] for i in np.flatnonzero(kept_back)])
        model.temperature = fit_temperature(scores, labels[kept_back])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language`` and ``confidence``, its probability from 0 to 1, of the whole ``text``.

    Null texts, texts without a letter and all texts under a model that knows no
    language are ``und`` with confidence 0.  Columns with the names of the new
    ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        found = [known.predict(text.as_py()) if known.languages else (UNKNOWN, 0.0) for text in batch.column("text")]
        return [pa.array([lang for lang, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())]

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return with_arrow_columns(docs, "language string, confidence double", lambda: compute).withColumns(
        {
            "language": F.when(readable, F.col("language")).otherwise(UNKNOWN),
            "confidence": F.when(readable, F.col("confidence")).otherwise(0.0),
        }
    )
