"""Benchmark text is found exactly where a direct search finds it."""

from __future__ import annotations

import random
import re

import pytest

from adpulse.llm import decontamination
from adpulse.llm.decontamination import Phrases, _annotate, find_benchmark_text, is_contaminated

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def searched(text, items, width):
    """(words, words hit, item ids) by comparing every window at every place."""
    words = plain_words(text)
    hit, found = set(), set()
    for name, item in items:
        phrase = plain_words(item)
        for at in range(max(1, len(phrase) - width + 1)) if phrase else ():
            window = phrase[at : at + width]
            for start in range(len(words) - len(window) + 1):
                if words[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("seed", range(6))
def test_index_agrees_with_direct_search(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 60)
    rng = random.Random(seed)
    make = lambda n: " ".join(rng.choice(["a", "B", "cé", "d-1", "x", "y"][: 3 + seed % 4]) for _ in range(n))
    items = [(str(i), make(rng.randrange(0, 12))) for i in range(8)]
    texts = [make(rng.randrange(0, 60)) for _ in range(20)] + [None, "", items[0][1], "É é"]
    found = _annotate(texts, Phrases([(n, decontamination.words_of(t)) for n, t in items if t], 4))
    assert [(size, hit, names) for size, hit, names, _ in found] == [searched(t, items, 4) for t in texts]


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 5)
    items = [(1, "one two three four"), (None, "five six seven"), (10, "three four five six"), (2, None), (2, "")]
    docs = [(1, "zero one two three four five six seven", "x"), (2, None, None), (2, None, None), (3, "Six! SEVEN", "y")]
    found = find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"),
        width=3,
    )
    rows = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), tuple(map(tuple, r.spans))) for r in found.collect()}
    assert rows == {(1, 8, 7, ("", "1", "10"), ((1, 8),)), (2, 0, 0, (), ()), (3, 2, 0, (), ())}
    assert found.count() == 4
    assert [r.doc_id for r in found.where(is_contaminated()).collect()] == [1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(docs, none).first().n_hit == 0
    assert find_benchmark_text(docs.limit(0), none).count() == 0
