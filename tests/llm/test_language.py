"""Languages are learnt, calibrated and told apart on texts that the model has not seen."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from adpulse.llm import language

# Made-up languages: syllables, some of which are shared.
SYLLABLES = {"aa": ["ta", "mi", "lo", "ne"], "bb": ["ta", "mi", "schu", "ber"], "cc": ["ñe", "lo", "rra", "ta"]}


def made_up(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 40)))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    langs = [rng.choice("aaaabc") * 2 for _ in range(900)]
    rows = [(i, made_up(rng, lang), lang, "old") for i, lang in enumerate(langs)]
    odd = [(900, None, "aa", "old"), (901, "", "aa", None), (902, "12 + 7!", None, "old"), (903, "Schuber", None, "old"), (None, "schuber", None, "old")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, confidence string")
    model = language.fit_languages(table.where("doc_id % 3 > 0"))
    got = language.identify_languages(table, model).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    right = [r.language == r.lang for r in held]
    assert np.mean(right) > 0.97
    assert abs(np.mean([r.confidence for r in held]) - np.mean(right)) < 0.05
    found = {r.text: r.language for r in got if r.doc_id is None or r.doc_id >= 900}
    assert found == {None: "und", "": "und", "12 + 7!": "und", "Schuber": "bb", "schuber": "bb"}
    assert (model.weights == 0).mean() > 0.5


def test_without_or_with_one_language(spark):
    table = spark.createDataFrame([(1, "ta mi", "aa"), (2, None, "bb"), (3, "x", None)], "doc_id long, text string, lang string")
    asked = lambda model: [tuple(r) for r in language.identify_languages(table, model).select("language", "confidence").collect()]
    assert asked(language.fit_languages(table)) == [("aa", 1.0), ("und", 0.0), ("aa", 1.0)]
    assert asked(language.fit_languages(table.limit(0))) == [("und", 0.0)] * 3


def test_pieces_of_a_long_text_count_every_gram(monkeypatch):
    text = "Añb cd" * 50
    whole = language.gram_counts(text)
    assert whole[1].sum() == 3 * len(text) - 3
    monkeypatch.setattr(language, "_PIECE", 7)
    pieces = language.gram_counts(text)
    assert all((a == b).all() for a, b in zip(whole, pieces))


def test_temperature_fits_the_share_of_right_labels():
    # Scores that claim near certainty but are right three times in four.
    scores = np.tile([8.0, 0.0], (400, 1))
    labels = np.array([0, 0, 0, 1] * 100)
    assert abs(language._softmax(scores[:1] / language.fit_temperature(scores, labels))[0, 0] - 0.75) < 0.01
    assert Counter(labels.tolist())[0] == 300
