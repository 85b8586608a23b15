"""Documents with columns named like the working columns of the text operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import line_dedup, mixing, toxicity

from .prose import prose
from .test_corpus_pipeline import documents

NAMES = (
    "dropped text_hash keys line threshold copies place budget bucket size target source_size id toxic rank trains "
    "toxicity n_words n_hit items spans component_id fingerprint row"
).split()


@pytest.fixture
def tables(spark):
    """The same documents without and with the extra columns."""
    rows = [(i, f"{prose(i)}\nshared line", "ab"[i % 2]) for i in range(30)] + [(None, None, None)]
    plain = documents(spark, rows)
    return plain, plain.withColumns({name: F.lit(f"own {name}") for name in NAMES})


def rows_of(df, names):
    return sorted((tuple(row) for row in df.select(*names).collect()), key=repr)


def test_common_lines(tables):
    plain, crowded = (line_dedup.drop_common_lines(docs) for docs in tables)
    assert rows_of(plain, plain.columns) == rows_of(crowded, plain.columns)
    assert {r.dropped + r.text_hash for r in crowded.collect()} == {"own droppedown text_hash"}


def test_source_mix(tables):
    plain, crowded = (mixing.mix_sources(docs) for docs in tables)
    assert rows_of(plain, plain.columns) == rows_of(crowded, plain.columns)
    assert {r.threshold for r in crowded.collect()} == {"own threshold"}


def test_toxicity_model(tables):
    labels = tables[0].select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    plain, crowded = (toxicity.fit_toxicity(docs, labels) for docs in tables)
    assert plain.score(prose(1)) == crowded.score(prose(1))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_documents_own_columns(spark, tables, folder, name):
    plain, crowded = (dict(corpus_pipeline.STAGES)[name](spark, docs, folder) for docs in tables)
    assert crowded.columns == tables[1].columns
    assert rows_of(plain, plain.columns) == rows_of(crowded, plain.columns)
    assert all(row[n] == f"own {n}" for row in crowded.collect() for n in NAMES)
