"""The stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

from .prose import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows], COLUMNS)


def test_one_document_of_each_group_stays_even_if_ids_repeat(spark, folder):
    rows = [(5, prose(1), "a"), (5, prose(2), "a"), (3, prose(2), "b"), (None, prose(2), None), (7, prose(3), "a")]
    rows += [(7, prose(3), "a"), (None, prose(4), "a"), (None, prose(4), "a"), (8, None, None), (9, "", "a")]
    kept = STAGES["near_duplicates"](spark, documents(spark, rows), folder)
    assert kept.schema == documents(spark, rows).schema
    want = [(5, prose(1)), (3, prose(2)), (7, prose(3)), (None, prose(4)), (8, None)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_filters_keep_clean_documents(spark, folder):
    copied = f"{prose(1, 30)} {prose('item', 20)}"
    docs = documents(spark, [(1, copied, "a"), (2, prose(2), "a"), (2, prose(2), "a"), (None, None, None), (4, "", "b")])
    assert STAGES["toxicity"](spark, docs, folder).count() == 5
    clean = STAGES["decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id for r in clean.collect()), key=str) == [2, 2, 4, None]


def test_all_stages_run_in_turn(spark, folder):
    rows = [(i, prose(i), "abc"[i % 3]) for i in range(60)] + [(3, prose(3), "a"), (None, None, None), (99, "", None)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents(spark, rows).columns, "shard", "grown_shard"]
    got = result.collect()
    assert {r.text for r in got} <= {text for _, text, _ in rows}
    assert all(0 <= r.shard < 16 and r.grown_shard in (r.shard, 16) for r in got)
    # Sources of equal size weigh 1, 2 and 3.
    taken = [sum(r.source == source for r in got) for source in "abc"]
    assert [abs(n - want) <= 1 for n, want in zip(taken, (10, 20, 30))] == [True] * 3


def test_no_documents_give_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
