"""The corpus pipeline: every stage on odd rows, and all of them in turn."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, small_dir, name, stage):
    out = stage(spark, odd_docs, small_dir)
    assert out.count() > 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == odd_docs.columns
    assert stage(spark, no_docs, small_dir).count() == 0


def test_pipeline_keeps_one_of_each_text(spark, small_dir, documents):
    out = corpus_pipeline.run(spark, small_dir)
    texts = {r.doc_id: "".join((r.text or "").split()) for r in documents.collect()}
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert kept and len({texts[d] for d in kept}) == len(kept)
    assert out.where("NOT round_trip").count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_go_row_by_row_whatever_their_ids(spark, small_dir, stage):
    river, town, field = (f"{name} lies far behind the old mill and its long wall" for name in ("The river", "A town", "One field"))
    rows = [(None, river), (None, river), (1, town), (1, town), (2, town), (2, field), (None, field), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted(map(tuple, stage(spark, docs, small_dir).collect()), key=str)
    assert kept == sorted([(None, river), (1, town), (2, field), (3, None)], key=str)


def test_rows_are_mixed_one_by_one_whatever_their_ids(spark, small_dir):
    # Made-up rows: each source has two rows under one id and two without any, all equally likely to be taken.
    rows = [(k, f"{source} {n} has some words", source) for source in "ab" for k in (None, 1) for n in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = Counter(r.source for r in corpus_pipeline.mix_sources(spark, docs, small_dir).collect())
    # Of 8 equal rows, a third goes to the first source and two thirds to the second.
    assert taken["a"] in (2, 3) and taken["b"] in (5, 6)
