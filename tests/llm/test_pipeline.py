"""The corpus pipeline over a table with nulls and copies."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_only_remove_rows_and_the_last_one_mixes(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test-stage")
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        assert 0.5 * before < kept.count() < docs.count(), name
        docs = kept
    mixed = corpus_pipeline.mix_sources(spark, docs, odd_dir)
    assert mixed.join(docs, "doc_id", "left_anti").count() == 0
    assert mixed.select("source").distinct().count() == docs.select("source").distinct().count()


def test_near_copies_share_four_fifths_of_their_five_word_runs(spark):
    texts = []
    for name, n in (("a", 50), ("b", 40)):  # one changed word leaves 41 of 51 runs, and 31 of 41
        words = [f"{name}{i}" for i in range(n)]
        texts += [" ".join(words), " ".join([*words[:20], "changed", *words[21:]])]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
