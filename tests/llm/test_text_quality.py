"""Quality scores on held-out texts. The texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from storeroll.llm import text_quality
from tests.llm.rows import documents, odd_texts, prose


def made_up_texts(n):
    """(texts, labels): prose, and every third one spoiled by symbols, table bars or repeated words."""
    texts, labels = [], []
    for i in range(n):
        words = prose(i, random.Random(i).randrange(40, 400), 800)
        if i % 3 == 0:
            spoil = (lambda w: w + "&&&", lambda w: w + " |", lambda w: f"{w} {w} {w}")[i // 3 % 3]
            words = [spoil(word) for word in words]
        texts.append(" ".join(words))
        labels.append(int(i % 3 != 0))
    return texts, labels


def test_held_out_texts_are_told_apart(spark):
    texts, labels = made_up_texts(900)
    docs = documents(spark, texts)
    table = spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int")
    model = text_quality.train(docs, table.where("doc_id < 600"))
    scores = {row.doc_id: row.score for row in text_quality.score(docs.where("doc_id >= 600"), model).collect()}
    assert len(scores) == 300
    right = sum((score >= 0.5) == bool(labels[i]) for i, score in scores.items())
    assert right >= 285
    # a chance of x must mean that about x of the texts are good
    assert abs(sum(scores.values()) / 300 - 2 / 3) < 0.05


def test_odd_texts_and_labels(spark):
    texts, labels = made_up_texts(120)
    docs = documents(spark, texts + odd_texts())
    table = spark.createDataFrame([*enumerate(labels), (3, None), (None, 1), (10**6, 0), (0, 0)], "doc_id bigint, quality int")
    model = text_quality.train(docs, table)
    rows = text_quality.score(docs.unionByName(docs.where("doc_id = 5")), model).collect()
    assert len(rows) == docs.count() + 1
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (120, 121)}) == 1  # a null text and an empty one


@pytest.mark.parametrize("quality, chance", [([], 0.5), ([1] * 8, 0.9), ([0] * 8, 0.1)])
def test_labels_of_one_kind_give_a_constant(spark, quality, chance):
    docs = documents(spark, made_up_texts(10)[0])
    table = spark.createDataFrame(list(enumerate(quality)), "doc_id bigint, quality int")
    rows = text_quality.score(docs, text_quality.train(docs, table)).collect()
    assert {round(row.score, 9) for row in rows} == {chance}
