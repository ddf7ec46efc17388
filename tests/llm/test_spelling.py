"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from storeroll.llm import spelling
from storeroll.llm.suffix_ranks import SuffixRanks
from tests.llm.rows import documents, odd_texts


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts, times=5):
    """What spelling_variants returns, by word, from comparing every pair."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = Counter(word.translate(lower) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in counts.items() if len(word) >= 6 and count >= 5}
    near = {word: [x for x in n if one_letter_apart(word, x)] for word in n}
    best = {word: min(near[word], key=lambda x: (-n[x], x), default=None) for word in n}
    form = {word: x if x and n[x] >= times * n[word] else None for word, x in best.items()}
    found = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n[word], len(near[word]), n.get(form[word]))
    return found


def found_by_word(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def crowded_texts():
    """Few letters, so that most words have near ones, with counts from 5 to thousands and ties."""
    chance = random.Random(5)
    words = ["".join(chance.choice("aÀà") for _ in range(chance.randrange(5, 8))) for _ in range(600)]
    words += ["station", "Station", "statiom", "stattion", "sation", "statiomm"]
    return [" ".join([word] * chance.choice([5, 5, 6, 30, 200, 1500])) + "-÷1" for word in words]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = crowded_texts() + odd_texts()
    expected = variants(texts)
    assert sum(form is not None for form, *_ in expected.values()) > 50
    assert any(form and root != form for form, root, *_ in expected.values())
    docs = documents(spark, texts)
    assert found_by_word(spelling.spelling_variants(docs).collect()) == expected


def test_large_shares_are_cut_into_blocks(spark, monkeypatch):
    """With a share of 20 words nearly every beginning is searched in several blocks."""
    texts = crowded_texts()
    monkeypatch.setattr(spelling, "SHARE_WORDS", 20)
    assert found_by_word(spelling.spelling_variants(documents(spark, texts)).collect()) == variants(texts)


def test_no_texts_give_no_words(spark):
    docs = documents(spark, ["x"]).where("false")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(documents(spark, [None, "", "short words"])).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_index_finds_every_near_word_with_the_same_beginning(seed):
    chance = random.Random(seed)
    words = sorted({"".join(chance.choice("abc") for _ in range(chance.randrange(3, 9))) for _ in range(200)})
    sought = words + ["abxabc", "zzzz", "a" * 300]
    exact = np.array([len(word) // 2 for word in sought])
    i, j = SuffixRanks(words).near(sought, exact)
    expected = {
        (a, b) for a in range(len(sought)) for b in range(len(words))
        if one_letter_apart(sought[a], words[b]) and sought[a][: exact[a]] == words[b][: exact[a]]
    }
    assert set(zip(i.tolist(), j.tolist())) == expected
    assert len(i) == len(expected)
