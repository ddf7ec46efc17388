"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, hash string, n bigint, place int"


def documents(spark, texts, sources=("a", "b", None)):
    """One row per text, with columns whose names the operators also use themselves."""
    rows = [(i, text, sources[i % len(sources)], "x", 7, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    """Nulls, blanks, every kind of ASCII white space, other white space, repeats and a very long text."""
    return [
        None,
        "",
        " \t\n",
        "one",
        "one two",
        "One  two\n",
        "one two",
        "tab\tvertical\x0bform\x0creturn\rend",
        "no break here ÄÖ 漢字",
        "\x1cseparator\x85kept",
        " ".join(f"w{i % 977}" for i in range(60_000)),
    ]


def prose(seed: int, n_words: int, vocabulary: int = 4000) -> list[str]:
    chance = random.Random(seed)
    return [f"v{chance.randrange(vocabulary)}" for _ in range(n_words)]
