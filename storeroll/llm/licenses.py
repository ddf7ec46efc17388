"""License notices and whole license texts, found by an exact set-similarity join with templates.

Texts are read as overlapping blocks of words, longer ones for longer
templates. A block matches a template when it holds at least a given share of
the template's distinct words.
Template words are ordered by how often they occur in the whole corpus,
rarest first, and three exact filters leave few blocks to compare:

- prefix: a match shares one of the template's rarest words, as many as may
  be missing plus one;
- length: a match has at least as many words as must be shared;
- position: of the words from the first shared one on, enough must be left.

The templates are a stated list that doesn't grow with the corpus, so they and
the counts of their words travel with the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.llm.text import alphanumeric_table, mapped, slices, split_words

SHORTEST_STRIDE = 32
CONTAINMENT = 0.9


@dataclass(frozen=True)
class Template:
    """Words that tell a license. ``phrase``: they must stand one after the other."""

    label: str
    words: tuple[str, ...]
    phrase: bool = False

    @property
    def stride(self) -> int:
        """Blocks start every so many words and are twice as long, so the whole template fits into one."""
        return max(SHORTEST_STRIDE, 1 << (len(self.words) - 1).bit_length())


def template(label: str, text: str, phrase: bool = False) -> Template:
    words, _ = split_words(mapped(pa.array([text]), alphanumeric_table()))
    if not len(words):
        raise ValueError(f"a template needs words: {text!r}")
    return Template(label, tuple(words.to_pylist()), phrase)


def templates_in(texts: DataFrame) -> tuple[Template, ...]:
    """A template for each row of ``texts`` (label, text), a list of license texts; texts without words are left out."""
    rows = texts.select("label", "text").where(F.col("label").isNotNull() & F.col("text").rlike("[^\\x00-\\x2F:-`{-\\x7F]"))
    return tuple(template(row.label, row.text) for row in rows.distinct().orderBy("label", "text").toLocalIterator())


def _whole_licenses() -> tuple[Template, ...]:
    """The short licenses that are usually copied whole; each file is named for its label."""
    held = sorted(files("storeroll.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return tuple(template(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in held)


#: Names that stand for a license wherever they occur, the usual short notices, and whole licenses.
TEMPLATES = (
    template("mit", "mit license", phrase=True),
    template("apache", "apache license", phrase=True),
    template("gpl", "general public license", phrase=True),
    template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    template("apache", "Licensed under the Apache License, Version 2.0"),
    template("gpl", "licensed under the GNU General Public License, version 3"),
    template("cc-by-nc", "licensed under CC BY-NC 4.0"),
    template("cc-by-sa", "licensed under CC BY-SA 4.0"),
    template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    template("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *_whole_licenses(),
)

MATCHES = "array<struct<label: string, phrase: boolean, first_word: bigint, containment: double>>"


def _word_ids(batch: pa.RecordBatch, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary or -1, and where each text's words start."""
    words, bounds = split_words(mapped(batch.column("text"), alphanumeric_table()))
    return pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(), bounds


def _word_counts(docs: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """How often each word of the vocabulary occurs in all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches):
            total += np.bincount(_word_ids(batch, pa.array(vocabulary))[0] + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total[1:])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(vocabulary), np.int64)
    for row in rows.collect():  # one row for each word of the templates
        counts[row.word] = row.n
    return counts


def find_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, n_words, matches) for every row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and all non-ASCII characters,
    lower-cased in A-Z. A phrase gives one match for each place where its
    words stand consecutively, with the place's first word (from 0). Another
    template gives one match for each block with at least ``containment`` of
    its distinct words, with the block's first word and the containment. Blocks
    start every ``Template.stride`` words.

    A null or empty text has no words and no matches. Repeated rows are
    answered row by row; other columns are ignored.
    """
    vocabulary = sorted({word for t in templates for word in t.words})
    counts = _word_counts(docs, vocabulary)
    place = {word: i for i, word in enumerate(vocabulary)}
    by_rare_word: dict[int, dict[int, list[tuple]]] = {t.stride: {} for t in templates}
    for t in templates:
        ids = sorted({place[word] for word in t.words}, key=lambda i: (counts[i], i))
        needed = len(ids) if t.phrase else math.ceil(containment * len(ids) - 1e-9)
        rank = {word: i for i, word in enumerate(ids)}
        for word in ids[: len(ids) - needed + 1]:
            by_rare_word[t.stride].setdefault(word, []).append((t, np.array([place[w] for w in t.words]), rank, needed))

    def matches_in(ids: np.ndarray, stride: int, block: int) -> list[dict]:
        """ids: of all words of the text."""
        start = block * stride
        held = ids[start : start + 2 * stride]
        present = set(held[held >= 0].tolist())
        rare = by_rare_word[stride]
        found = []
        for seed in sorted(present & rare.keys()):
            for t, words, rank, needed in rare[seed]:
                if len(present) < needed or len(rank) - rank[seed] < needed:
                    continue
                shared = present & rank.keys()
                # The rarest shared word alone answers for the template, so that it matches once.
                if len(shared) < needed or min(rank[word] for word in shared) != rank[seed]:
                    continue
                if not t.phrase:
                    found.append({"label": t.label, "phrase": False, "first_word": start, "containment": len(shared) / len(rank)})
                    continue
                places = np.ones(max(0, min(stride, len(held) - len(words) + 1)), bool)
                for offset, word in enumerate(words):
                    places &= held[offset : offset + len(places)] == word
                found += [
                    {"label": t.label, "phrase": True, "first_word": start + int(p), "containment": 1.0}
                    for p in np.flatnonzero(places)
                ]
        return found

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = _word_ids(batch, pa.array(vocabulary))
            matches: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for stride, rare in by_rare_word.items():
                is_rare = np.zeros(len(vocabulary) + 1, bool)
                is_rare[list(rare)] = True
                seeds = np.flatnonzero(is_rare[ids])
                texts = np.searchsorted(bounds, seeds, side="right") - 1
                blocks = (seeds - bounds[texts]) // stride
                pairs = np.unique(np.stack([np.r_[texts, texts], np.r_[blocks, np.maximum(blocks - 1, 0)]], 1), axis=0)
                for text, block in pairs.tolist():
                    matches[text] += matches_in(ids[bounds[text] : bounds[text + 1]], stride, block)
            kind = pa.list_(
                pa.struct(
                    [("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("containment", pa.float64())]
                )
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(matches, kind)],
                ["doc_id", "n_words", "matches"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, n_words bigint, matches {MATCHES}")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    license names found word by word; ``labels`` adds those of notices.
    ``score`` is the largest share of a template that the text holds, 0 without a match.
    """
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.filter("matches", lambda m: m.phrase)

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("bigint").alias("n_base"),
        F.array_min(F.transform(names, lambda m: m.first_word)).alias("first_word"),
        F.array_max(F.transform(names, lambda m: m.first_word)).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.containment)), F.lit(0.0)).alias("score"),
    )
