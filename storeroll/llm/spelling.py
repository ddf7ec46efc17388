"""Spelling variants: rare words one letter away from a much more frequent one.

Two words that differ by one letter put in, left out or replaced agree on the
first or on the last half of either. So the vocabulary is dealt out twice, by
the first and by the last letters of each word, and each share is searched
with an index of its own (see :mod:`storeroll.llm.suffix_ranks`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.llm.suffix_ranks import SuffixRanks
from storeroll.llm.text import slices, split_words
from storeroll.sources.fs import stored

#: Words that one task indexes; a share with more is cut into blocks, each searched for all of its words.
SHARE_WORDS = 20_000
#: Bytes as they stay in words: a-z, with A-Z turned into them; all others become spaces.
_ASCII = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8)


def letters_only(texts: pa.Array) -> pa.Array:
    """Each text with A-Z in lower case and all but the letters a-z and U+00C0 to U+00FF turned into spaces; null becomes empty."""
    texts = pc.fill_null(texts, "")
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    kept = _ASCII[held]
    lead = np.flatnonzero(held == 0xC3)  # in UTF-8 these characters are this byte and one more
    kept[lead], kept[lead + 1] = 0xC3, held[lead + 1]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(kept))


def vocabulary(docs: DataFrame, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): how often each word of so many letters and occurrences stands in the texts of ``docs``.

    A word is a run of letters, with A-Z in lower case. Null texts have none; repeated rows count as often as they occur.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _ = split_words(letters_only(batch.column("text")))
            counts = words.filter(pc.greater_equal(pc.utf8_length(words), least_chars)).value_counts()
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _search(share: pd.DataFrame) -> pd.DataFrame:
    """For each word of a share, how many near words its block of the index has, and the most frequent of them.

    Near words that also share the first half are left to the search from the front.
    """
    backward = bool(share["backward"].iloc[0])
    words, held = share["word"].tolist(), share[share["held"]].sort_values(["n", "word"], ascending=[False, True])
    indexed = held["word"].tolist()
    turned = (lambda some: [word[::-1] for word in some]) if backward else list
    half = share["word"].str.len().to_numpy() // 2
    exact = share["word"].str.len().to_numpy() - half if backward else half
    i, j = SuffixRanks(turned(indexed)).near(turned(words), exact) if indexed else (np.zeros(0, int),) * 2
    if backward:
        new = np.fromiter((words[x][: half[x]] != indexed[y][: half[x]] for x, y in zip(i, j, strict=True)), bool, len(i))
        i, j = i[new], j[new]
    word, first, count = np.unique(i, return_index=True, return_counts=True)  # the smallest j is the most frequent word
    found = share[["word", "n"]].assign(n_near=0, form=None, form_n=0)
    for name, values in (("n_near", count), ("form", held["word"].to_numpy()[j[first]]), ("form_n", held["n"].to_numpy()[j[first]])):
        found.iloc[word, found.columns.get_loc(name)] = values
    return found


def near_words(words: DataFrame, least_chars: int = 6) -> DataFrame:
    """(word, n, n_near, form, form_n) for each row of ``words`` (word, n): the number of words one letter away, and the most frequent of them.

    All words must differ and have ``least_chars`` letters. Of equally frequent words the first in code-point order is taken.
    """
    part = least_chars // 2
    ends = F.array(
        F.struct(F.lit(False).alias("backward"), F.substring("word", 1, part).alias("key")),
        F.struct(F.lit(True).alias("backward"), F.substring("word", -part, part).alias("key")),
    )
    rows = words.select("word", "n", F.inline(ends))
    blocks = F.ceil(F.count(F.lit(1)) / SHARE_WORDS).cast("int")
    large = rows.groupBy("backward", "key").agg(blocks.alias("blocks")).where("blocks > 1")
    dealt = rows.join(large, ["backward", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shares = max(1, words.count() // SHARE_WORDS)
    found = (
        dealt.select(
            "word",
            "n",
            "backward",
            (F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block")).alias("held"),
            F.pmod(F.xxhash64("key", "block"), F.lit(shares)).alias("share"),
        )
        .groupBy("backward", "share")
        .applyInPandas(_search, "word string, n bigint, n_near bigint, form string, form_n bigint")
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form"))))
    return (
        found.groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): where following the forms ends.

    Every step replaces a root by the root's own, so the rest of each way
    halves; a form is several times as frequent as its word, which keeps ways short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        farther = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(farther, "root", "left_semi").limit(1).count():
            return roots
        roots = stored(roots.join(farther, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame, least_chars: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``docs`` (text) with so many letters and occurrences.

    ``n`` counts the word's occurrences, ``n_near`` the words one letter away.
    The most frequent of these is the word's ``form`` if it occurs at least
    ``times`` as often, with its count in ``form_n``; otherwise both are null.
    ``root`` is where following the forms ends, the word itself if it has none.
    Without texts there are no rows.
    """
    words = stored(vocabulary(docs, least_chars, least_count), "vocabulary")
    variant = F.col("form_n") >= times * F.col("n")
    found = near_words(words, least_chars).withColumns({"form": F.when(variant, F.col("form")), "form_n": F.when(variant, F.col("form_n"))})
    found = stored(found, "near-words")
    rooted = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
