"""Passages that occur more than once in a corpus, found by seed and extend.

Seeds are winnowed anchors: of every run of so many consecutive SEED-word
sequences the one with the smallest fingerprint is chosen, so any two equal
passages of the length threshold hold a common anchor. Only anchors that
occur again are extended. Instead of pairing their places, which would grow
with the square of a popular passage, each place is extended to both sides
to every passage of threshold length that holds the anchor, and equal
passages are counted. Repeated passages that overlap join to one maximal
repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.llm.marks import Marks
from storeroll.llm.text import LAST, Grams, hash_words, slices, split_words, starts_within
from storeroll.sources.fs import stored

LENGTH = 35


def _seed_words(length: int) -> int:
    """Longer anchors are rarer by chance, shorter ones leave more room to choose few."""
    return max(1, length * 4 // 7)


def _spread(values: np.ndarray, reach: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``reach`` consecutive values, by runs of doubled length."""
    done = 1
    while done < reach:
        step = min(done, reach - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def anchors(grams: Grams, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, fingerprints) of anchors such that each passage of ``length`` words within a text holds one."""
    words = _seed_words(length)
    reach = length - words + 1
    marks = np.full(int(bounds[-1]) + reach, LAST)
    starts = starts_within(bounds, words)
    marks[starts] = grams.starting_at(starts, words)
    least = _spread(marks, reach, np.minimum)
    chosen = _spread(np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)]), reach, np.maximum)
    starts = starts[chosen[starts] == marks[starts]]
    return starts, marks[starts]


def _anchor_counts(docs: DataFrame, length: int) -> DataFrame:
    """(hash, n): how often each anchor occurs, summed per slice of text before rows are shuffled."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = split_words(batch.column("text"))
            found, counts = np.unique(anchors(Grams(hash_words(words)), bounds, length)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return docs.select("text").mapInArrow(scan, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _extended(docs: DataFrame, seeds: Marks, length: int) -> DataFrame:
    """(hash, doc_id, start): the passages of ``length`` words around each anchor that occurs again."""
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = split_words(batch.column("text"))
            grams = Grams(hash_words(words))
            places, marks = anchors(grams, bounds, length)
            held = np.zeros(int(bounds[-1]) + length + 1, np.int64)
            again = places[shared.value.found(marks)]
            np.add.at(held, np.maximum(again - (length - _seed_words(length)), 0), 1)
            np.add.at(held, again + 1, -1)
            starts = starts_within(bounds, length)
            starts = starts[np.cumsum(held)[starts] > 0]
            texts = np.searchsorted(bounds, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams.starting_at(starts, length).view(np.int64)),
                    batch.column("doc_id").take(pa.array(texts)),
                    pa.array((starts - bounds[texts]).astype(np.int32)),
                ],
                ["hash", "doc_id", "start"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "hash bigint, doc_id bigint, start int")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, starts): where in each document passages of ``length`` words start that also start elsewhere.

    Elsewhere is any other place, in the same document or another one.
    Documents without such passages are left out.
    """
    seeds = Marks(_anchor_counts(docs, length).where("n > 1"))
    passages = stored(_extended(docs, seeds, length), "passages")
    again = passages.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    again = stored(again, "repeated-passages")  # a join of two tables can split a popular passage, one with a grouping can't
    return passages.join(again, "hash").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def _covered(n_words: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a passage of ``length`` words that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:n_words] > 0


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_words, repeats, text) for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space, compared as they stand.
    ``repeats`` lists the maximal runs of words, as (first, n_words), that
    consist of passages of ``length`` words found more than once in the
    corpus; every copy is listed, the first one too. ``text`` has the other
    words, joined by one space. Passages are judged on the texts as given.

    Null, empty and shorter texts have no repeats. doc_id must be unique and
    not null: rows that share one can't be told apart, so a passage of one is
    taken out of all of them.
    """
    starts = stored(repeated_starts(docs, length), "repeated-starts")
    shared = docs.sparkSession.sparkContext.broadcast(Marks(starts.select(F.col("doc_id").alias("hash"))))

    def choose(affected: bool):
        """Documents that may have repeats, or the others: only the former must be shuffled to their repeats."""

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy().view(np.uint64)
                yield batch.filter(pa.array(shared.value.found(ids) == affected))

        return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, text string")

    joined = choose(True).join(starts, "doc_id", "left")
    others = choose(False).withColumn("starts", F.lit(None).cast("array<int>"))
    run = pa.struct([("first", pa.int64()), ("n_words", pa.int64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = split_words(batch.column("text"))
            kept = np.ones(len(words), bool)
            repeats: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            starts = batch.column("starts")
            for i in pc.indices_nonzero(starts.is_valid()).to_pylist():
                n_words = int(bounds[i + 1] - bounds[i])
                places = starts[i].values.to_numpy()
                covered = _covered(n_words, places[places <= n_words - length], length)
                kept[bounds[i] : bounds[i + 1]] = ~covered
                edges = np.flatnonzero(np.diff(np.r_[False, covered, False]))
                repeats[i] = [{"first": a, "n_words": b - a} for a, b in edges.reshape(-1, 2).tolist()]
            places = np.r_[0, np.cumsum(kept)][bounds].astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(places), words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(repeats, pa.list_(run)), pc.binary_join(rest, " ")],
                ["doc_id", "n_words", "repeats", "text"],
            )

    return joined.unionByName(others).mapInArrow(
        scan, "doc_id bigint, n_words bigint, repeats array<struct<first: bigint, n_words: bigint>>, text string"
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document are repeated passages, and the digest of the text without them."""
    cleaned = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select(
        "doc_id",
        "n_words",
        F.aggregate("repeats", F.lit(0).cast("bigint"), lambda total, run: total + run.n_words).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
