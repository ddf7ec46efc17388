"""Documents with nearly the same word sequences: a size-aware Jaccard join on shingles.

A document's set holds the fingerprints of its shingles (runs of so many
words). Two sets link when they share at least a given percentage of their
union. Equal sets are one class from the start; different ones are found so:

- All sets follow one order of shingles, the rarest ones first. Sets that link
  share a shingle among the first few of each (the prefix), and two among the
  first few plus one.
- Light (small) sets enumerate all pairs of shingles of the longer prefix, and
  light sets meet where a pair is equal. Heavy sets scan the inverted lists of
  single shingles of the prefix, which light sets of nearly heavy size enter too.
- The boundary is the size up to which enumerating pairs costs less than
  scanning lists of the mean length in this corpus.

The result is the connected components of the links, so not every pair must
be looked at. Each list is first held against its most typical member. Then
only members of lists that are still in different components are paired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeroll.llm.marks import Marks
from storeroll.llm.text import Grams, hash_words, scramble, slices, split_words
from storeroll.operators.components import connected_components
from storeroll.sources.fs import stored

SHINGLE = 3
PERCENT = 90
#: Each set has a sketch of so many 64-bit words, to tell sets apart that share their rare shingles only.
SKETCH_WORDS = 8
#: A shingle ranks as common, more common and most common from so many sets on.
COMMON = (2, 12, 100)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted fingerprints of each text's shingles; of all its words if there are fewer."""
    words, bounds = split_words(pc.ascii_lower(texts))
    grams = Grams(hash_words(words))
    every = grams.all(shingle)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= shingle:
            yield np.unique(every[start : end - shingle + 1])
        elif end > start:
            yield grams.starting_at(np.array([start]), end - start)
        else:
            yield np.zeros(0, np.uint64)


def sketch(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each bit of SKETCH_WORDS words.

    Where the sketches of two sets differ, at least one shingle is in one set only.
    """
    counts = np.bincount((values % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def prefix_length(n: int, percent: int) -> int:
    """How many of a set's first shingles hold one of any set that links with it."""
    return n - -(-percent * n // 100) + 1


def _common_counts(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(hash, n): in how many sets each shingle is among the smallest fingerprints, twice the prefix."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [x[: 2 * prefix_length(len(x), percent)] for x in shingle_sets(batch.column("text"), shingle) if len(x)]
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return docs.select("text").mapInArrow(scan, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _boundary(mean: float, percent: int) -> int:
    """The largest set size for which enumerating pairs of the prefix costs less than scanning its lists.

    A prefix of p shingles has p (p + 1) / 2 pairs in its longer form and reads
    p lists of ``mean`` length.
    """
    size = 1
    while prefix_length(size + 1, percent) + 1 <= 2 * mean:
        size += 1
    return size


SIGNATURES = "array<struct<hash: bigint, place: int, light: boolean>>"


def _sets(docs: DataFrame, common: list[Marks], boundary: int, shingle: int, percent: int) -> DataFrame:
    """(doc_id, n, digest, second_digest, sketch, signatures): each set's size, fingerprints, and where it looks for others."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def signatures(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(values)
        if 100 * n < percent * (n + 1):  # one shingle more or less is too many
            return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, bool)
        rank = sum(marks.found(values).astype(np.int8) for marks in shared.value)
        length = prefix_length(n, percent)
        first = values[np.argsort(rank, kind="stable")[: length + 1]]
        hashes, places, light = [], [], []
        if n <= boundary:
            pairs = np.array(list(combinations(range(len(first)), 2)), np.int64).reshape(-1, 2)
            low, high = first[pairs].min(1), first[pairs].max(1)
            hashes.append(scramble(low) * np.uint64(3) + high)
            places.append(pairs[:, 0])
            light.append(np.ones(len(pairs), bool))
        if 100 * n >= percent * boundary:
            hashes.append(first[:length])
            places.append(np.arange(min(length, n)))
            light.append(np.zeros(min(length, n), bool))
        return np.concatenate(hashes), np.concatenate(places).astype(np.int32), np.concatenate(light)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), shingle))
            found = [signatures(values) for values in sets]
            hashes, places, light = (
                np.concatenate([x[i] for x in found]) if found else np.zeros(0) for i in range(3)
            )
            rows = pa.StructArray.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(places), pa.array(light)], ["hash", "place", "light"]
            )
            ends = np.r_[0, np.cumsum([len(x[0]) for x in found])].astype(np.int32)
            digests = [np.array([f(scramble(x)) if len(x) else 0 for x in sets], np.uint64) for f in (np.sum, np.bitwise_xor.reduce)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.array([len(x) for x in sets], np.int64)),
                    *(pa.array(x.view(np.int64)) for x in digests),
                    pa.array([sketch(x) for x in sets], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends), rows),
                ],
                ["doc_id", "n", "digest", "second_digest", "sketch", "signatures"],
            )

    columns = f"doc_id bigint, n bigint, digest bigint, second_digest bigint, sketch array<bigint>, signatures {SIGNATURES}"
    return docs.select("doc_id", "text").mapInArrow(scan, columns)


def _whole_sets(docs: DataFrame, wanted: Marks, shingle: int) -> DataFrame:
    """(doc_id, shingles): the whole sets of the documents in ``wanted``, and maybe of some others."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy().astype(np.int64).view(np.uint64)
            for part in slices([batch.filter(pa.array(shared.value.found(ids)))]):
                sets = list(shingle_sets(part.column("text"), shingle))
                ends = np.r_[0, np.cumsum([len(x) for x in sets])].astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "shingles"]
                )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, shingles array<bigint>")


def _can_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether sets can link whose first common shingle is at these places: only what follows can be shared."""
    shared = F.least(n - place, other_n - other_place)
    return shared * 100 >= (n + other_n - shared) * percent


def _sketch_can_link(n: Column, sketch: Column, other_n: Column, other_sketch: Column, percent: int) -> Column:
    """Whether sets with these sketches can link: there are at least as many unshared shingles as differing bits."""
    unshared = sum((F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (n + other_n - unshared) * 100 >= (n + other_n + unshared) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose whole sets link."""
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    both = pairs.join(left, "u").join(right, "v")
    return both.where(shared * 100 >= (F.size("a") + F.size("b") - shared) * percent).select("u", "v")


def near_copies(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts are lower-cased in A-Z and split at ASCII white space. A set holds
    a text's distinct runs of ``shingle`` words, or the whole sequence if there
    are fewer words. Two documents link when 100 * shared >= ``percent`` *
    union; ``component_id`` is the smallest doc_id that links lead to.

    Texts without words, and null, have an empty set and link with nothing.
    Rows that share a doc_id are one document with several sets. Rows without
    doc_id have no component. Other columns are ignored.
    """
    if not 67 <= percent <= 100:
        raise ValueError("sets that share less than two thirds of their union are not found by pairs of shingles")
    spark = docs.sparkSession
    lengths = Observation()  # of the lists of rare shingles, which prefixes consist of; a reader meets one of n sets n times
    rare = F.when(F.col("n") < COMMON[1], F.col("n"))
    counts = _common_counts(docs, shingle, percent).observe(
        lengths, F.sum(rare * rare).alias("read"), F.sum(rare).alias("lists")
    )
    counts = stored(counts.where("n > 1"), "shingle-counts")
    common = [Marks(counts.where(F.col("n") >= least)) for least in COMMON]
    boundary = _boundary((lengths.get["read"] or 1) / (lengths.get["lists"] or 1), percent)
    sets = stored(_sets(docs, common, boundary, shingle, percent), "shingle-sets")

    key = ["digest", "second_digest", "n"]
    classes = sets.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    members = stored(sets.drop("signatures", "sketch").join(classes, key, "left"), "shingle-classes")

    firsts = members.where("doc_id = class_id").select("doc_id").distinct()
    entries = sets.join(firsts, "doc_id", "left_semi").select("doc_id", "n", F.inline("signatures")).distinct()
    key = ["hash", "light"]
    entries = entries.select(*key, "doc_id", "n", "place")
    typical = entries.groupBy(*key).agg(F.min(F.struct("place", "doc_id", "n")).alias("first"), F.count(F.lit(1)).alias("members"))
    typical = stored(typical.where("members > 1").drop("members"), "typical-members")  # as a table, so that the join can split long lists
    lists = stored(entries.join(typical, key), "shingle-lists")

    meets = lists.select(F.col("doc_id").alias("v"), "n", "place", "first").where(F.col("v") != F.col("first.doc_id"))
    meets = meets.where(_can_link(F.col("n"), F.col("place"), F.col("first.n"), F.col("first.place"), percent))
    pairs = meets.select(F.col("first.doc_id").alias("u"), "v").distinct()
    wanted = Marks(lists.select("doc_id").distinct().select(F.col("doc_id").alias("hash")))
    whole = stored(_whole_sets(docs, wanted, shingle), "whole-sets")
    links = stored(_linked(pairs, whole, percent), "near-copies")

    found = connected_components(spark, links)
    placed = lists.withColumn("first", F.col("first.doc_id"))
    placed = placed.join(found.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    placed = placed.join(found.select(F.col("node").alias("first"), F.col("component").alias("main")), "first", "left")
    placed = placed.select(
        *key, "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("component"), F.coalesce("main", "first").alias("main")
    )
    sketches = sets.select("doc_id", "n", "sketch").distinct()
    placed = stored(placed.join(sketches, ["doc_id", "n"]), "placed-lists")
    apart = placed.where("component != main")
    others = placed.select(*key, *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "sketch", "component")))
    meets = apart.join(others, key).where(
        (F.col("component") != F.col("other_component"))
        & _can_link(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place"), percent)
        & _sketch_can_link(F.col("n"), F.col("sketch"), F.col("other_n"), F.col("other_sketch"), percent)
    )
    pairs = meets.select(F.least("doc_id", "other_doc_id").alias("u"), F.greatest("doc_id", "other_doc_id").alias("v")).distinct()
    links = links.unionByName(_linked(pairs, whole, percent))

    found = connected_components(spark, links)
    component = F.coalesce("component", "class_id", "doc_id")
    return members.join(found, members.class_id == found.node, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")
    )


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id; all columns stay.

    For training, texts are near copies from 80 % of common 5-word runs on: a looser rule than the default of
    :func:`near_copies`, by which one changed word in fifty already tells two texts apart.
    Rows without doc_id can't be named, so they stay.
    """
    copies = near_copies(docs, percent=80, shingle=5).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
