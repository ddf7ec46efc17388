"""Mixing text sources to target weights, by drawing fixed-length blocks of words.

Each source's documents are packed end to end into blocks of BLOCK words. The
mix consists of output shards of equal size. A random order of all slots deals
them out to the shards, so the counts of the sources in a shard are those of a
multinomial draw under the condition that every source meets its target. A source's k-th draw takes the block at place k of a
pseudorandom permutation of the source's block numbers, starting over with a
new permutation when all blocks are used, and the drawn blocks are joined by
number. Every random choice is a hash of the seed and the position, so a
task that is run again draws the same.

Everything is an expression on DataFrame columns; only the number of slots
passes through the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroll.sources.fs import stored

BLOCK = 256
SHARD_BLOCKS = 4096
SHUFFLE_ROUNDS = 12
WORD = r"[^\x20\x09-\x0D]+"


def running_start(rows: DataFrame, group: str, keys: list[str], size: str, n_rows: int) -> DataFrame:
    """``rows`` with a column ``start``: the summed ``size`` of what comes before in its group.

    Rows are ordered by a hash of ``keys``, which name a row. The sum is taken in two levels of
    about the square root of all rows each, so that no task gets a whole group.
    """
    cells = max(1, math.isqrt(n_rows))
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "_cell").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = (
        rows.groupBy(group, "_cell")
        .agg(F.sum(size).alias("_sum"))
        .select(group, "_cell", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(cell_starts, [group, "_cell"])
        .withColumn("start", F.col("_before") + F.col("_inside"))
        .drop("_cell", "_before", "_inside")
    )


def capped_targets(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: shares of ``total`` in proportion to the weights.

    No target exceeds ``most`` times its source's size; what is cut off goes
    to the others by weight until none is above. Filling up the sources in the
    order of size to weight, the level at which the rest can share is largest
    where the first source stays below its limit.
    """
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "part")
    filled = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("_level", (total - filled) / sharing)
    everywhere = Window.partitionBy(F.lit(0))
    return levels.withColumn("target", F.least(limit, F.col("weight") * F.max("_level").over(everywhere))).drop("_level")


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """The place of ``number`` in a pseudorandom permutation of 0 .. size - 1 named by ``key``.

    In each round numbers are paired by reflection at a random point, and a
    random bit per pair tells whether the two change places.
    """

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(*key, r) - x, size)
        low = F.least(x, partner)
        return F.when(F.xxhash64(*key, r, low, F.lit("swap")) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(0), F.lit(SHUFFLE_ROUNDS - 1)), number, swap)


def copy_number(key: str) -> Column:
    """Which of the rows with the same doc_id a row is, from 1; rows with equal texts and sources may stand for each other."""
    return F.row_number().over(Window.partitionBy(key).orderBy("source", "hash")).alias("copy")


def source_parts(docs: DataFrame) -> DataFrame:
    """(part, source, source_size): the sources numbered from 0 by code point, null last, with their summed ``size``."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes.withColumn("part", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)


class Mix:
    """A mix of ``docs`` (doc_id, text, source).

    ``weights`` are given to the sources in the order of :func:`source_parts`
    and repeat. The mix holds ``share`` times as many words as the documents,
    and no source more than ``most`` times its own. Sizes are words, that is
    runs of anything but ASCII white space; a null text has none. The number
    of blocks that a source gives is rounded, so it meets its target within
    half a block. No document is taken more than ``most`` times, if that is a
    whole number.

    A null source is a source of its own. Repeated rows are packed row by row.
    Without words the mix is empty.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...] = (3, 1, 2),
        share: float = 1.5,
        most: float = 2.0,
        seed: int = 1,
    ):
        self._spark, self._docs, self._seed = docs.sparkSession, docs, F.lit(seed)
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
        sizes = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("hash"))
        self.sizes = stored(sizes.select("doc_id", copy_number("doc_id"), "source", "size"), "mix-sizes")
        weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("part") % len(weights) + 1).cast("int"))
        parts = source_parts(self.sizes).withColumn("weight", weight)
        total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(float(share))
        blocks = F.ceil(F.col("source_size") / BLOCK)
        draws = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0)
        parts = capped_targets(parts, total, most).select(
            "part", "source", "source_size", "target", blocks.cast("bigint").alias("blocks"), draws.cast("bigint").alias("draws")
        )
        self.parts = stored(parts, "mix-sources")
        self._slots = self.parts.agg(F.coalesce(F.sum("draws"), F.lit(0))).first()[0]

    def packed(self) -> DataFrame:
        """(part, block, doc_id, copy, first, n_words): which words of which documents make up each block."""
        packable = self.sizes.where("size > 0").join(
            self.parts.select("part", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source"))
        )
        placed = running_start(packable.select("part", "doc_id", "copy", "size"), "part", ["doc_id", "copy"], "size", self.sizes.count())
        end = F.col("start") + F.col("size")
        pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))))
        first = F.greatest(F.col("block") * BLOCK, F.col("start"))
        return pieces.select(
            "part",
            "block",
            "doc_id",
            "copy",
            (first - F.col("start")).alias("first"),
            (F.least((F.col("block") + 1) * BLOCK, end) - first).alias("n_words"),
        )

    def drawn(self) -> DataFrame:
        """(shard, slot, part, block): the block that each slot of the mix takes."""
        n = self._slots
        shards = max(1, math.ceil(n / SHARD_BLOCKS))
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = self.parts.withColumn("first_slot", F.coalesce(F.sum("draws").over(before), F.lit(0))).where("draws > 0")
        # Runs of draws are dealt to all tasks before they are spelled out, as one source may have most of them.
        last_run = F.floor((F.col("draws") - 1) / SHARD_BLOCKS)
        runs = parts.withColumn("run", F.explode(F.sequence(F.lit(0).cast("bigint"), last_run)))
        runs = runs.repartition(self._spark.sparkContext.defaultParallelism, "part", "run")
        last_draw = F.least((F.col("run") + 1) * SHARD_BLOCKS, F.col("draws")) - 1
        draws = runs.withColumn("draw", F.explode(F.sequence(F.col("run") * SHARD_BLOCKS, last_draw)))
        slot = F.col("first_slot") + F.col("draw")
        epoch = F.floor(F.col("draw") / F.col("blocks"))
        return draws.select(
            F.floor(permuted(slot, F.lit(n), self._seed, F.lit("shards")) * shards / n).alias("shard"),
            slot.alias("slot"),
            "part",
            permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), self._seed, F.col("part"), epoch).alias("block"),
        )

    def pieces(self) -> DataFrame:
        """(shard, slot, part, block, doc_id, copy, first, n_words): the mix as runs of words of documents."""
        # Spark takes the slots for as small as the list of sources they are made from, and would broadcast them.
        return self.drawn().hint("merge").join(self.packed(), ["part", "block"])

    def documents(self) -> DataFrame:
        """(doc_id, size, source_size, target, taken) for every row of the documents; taken: its words in the mix, repeats counted."""
        taken = self.pieces().groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).agg(F.sum("n_words").alias("taken"))
        sources = self.parts.select(F.col("source").alias("_source"), "source_size", "target")
        return (
            self.sizes.join(sources, F.col("source").eqNullSafe(F.col("_source")))
            .join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
        )

    def texts(self) -> DataFrame:
        """(shard, slot, source, doc_id, first, text): the mix with its words, ready to be written by shard."""
        words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
        key = F.struct("doc_id").alias("key")  # equal for two null ids, so that one shuffle of the texts serves numbering and join
        runs = self.pieces().groupBy(key).agg(F.collect_list(F.struct("copy", "shard", "slot", "first", "n_words")).alias("runs"))
        cut = F.transform(
            F.filter("runs", lambda run: run["copy"] == F.col("copy")),
            lambda run: F.struct(
                run.shard, run.slot, run.first, F.array_join(F.slice("words", (run.first + 1).cast("int"), run.n_words.cast("int")), " ").alias("text")
            ),
        )
        texts = self._docs.select(key, "source", words.alias("words"), F.xxhash64("text").alias("hash"))
        texts = texts.select("key", "source", "words", copy_number("key")).join(runs, "key")
        return texts.select("key.doc_id", "source", F.inline(cut).alias("shard", "slot", "first", "text")).select(
            "shard", "slot", "source", "doc_id", "first", "text"
        )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the standard mix of all sources takes."""
    return Mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).documents()
