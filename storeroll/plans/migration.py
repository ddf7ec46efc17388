"""Batches for moving the repository to other storage.

Filesets that share stored files move together as one unit. Units are packed
by size class: of units that fit 2^c times but not 2^(c+1) times into a batch,
any 2^c together fill more than half a batch and never more than one. So each
unit finds its batch from its position within its class alone, however many
units there are. Only the last, incomplete batch of each class remains to be
combined, a few dozen rows at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators.components import connected_components
from storeroll.operators.running import with_running_sums
from storeroll.plans.diagnostics import existing_members
from storeroll.plans.graph import sharing_edges
from storeroll.sources import fs
from storeroll.sources.tables import SourceTables, load_sources

BATCH_BYTES = 100_000_000_000
EMPTY = 63  # the class of units without bytes, any number of which fit


def migration_units(spark: SparkSession, src: SourceTables) -> DataFrame:
    """(fileset_id, unit_id, unit_bytes) for every fileset.

    A unit is named by its smallest fileset. Its bytes count each file once; unknown and negative sizes are 0.
    """
    labels = connected_components(spark, sharing_edges(src)).select(F.col("node").alias("fileset_id"), "component")
    filesets = src.fileset.select(F.col("id").alias("fileset_id")).distinct()
    units = filesets.join(labels, "fileset_id", "left").select(
        "fileset_id", F.coalesce("component", "fileset_id").alias("unit_id")
    )
    # All holders of a file are in one unit, so any of them stands for it.
    once = existing_members(src).groupBy("originalfile_id").agg(
        F.min("fileset_id").alias("fileset_id"), F.greatest(F.max("size_bytes"), F.lit(0)).alias("size")
    )
    held = once.groupBy("fileset_id").agg(F.sum(F.col("size").cast("decimal(28,0)")).alias("held"))
    sizes = units.join(held, "fileset_id").groupBy("unit_id").agg(F.sum("held").alias("held"))
    size = F.coalesce("held", F.lit(0)).cast("decimal(38,0)").alias("unit_bytes")
    return units.join(sizes, "unit_id", "left").select("fileset_id", "unit_id", size)


def combined(parts: list[tuple[int, int]], smallest_full: int | None, limit: int) -> dict[int, int]:
    """Which batch each incomplete batch joins, given (batch, bytes) of those and the size of the smallest other.

    Each part holds at most half a batch. Adding them up until more than half
    a batch is reached leaves at most one that small. It joins the smallest
    other batch if there is room; that batch is named -1 when it isn't one of
    the parts. Afterwards no two batches fit into one.
    """
    bins: list[list] = []  # [bytes, batches]
    for batch, size in parts:
        if bins and bins[-1][0] * 2 <= limit:
            bins[-1][0] += size
            bins[-1][1].append(batch)
        else:
            bins.append([size, [batch]])
    targets = {batch: held[0] for _, held in bins for batch in held}
    if bins and bins[-1][0] * 2 <= limit:
        size, held = bins.pop()
        others = [(other, batches[0]) for other, batches in bins]
        if smallest_full is not None:
            others.append((smallest_full, -1))
        if others and min(others)[0] + size <= limit:
            targets |= dict.fromkeys(held, min(others)[1])
    return targets


def pack_units(units: DataFrame, limit: int = BATCH_BYTES) -> DataFrame:
    """(unit_id, batch) for ``units`` (unit_id, unit_bytes), each once, so that no two batches fit into one of ``limit`` bytes.

    A unit above the limit has a batch of its own.
    """
    fits = F.expr(f"CAST({limit} DIV greatest(unit_bytes, 1) AS bigint)")
    size_class = F.when(F.col("unit_bytes") == 0, EMPTY).otherwise(F.length(F.bin(fits)) - 1)
    placed = with_running_sums(units.withColumn("class", size_class), "class", ["unit_id"])
    number = F.when(F.col("class") == EMPTY, 0).otherwise(F.expr("shiftright(position - 1, class)"))
    batched = fs.stored(placed.select("unit_id", "unit_bytes", "class", (number * 64 + F.col("class")).alias("batch")), "batches")

    batches = batched.groupBy("batch").agg(F.sum("unit_bytes").alias("bytes"))
    small = F.col("bytes") * 2 <= limit
    parts = batches.where(small).orderBy("batch").collect()  # at most one for each class
    full = batches.where(~small).agg(F.min(F.struct("bytes", "batch")).alias("least")).first().least
    targets = combined([(row.batch, int(row.bytes)) for row in parts], full and int(full.bytes), limit)
    moves = {batch: full.batch if target == -1 else target for batch, target in targets.items()}
    batch = F.col("batch")
    for old, new in moves.items():
        if old != new:
            batch = F.when(F.col("batch") == old, F.lit(new)).otherwise(batch)
    return batched.select("unit_id", batch.cast("bigint").alias("batch"))


def migration_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch in which each fileset moves to other storage, filesets that share files together."""
    filesets = fs.stored(migration_units(spark, load_sources(spark, source_dir)), "units")
    batches = pack_units(filesets.where("fileset_id = unit_id").select("unit_id", "unit_bytes"))
    return filesets.join(batches, "unit_id").select("fileset_id", "unit_id", "unit_bytes", "batch")
